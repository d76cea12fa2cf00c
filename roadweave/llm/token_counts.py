"""Token counts of texts without tokenizing every word anew.

SentencePiece never merges across a blank that follows a word, so a text's
count is the sum over its pre-tokens (a word with the blanks before it).  Two
tiers answer for a pre-token: a table of the frequent ones, sent to all
workers, and each worker's own cache, filled by the tokenizer.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.llm.rows import with_text_columns

#: Entries of a worker's cache; it starts anew when full.
CACHE_ENTRIES = 200_000
#: Longer pre-tokens aren't kept.
CACHED_CHARS = 48

_UNITS = re.compile(" *[^ ]+| +$")


@lru_cache(maxsize=2)
def load_sentencepiece(file: str):
    """The tokenizer of a model file, once for each worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(file))


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each without the one blank (real, or the one
    the tokenizer puts before a text) that leads it."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [unit[1:] for unit in _UNITS.findall(" " + text)]
    return text.split(" ")


class PreTokenLengths(dict):
    """Token counts by pre-token: misses are encoded together, then kept."""

    def __init__(self, frequent: dict[str, int], encoder):
        super().__init__(frequent)
        self.frequent, self.encoder = frequent, encoder
        vocabulary = [encoder.id_to_piece(i) for i in range(encoder.vocab_size())]
        #: Only a vocabulary without pieces that go on past a blank may be counted by parts.
        self.by_parts = not any(re.search("[^▁ ][▁ ]", piece) for piece in vocabulary)

    def whole(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.encoder.encode(texts, num_threads=1)]

    def __missing__(self, unit: str) -> int:
        # a lone blank at the end of a text is one piece; the tokenizer drops it from an empty text
        n = len(self.encoder.encode(unit)) if unit else 1
        if len(unit) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[unit] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_parts or "▁" in text or "\0" in text:
            return self.whole([text])[0]
        return sum(map(self.__getitem__, pre_tokens(text)))


def frequent_pre_tokens(docs: DataFrame, text: str, entries: int, sample_rows: int) -> list[str]:
    """The most frequent pre-tokens of about ``sample_rows`` random texts."""
    rows = docs.select(F.col(text).alias("text")).where("text is not null")
    total = rows.count()
    if not total:
        return []

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(u for u in pre_tokens(value) if len(u) <= CACHED_CHARS)
        top = seen.most_common(entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array([u for u, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["unit", "n"]
        )

    sampled = rows.sample(min(1.0, sample_rows / total), seed=1).repartition(4)
    merged: Counter[str] = Counter()
    for row in sampled.mapInArrow(count, "unit string, n long").collect():
        merged[row["unit"]] += row["n"]
    return [u for u, _ in merged.most_common(entries)]


def count_tokens(
    docs: DataFrame,
    model_file: str,
    text: str = "text",
    keep: list[str] | None = None,
    frequent: int = 32_768,
    sample_rows: int = 5_000,
) -> DataFrame:
    """Add ``n_tokens``: the tokens that a SentencePiece model makes of each
    whole text, without begin and end tokens.

    ``frequent`` bounds the table sent to the workers and ``sample_rows`` the
    random texts that it is drawn from; both only affect speed, never a count.
    Null and empty texts have no tokens.  Each repeated row is counted; a column
    named ``n_tokens`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(model_file)
    file = model_file.rpartition("/")[2]
    units = frequent_pre_tokens(docs, text, frequent, sample_rows)
    import sentencepiece

    local = PreTokenLengths({}, sentencepiece.SentencePieceProcessor(model_file=model_file))
    table = context.broadcast({u: local[u] for u in units})
    return with_text_columns(docs, text, "n_tokens long", lambda texts: [_lengths(table, file, texts)], keep)


_lengths_by_table: dict[int, PreTokenLengths] = {}


def _lengths(table, file: str, texts: pa.Array) -> list[int]:
    """Counts of a batch, with the cache this worker keeps for the table."""
    lengths = _lengths_by_table.get(id(table.value))
    if lengths is None:
        _lengths_by_table.clear()
        lengths = _lengths_by_table[id(table.value)] = PreTokenLengths(table.value, load_sentencepiece(file))
    return [lengths.count(t or "") for t in texts.to_pylist()]
