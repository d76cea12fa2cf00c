"""Benchmark decontamination by multi-pattern search.

The search follows Wu and Manber on words instead of characters.  Every window
of consecutive benchmark words is a pattern.  A shift table over pairs of words
tells how far the search may jump; where it can't jump, the windows that end in
the same pair are looked up by their first pair and compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table, with_text_columns

#: ASCII letters in lower case; other ASCII characters than letters and digits become blanks.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def fold_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, ASCII in lower case."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class WindowSearch:
    """Finds windows of one length in lists of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.windows = length, windows
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ends: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[tuple[bytes, ...]]]] = {}
        for window in windows:
            for at in range(self.far):
                pair = window[at : at + self.block]
                left = self.far - 1 - at
                self.shift[pair] = min(self.shift.get(pair, self.far), left)
            firsts = self.ends.setdefault(window[-self.block :], {})
            firsts.setdefault(window[: self.block], []).append(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and window of every occurrence."""
        length, far, shift = self.length, self.far, self.shift.get
        if self.block == 1:
            for at, word in enumerate(words):
                if (word,) in self.windows:
                    yield at, (word,)
            return
        at, n = length - 1, len(words)
        while at < n:
            step = shift((words[at - 1], words[at]), far)
            if step:
                at += step
                continue
            start = at - length + 1
            for window in self.ends[words[at - 1], words[at]].get((words[start], words[start + 1]), ()):
                if tuple(words[start : at + 1]) == window:
                    yield start, window
            at += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search for each window length: ``window``, and that of each shorter item."""
    found: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(fold_words(text))
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            found[length][words[at : at + length]] |= set() if item is None else {item}
    return [WindowSearch(length, dict(windows)) for length, windows in found.items()]


def mark_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 2 << 20,
    keep: list[str] | None = None,
) -> DataFrame:
    """Find benchmark passages in documents.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (sorted ids, as strings, of the items with occurring windows) and
    ``contaminated``.  Columns of the documents with these names are replaced.

    The windows are sent to every task, at most about ``block_bytes`` of
    benchmark text at a time; a larger benchmark takes several passes.  A null
    or empty text has no words; an item without words has no window; an item
    without an id marks words but isn't listed.  Repeated rows are each marked.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = 1 + int(size // block_bytes)
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    new = "n_words long, n_hit long, items array<string>, contaminated boolean, hit_words binary"
    spark, rows = docs.sparkSession, docs
    for k in range(blocks):
        part = items.where(block == k) if blocks > 1 else items
        shared = spark.sparkContext.broadcast(build_searches(((r["item"], r["words"]) for r in part.collect()), window))

        def search(texts: pa.Array, shared=shared) -> list:
            out: list[list] = [[], [], [], [], []]
            for value in texts.to_pylist():
                words = fold_words(value)
                hit, found = bytearray(len(words)), set()
                for one in shared.value:
                    for start, window_words in one.find(words):
                        hit[start : start + one.length] = b"\1" * one.length
                        found |= one.windows[window_words]
                n_hit = hit.count(1)
                for column, x in zip(out, (len(words), n_hit, sorted(found), n_hit > 0, bytes(hit)), strict=True):
                    column.append(x)
            return out

        if blocks == 1:
            return with_text_columns(docs, text, new, search, keep).drop("hit_words")
        carried = [c for c in (keep or docs.columns) if c.lower() not in {"n_words", "n_hit", "items", "contaminated"}]
        carried = list(dict.fromkeys([*carried, text]))
        before = [] if k == 0 else [F.col("items").alias("__items"), F.col("hit_words").alias("__hit")]
        rows = with_text_columns(rows.select(*carried, *before), text, new, search)
        if k:
            rows = rows.withColumns(
                {
                    "items": F.array_sort(F.array_union("items", "__items")),
                    "hit_words": _either("hit_words", "__hit"),
                }
            ).drop("__items", "__hit")
        rows = shared_table(rows, "benchmark-marks")
        shared.unpersist()
    n_hit = F.length(F.replace(F.hex("hit_words"), F.lit("00"), F.lit(""))) / 2
    rows = rows.withColumn("n_hit", n_hit.cast("long")).withColumn("contaminated", F.col("n_hit") > 0)
    wanted = [c for c in (keep or docs.columns) if c in rows.columns]
    return rows.select(*wanted, "n_words", "n_hit", "items", "contaminated")


def _either(a: str, b: str):
    """Marks set in one of two byte strings of equal length."""
    @F.pandas_udf("binary")
    def union(x: pd.Series, y: pd.Series) -> pd.Series:
        n = [len(p) for p in x]
        return pd.Series(
            [(int.from_bytes(p, "big") | int.from_bytes(q, "big")).to_bytes(k, "big") for p, q, k in zip(x, y, n)]
        )

    return union(a, b)


def items_digest(items: Iterable[str]) -> str:
    """SHA-256 of comma-joined item ids."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()
