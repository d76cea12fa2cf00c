"""Best-fit packing of documents into training sequences of one length.

Documents are tokenized once and cut into pieces that fit a sequence.  How the
pieces share sequences depends on their lengths alone, so it is decided on the
histogram of lengths, which never has more rows than a sequence has tokens:

1. A configuration is a multiset of lengths that fit one sequence.  The linear
   program asks for the fewest configurations, whole or in part, that cover all
   lengths.  Multiplicative weights solve it: lengths that lag behind weigh more,
   and a knapsack program finds the configuration of the highest worth.
2. The solution is rounded down to whole sequences, and the few lengths left over
   go into the fullest sequence that has room.
3. Every length's pieces are numbered across all tasks and take their places by
   number.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table, small_batches
from roadweave.llm.text_arrays import row_runs
from roadweave.llm.token_files import _byte_letters

#: How the tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Group = tuple[tuple[int, ...], int]
"""The lengths in a sequence and how many sequences are filled like that."""


class ByteTokenizer:
    """Token ids of a byte-level vocabulary in a tokenizer file.

    The merges are applied by tiktoken, which is several times faster; the file's own
    library takes over where its pattern search gives up, as in megabytes of blanks.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        codes = {letter: byte for byte, letter in _byte_letters().items()}
        ranks = {bytes(map(codes.get, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.whole = Tokenizer.from_file(path)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def load_tokenizer(file: str) -> ByteTokenizer:
    """The tokenizer of a file, once for each worker."""
    return ByteTokenizer(SparkFiles.get(file))


def best_fillings(worth: np.ndarray) -> np.ndarray:
    """For every room, one length of the filling that is worth the most; the rest of it
    is that of the room left.  0 stands for a token that stays free."""
    best, last = np.zeros(len(worth)), np.zeros(len(worth), dtype=np.int64)
    for room in range(1, len(worth)):
        values = best[room - 1 :: -1] + worth[1 : room + 1]
        length = int(values.argmax())
        if values[length] > best[room - 1]:
            best[room], last[room] = values[length], length + 1
        else:
            best[room] = best[room - 1]
    return last


def fractional_configurations(counts: np.ndarray, rounds: int = 30, pace: float = 100.0) -> dict[tuple[int, ...], float]:
    """Configurations and how often each is used, not always whole, covering nearly all
    of ``counts``, the number of pieces of every length.

    Each round prices the lengths at their size times a weight.  One knapsack program
    then gives the best configuration around every length; it is used until half of its
    scarcest length is covered.  Covering a length lowers its weight for the next round.
    """
    capacity = len(counts) - 1
    share_of_room = np.arange(capacity + 1) / capacity
    left, used = counts.astype(float), defaultdict(float)
    for _ in range(rounds):
        weights = np.exp(pace * (left / np.maximum(counts, 1) - 1) / capacity)
        last = best_fillings(np.where(left >= 1, share_of_room * weights, -1.0)).tolist()
        for length in np.flatnonzero(left >= 1)[::-1].tolist():
            found, room = [length], capacity - length
            while room:
                if last[room]:
                    found.append(last[room])
                room -= max(1, last[room])
            times = Counter(found)
            share = min(left[n] / k for n, k in times.items()) / 2
            if share >= 0.5:
                used[tuple(sorted(found, reverse=True))] += share
                for n, k in times.items():
                    left[n] -= share * k
    return used


def fill_best_fit(counts: np.ndarray, groups: list[Group]) -> list[Group]:
    """Add pieces to the groups of sequences, the longest first, each to the fullest
    sequence with room for it or else to a new one."""
    capacity = len(counts) - 1
    by_room: dict[int, list[Group]] = defaultdict(list)
    rooms: list[int] = []

    def add(room: int, group: Group) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append(group)

    for lengths, times in groups:
        add(capacity - sum(lengths), (lengths, times))
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            place = bisect_left(rooms, length)
            if place == len(rooms):
                add(capacity, ((), left))
            room = rooms[place]
            lengths, times = by_room[room].pop()
            if not by_room[room]:
                del rooms[place]
            if times > left:
                add(room, (lengths, times - left))
            taken = min(times, left)
            add(room - length, ((*lengths, length), taken))
            left -= taken
    return [group for room in rooms for group in by_room[room]]


def pack_lengths(counts: np.ndarray) -> list[Group]:
    """Groups of equally filled sequences that hold ``counts[n]`` pieces of every
    length ``n``; the longest length is that of a sequence."""
    left, groups = counts.copy(), []
    groups.append(((len(counts) - 1,), int(left[-1])))
    left[-1] = 0
    for lengths, times in fractional_configurations(left).items():
        if whole := int(times):
            groups.append((lengths, whole))
            np.subtract.at(left, list(lengths), whole)
    return fill_best_fit(left, [g for g in groups if g[1]])


def _places(groups: list[Group]) -> dict[int, np.ndarray]:
    """For every length, one row for each place that it has in a group: the number of
    the first piece there, the first sequence and the offset in the sequence."""
    rows, taken, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, times in groups:
        offset = 0
        for length in lengths:
            rows[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(r, dtype=np.int64).T for length, r in rows.items()}


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``) in pieces.  ``part`` and ``nth`` number
    the pieces of each length within a task."""
    small_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    file = tokenizer_file.rpartition("/")[2]
    names = ["doc_id", "piece", "start", "length", "nth", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = load_tokenizer(file), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first, last in row_runs(batch.column(1)):
                texts = batch.column(1).slice(first, last - first).to_pylist()
                ids = [np.append(tokenizer.encode(t or ""), np.uint32(end_id)) for t in texts]
                sizes = np.array([len(i) for i in ids], dtype=np.int64)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(ids)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                short = sizes - capacity * (counts - 1)  # the first piece
                length = np.where(piece == 0, short[row], capacity)
                start = np.where(piece == 0, 0, short[row] + capacity * (piece - 1))
                order = np.argsort(length, kind="stable")
                alike = np.flatnonzero(np.append(True, np.diff(length[order]) != 0))
                nth = np.empty(len(row), dtype=np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(alike, np.diff(np.append(alike, len(row))))
                nth += seen[length]
                np.add.at(seen, length, 1)
                offsets = np.append(0, np.cumsum(length)).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).view(np.int32)))
                columns = [batch.column(0).slice(first, last - first).take(pa.array(row)), pa.array(piece.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (start, length, nth)), tokens], names)
            pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    made = docs.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, nth long, tokens array<int>")
    return made.withColumn("part", F.spark_partition_id())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and pack the documents into as
    few sequences of ``capacity`` tokens as possible.

    Only documents longer than a sequence are cut, into pieces that fill one; the first
    piece may be shorter.  Returns for every piece ``doc_id``, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``tokens``, ``sequence_id`` and ``offset``,
    its place in the sequence.  Null and empty texts have the end id only.  Repeated rows
    are packed each on their own.  Other columns are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = shared_table(tokenized_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces")
    counted = shared_table(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(_places(pack_lengths(counts)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, length, n, before in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                first, sequence, offset = places.value[length]
                for at in range(0, n, 100_000):
                    nth = np.arange(at, min(n, at + 100_000))
                    place = np.searchsorted(first, before + nth, side="right") - 1
                    columns = [sequence[place] + before + nth - first[place], offset[place]]
                    same = [np.full(len(nth), part, dtype=np.int32), np.full(len(nth), length)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (*same, nth, *columns)], ["part", "length", "nth", "sequence_id", "offset"]
                    )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kind = "part int, length long, nth long, sequence_id long, offset long"
    placed = shared_table(numbered.mapInArrow(number, kind), "piece-places")
    return pieces.join(placed, ["part", "length", "nth"]).select(
        "doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The tokens of every sequence of packed pieces, in one row each."""
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "tokens"))).alias("pieces"))
    return rows.select("sequence_id", F.flatten("pieces.tokens").alias("tokens"))
