"""Removal of passages that occur elsewhere, by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place.  Finding those takes the order of all suffixes up to that length,
but only suffixes that can have a twin need sorting:

1. Every string of ``length`` bytes is known by its anchor, the part of 32 bytes
   in it with the least hash.  Equal strings have equal anchors.
2. Runs of text whose anchors occur twice or more are dealt out by anchor.
3. Each task sorts its suffixes deep-shallow: by words of eight bytes to a
   shallow depth; the groups still tied, whose common prefixes are long, are
   ordered like a blind trie, jumping from one branching word to the next.
4. An anchor at very many places, as in a licence text, would fill its task.  Its
   runs are halved, by how far from the anchor their strings start, until few enough
   share the text that a half's strings have in common.  Equal pieces are merged on
   the way, and pieces whose common text occurs once are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadweave.llm.key_filter import broadcast_keys, may_be_in, passes
from roadweave.llm.rows import shared_table, small_batches
from roadweave.llm.text_arrays import _BYTE_CODES, SEGMENT_BYTES, mix, row_runs, text_bytes

ANCHOR_BYTES = 32
_BASE = 0xD6E8FEB86659FD93
#: Words of eight bytes compared before the tied groups are ordered as tries.
SHALLOW_WORDS = 4
#: Suffixes sorted at once; the runs of an anchor that may have more are halved first.
SORTED_AT_ONCE = 400_000


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes at every position."""
    hashes, span = _BYTE_CODES[data], 1
    while span < ANCHOR_BYTES:
        hashes = hashes[:-span] * np.uint64(pow(_BASE, span, 2**64)) + hashes[span:]
        span *= 2
    return mix(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, ...]]:
    """First start of a segment of text, the hash at every position, the anchor of
    the string at every start, and whether that string stays in its row."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for at in range(0, len(data) - length + 1, SEGMENT_BYTES):
        hashes = _anchor_hashes(data[at : at + SEGMENT_BYTES + length - 1])
        anchors = _least(hashes, length - ANCHOR_BYTES + 1)
        starts = np.arange(at, at + len(anchors))
        yield at, hashes, anchors, starts + length <= ends[at : at + len(anchors)]


def anchor_places(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The anchors' hashes, once for every place where an anchor stands."""
    width = length - ANCHOR_BYTES + 1
    for _, hashes, anchors, valid in _segments(data, offsets, length):
        # a place is an anchor if its hash is the least of a string around it
        around = np.zeros(len(anchors) + 2 * (width - 1), dtype=np.uint64)
        around[width - 1 : width - 1 + len(anchors)] = np.where(valid, anchors, np.uint64(0))
        yield hashes[hashes == ~_least(~around, width)]


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring string starts that share an anchor: first start, end
    of the starts, and the anchor's hash.  No string crosses a row's end."""
    for at, _, anchors, valid in _segments(data, offsets, length):
        change = np.ones(len(anchors) + 1, dtype=bool)
        change[1:-1] = (anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(change)
        first, last = edges[:-1], edges[1:]
        keep = valid[first]
        yield first[keep] + at, last[keep] + at, anchors[first[keep]]


def repeated_suffixes(pool: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes share their first ``length`` bytes with another one."""
    words = np.concatenate([pool, np.zeros(8, np.uint8)]).astype(np.uint64)
    for span in (1, 2, 4):
        words = (words[:-span] << np.uint64(8 * span)) | words[span:]
    # the last word may overlap the one before it
    places = np.minimum(np.arange(0, length, 8), length - 8)
    twin = np.zeros(len(starts), dtype=bool)
    active, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)

    def split(active: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by the keys; keep groups of two and more."""
        order = np.lexsort(keys[::-1])
        active, keys = active[order], [k[order] for k in keys]
        new = np.zeros(len(active) + 1, dtype=bool)
        new[[0, -1]] = True
        for k in keys:
            new[1:-1] |= k[1:] != k[:-1]
        group = np.cumsum(new[:-1]) - 1
        tied = ~(new[:-1] & new[1:])
        return active[tied], group[tied]

    for place in places[:SHALLOW_WORDS]:
        if len(active):
            active, group = split(active, group, words[starts[active] + place])
    deep = places[SHALLOW_WORDS:]
    while len(active):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        leader = np.repeat(active[first], np.diff(np.append(first, len(active))))
        branch = np.full(len(active), len(deep))
        for k in range(len(deep) - 1, -1, -1):
            branch[words[starts[active] + deep[k]] != words[starts[leader] + deep[k]]] = k
        same = branch == len(deep)
        same_as_other = same & (active != leader)
        twin[active[same_as_other]] = True
        twin[leader[same_as_other]] = True
        active, group, branch = active[~same], group[~same], branch[~same]
        if len(active):
            active, group = split(active, group, branch, words[starts[active] + deep[branch]])
    return twin


def _sorted_runs(length: int):
    """Repeated stretches of the runs of each anchor, which follow each other."""

    def sort(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        known: dict[bytes, int] = {}
        which = np.array([known.setdefault(run, len(known)) for run in table["run"].to_pylist()], dtype=np.int64)
        runs, copies = list(known), np.bincount(which)
        sizes = np.array([len(r) for r in runs], dtype=np.int64)
        counts = sizes - length + 1
        offsets = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(runs)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        twin = repeated_suffixes(np.frombuffer(b"".join(runs), np.uint8), offsets[owner] + inside, length)
        twin |= copies[owner] > 1
        edge = np.append(True, (owner[1:] != owner[:-1]) | (twin[1:] != twin[:-1]))
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(owner))
        first, last = first[twin[first]], last[twin[first]]
        # every occurrence of a run gets the stretches of the run
        stretches = np.bincount(owner[first], minlength=len(runs))
        before = np.cumsum(stretches) - stretches
        row = np.repeat(np.arange(len(which)), stretches[which])
        nth = np.arange(len(row)) - np.repeat(np.cumsum(stretches[which]) - stretches[which], stretches[which])
        pick = before[which[row]] + nth
        at = table["at"].to_numpy()[row]
        columns = [table["body"].to_numpy()[row], at + inside[first[pick]], at + inside[last[pick] - 1] + length]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["body", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, suffixes = [], 0
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            sizes = np.diff(np.frombuffer(batch.column(3).buffers()[1], np.int32)[batch.column(3).offset :][: len(batch) + 1])
            done = 0
            for cut in np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])).tolist() if len(batch) else []:
                part = batch.slice(done, cut - done)
                more = suffixes + int((sizes[done:cut] - length + 1).sum())
                new_anchor = cut or not held or held[-1].column(0)[-1].as_py() != anchors[0]
                if more >= SORTED_AT_ONCE and new_anchor:
                    yield sort([*held, part])
                    held, suffixes, done = [], 0, cut
            if done < len(batch):
                held.append(batch.slice(done))
                suffixes += int((sizes[done:] - length + 1).sum())
        if held:
            yield sort(held)

    return run


def _by_anchor_place(length: int):
    """Cut runs wherever their strings' first anchor changes, and add ``ahead``: how
    many bytes the anchor stands behind the first string's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple] = []
            for anchor, body, at, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                first, starts = 0, len(text) - length + 1
                for place in np.flatnonzero(_anchor_hashes(np.frombuffer(text, np.uint8)).view(np.int64) == anchor).tolist():
                    if first < starts:
                        last = min(place, starts - 1)
                        pieces.append((body, at + first, text[first : last + length], place - first))
                    first = place + 1
            columns = [list(c) for c in zip(*pieces, strict=True)] or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32()]
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(made, ["body", "at", "run", "ahead"])

    return run


def _halves(pieces: DataFrame, size: int, length: int) -> DataFrame:
    """Cut pieces so that ``ahead // size`` is the same for all strings of each."""
    least = F.expr(f"ahead - length(run) + {length}")
    edge = F.greatest(least, F.expr(f"ahead - ahead % {size}"))
    pieces = pieces.withColumns({"least": least, "edge": edge})
    near = F.expr(f"struct(at, substring(run, 1, ahead - edge + {length}) AS run, ahead)")
    far = F.expr("struct(at + ahead - edge + 1 AS at, substring(run, ahead - edge + 2) AS run, edge - 1 AS ahead)")
    cut = F.explode(F.when(F.col("least") < F.col("edge"), F.array(near, far)).otherwise(F.array(near)))
    return pieces.select("body", "settled", cut.alias("piece")).select("body", "settled", "piece.*")


def _core(size: int, length: int) -> Column:
    """Hash of the text that all strings have in common whose anchor is equally far
    ahead, in steps of ``size``."""
    common = F.expr(f"substring(run, ahead % {size} + 1, {length - size + 1})")
    return F.xxhash64(F.lit(size), F.expr(f"ahead div {size}"), common)


def _common_stretches(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The runs of common anchors as equal stretches (body, start, end), and pieces of
    the rest that can be sorted (anchor, body, at, run)."""
    pieces = runs.mapInArrow(_by_anchor_place(length), "body long, at long, run binary, ahead int")
    pieces = pieces.withColumn("settled", F.lit(False))
    # at first a run is one piece, whose strings have the anchor in common; then by powers of two
    size, equal, few = length - ANCHOR_BYTES + 1, None, None
    while size:
        digest = F.unhex(F.sha2("run", 256)).alias("digest")
        pieces = shared_table(_halves(pieces, size, length).select("*", digest), "common-pieces")
        # one piece of each text goes on, to be compared with those that share a part of it
        one = F.any_value(F.struct("body", "at", "run", "ahead")).alias("one")
        merged = pieces.groupBy("digest").agg(one, F.count("*").alias("copies"), F.bool_or("settled").alias("settled"))
        merged = shared_table(merged.select("digest", "one.*", "copies", "settled"), "merged-pieces")
        found = pieces.where("NOT settled").join(merged.where("copies > 1").select("digest"), "digest", "left_semi")
        found = found.select("body", F.col("at").alias("start"), (F.col("at") + F.length("run")).alias("end"))
        equal = found if equal is None else equal.union(found)
        settled = (F.col("settled") | (F.col("copies") > 1)).alias("settled")
        rest = merged.select("body", "at", "run", "ahead", settled, _core(size, length).alias("core"))
        suffixes = F.sum(F.length("run") - length + 1).alias("suffixes")
        cores = rest.groupBy("core").agg(suffixes, F.count("*").alias("n")).where("n > 1")
        cores = shared_table(cores, "shared-cores")
        rest = rest.where(may_be_in(cores, "core", F.col("core")))
        many = cores.where(F.col("suffixes") > SORTED_AT_ONCE)
        # at size 1 the common text is the whole string, which merging left once
        size = 0 if size == 1 or many.isEmpty() else 1 << (size - 1).bit_length() - 1
        if size:
            common = may_be_in(many, "core", F.col("core"))
            pieces, rest = rest.where(common).drop("core"), rest.where(~common)
        rest = rest.select(F.col("core").alias("anchor"), "body", "at", "run")
        few = rest if few is None else few.union(rest)
    return equal, few


def repeated_runs(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame | None]:
    """The runs of ``text`` whose anchors occur twice or more: those of anchors with
    at most ``SORTED_AT_ONCE`` suffixes, and those of common ones, if there are any."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_runs(batch.column(0)):
                for found in anchor_places(*text_bytes(batch.column(0).slice(start, stop - start)), length):
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["anchor"])

    seen = docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    seen = shared_table(seen, "repeated-anchors")
    repeated = broadcast_keys(seen, "anchor")
    # each place is in so many strings; a rare anchor that passes by chance does no harm
    often = broadcast_keys(seen.where(F.col("count") > SORTED_AT_ONCE // (length - ANCHOR_BYTES + 1)), "anchor")

    def runs(batches: Iterator[pa.RecordBatch], common: bool) -> Iterator[pa.RecordBatch]:
        bodies_seen: set[int] = set()  # a task sends one of its copies
        for batch in batches:
            for begin, stop in row_runs(batch.column(0)):
                data, offsets = text_bytes(batch.column(0).slice(begin, stop - begin))
                bodies = batch.column(1).slice(begin, stop - begin).to_numpy()
                new = np.array([b not in bodies_seen and not bodies_seen.add(b) for b in bodies.tolist()])
                whole = data.tobytes()
                for first, last, found in anchored_runs(data, offsets, length):
                    row = np.searchsorted(offsets, first, side="right") - 1
                    keep = passes(repeated.value, found.view(np.int64)) & new[row]
                    keep &= passes(often.value, found.view(np.int64)) == common
                    first, last, row, found = first[keep], last[keep], row[keep], found[keep]
                    texts = [whole[a:b] for a, b in zip(first.tolist(), (last + length - 1).tolist(), strict=True)]
                    columns = [found.view(np.int64), bodies[row], first - offsets[row]]
                    made = [*[pa.array(c, pa.int64()) for c in columns], pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(made, ["anchor", "body", "at", "run"])

    kind = "anchor long, body long, at long, run binary"
    texts = docs.select("text", "body")
    common = texts.mapInArrow(lambda batches: runs(batches, True), kind) if often.value.any() else None
    return texts.mapInArrow(lambda batches: runs(batches, False), kind), common


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Cut every string of ``length`` or more UTF-8 bytes that occurs at two or
    more places, in one document or several, from all of them.

    Returns for every row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept``, the remaining bytes joined.  A cut can fall
    inside a character.  Strings are judged on the input, and never reach from one
    document into the next.  A null text is empty.  Repeated rows are copies of each
    other.  Other columns are left out.
    """
    if length < ANCHOR_BYTES + 8:
        raise ValueError(f"length must be at least {ANCHOR_BYTES + 8} bytes")
    small_batches(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("body"))
    copies = docs.groupBy("body").agg(F.count("*").alias("copies"))
    found, common = repeated_runs(docs, length)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if common is not None:
        equal, few = _common_stretches(common, length)
        found = found.union(few)
    found = found.repartition(parts, "anchor").sortWithinPartitions("anchor")
    stretches = found.mapInArrow(_sorted_runs(length), "body long, start long, end long")
    if common is not None:
        stretches = stretches.union(equal)
    stretches = stretches.groupBy("body").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    cuts = shared_table(copies.where("copies > 1").join(stretches, "body", "full"), "repeated-stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for value, copies, stretches in zip(*[c.to_pylist() for c in batch.columns[1:]], strict=True):
                data = value.encode("utf-8", "replace")
                whole = [(0, len(data))] if copies and len(data) >= length else []
                kept, at, removed, spans = [], 0, 0, 0
                for start, end in whole or sorted((s["start"], s["end"]) for s in stretches or ()):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans, at = spans + 1, start
                    removed += max(0, end - at)
                    at = max(at, end)
                out.append((len(data), removed, spans, b"".join([*kept, data[at:]])))
            columns = [list(c) for c in zip(*out, strict=True)] or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(cuts, "body", "left").select("doc_id", "text", "copies", "stretches")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
