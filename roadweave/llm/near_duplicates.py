"""Near duplicates: an exact n-gram Jaccard join in tiles.

Documents meet in a tile if they may be similar.  A tile is ordered by the size
of the shingle sets, and only sets within the band of sizes that the threshold
allows are compared.  Each set has a hashed bitmap; bits set in one bitmap
alone bound the overlap from above, and the pairs that pass are settled by
intersecting the sorted sets.

To keep the tiles from growing with the square of the corpus, documents only
meet if they agree in one of ``BANDS`` keys of min-hashes.  Two sets at the
threshold of 0.8 miss each other with odds of 5 in 100 million.  Equal sets are
handled once, so copies cost nothing here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.llm.components import connected_components
from roadweave.llm.key_filter import broadcast_keys, passes
from roadweave.llm.rows import shared_table, with_text_columns
from roadweave.llm.text_arrays import mix, row_runs, shingle_sets

BANDS, ROWS = 32, 4
BITMAP_BITS = 2048
_FACTORS = np.random.default_rng(7).integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_BAND_SEEDS = np.random.default_rng(8).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_INT64 = np.int64


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for every band of min-hashes."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(high), 2048):
        np.minimum(least, (_FACTORS[:, None] * high[None, at : at + 2048]).min(axis=1), out=least)
    return mix((least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_SEEDS).sum(axis=1, dtype=np.uint64)).view(_INT64)


def _bitmap(shingles: np.ndarray) -> bytes:
    marks = np.zeros(BITMAP_BITS, dtype=bool)
    marks[(shingles & np.uint64(BITMAP_BITS - 1)).astype(np.intp)] = True
    return np.packbits(marks).tobytes()


def _node(shingles: np.ndarray) -> int:
    """A 64-bit id for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(width: int):
    def compute(texts: pa.Array) -> list:
        sizes, nodes, keys, bitmaps = [], [], [], []
        for found in shingle_sets(texts, width):
            sizes.append(len(found))
            nodes.append(_node(found) if len(found) else None)
            keys.append(_band_keys(found) if len(found) else np.zeros(0, _INT64))
            bitmaps.append(_bitmap(found) if len(found) else None)
        offsets = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
        flat = np.concatenate(keys) if keys else np.zeros(0, _INT64)
        return [sizes, nodes, pa.ListArray.from_arrays(offsets, pa.array(flat)), bitmaps]

    return compute


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile; they follow each other, tile by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles = batch.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() != tiles[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


class Tile:
    """Distinct sets of one tile, in order of size."""

    def __init__(self, rows: pa.Table, percent: int):
        nodes, first = np.unique(rows["node"].to_numpy(), return_index=True)
        sizes = rows["n"].to_numpy()[first]
        order = np.argsort(sizes, kind="stable")
        self.rows, self.percent = first[order], percent
        self.nodes, self.sizes = nodes[order], sizes[order].astype(np.int64)
        maps = rows["bitmap"].take(pa.array(self.rows)).to_pylist()
        self.bits = np.frombuffer(b"".join(maps), dtype=np.uint64).reshape(len(maps), -1)
        self.sides = rows["side"].to_numpy()[self.rows]
        self.split = bool(len(self.sides)) and self.sides.min() != self.sides.max()

    def similar_enough(self, overlap: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
        """Whether 100 * overlap / union reaches the threshold."""
        return (100 + self.percent) * overlap >= self.percent * (self.sizes[one] + self.sizes[others])

    def possible(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others, ascending, whose size and bitmap allow a link."""
        sizes = self.sizes[others]
        low = np.searchsorted(sizes, -(-self.sizes[one] * self.percent // 100), side="left")
        high = np.searchsorted(sizes, self.sizes[one] * 100 // self.percent, side="right")
        others = others[low:high]
        if self.split:
            others = others[self.sides[others] != self.sides[one]]
        mine, theirs = self.bits[one], self.bits[others]
        alone = np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64)
        foreign = np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64)
        bound = np.minimum(self.sizes[one] - alone, self.sizes[others] - foreign)
        return others[self.similar_enough(bound, one, others)]


def _possible_edges(percent: int):
    """A spanning forest of the links that the bitmaps of a tile allow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows in _tiles(batches):
            tile = Tile(rows, percent)
            left = np.arange(len(tile.nodes))
            while len(left) > 1:
                queue, left = [left[0]], left[1:]
                while queue and len(left):
                    one = queue.pop()
                    found = tile.possible(one, left)
                    a += [tile.nodes[one]] * len(found)
                    b += tile.nodes[found].tolist()
                    queue += found.tolist()
                    left = np.setdiff1d(left, found, assume_unique=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links(percent: int):
    """For every set of a tile, a set that it is linked with, directly or not,
    and its number of links, counting copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            tile = Tile(rows, percent)
            sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"].take(pa.array(tile.rows)).to_pylist()]
            copies = rows["copies"].to_numpy()[tile.rows]
            links, parent = np.zeros(len(sets), dtype=np.int64), list(range(len(sets)))

            def root(x: int, parent=parent) -> int:
                while parent[x] != x:
                    parent[x] = parent[parent[x]]
                    x = parent[x]
                return x

            for one in range(len(sets) - 1):
                others = tile.possible(one, np.arange(one + 1, len(sets)))
                for some in np.array_split(others, 1 + len(others) // 256):
                    if not len(some):
                        continue
                    both = np.concatenate([sets[k] for k in some])
                    at = np.minimum(np.searchsorted(sets[one], both), len(sets[one]) - 1)
                    ends = np.cumsum(tile.sizes[some])
                    overlap = np.diff(np.append(0, np.cumsum(sets[one][at] == both))[np.append(0, ends)])
                    linked = some[tile.similar_enough(overlap, one, some)]
                    links[one] += copies[linked].sum()
                    links[linked] += copies[one]
                    for other in linked.tolist():
                        parent[root(other)] = root(one)
            some = np.flatnonzero(links)
            roots = tile.nodes[[root(k) for k in some.tolist()]] if len(some) else some
            columns = [pa.array(x, pa.int64()) for x in (tile.nodes[some], roots, links[some])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])

    return run


def _in_tiles(rows: DataFrame, group: str, tile_rows: int) -> DataFrame:
    """Give every row its tile.  A group of more than ``tile_rows`` is dealt into
    parts by hash, and each two parts meet in a tile of their own."""
    sizes = rows.groupBy(F.col(group).alias("__of")).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    rows = rows.join(sizes, F.col(group) == F.col("__of")).drop("__of")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumn("tile", F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other"))).drop(
        "other", "parts"
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    tile_rows: int = 4096,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more, directly or through others.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the least id
    of its group) and ``n_links`` (how many other documents it is similar to).
    A text with fewer words than ``width`` has its whole word sequence as its one
    shingle.  Null, empty and blank texts have none, and no links.  Repeated rows
    are copies of each other.  A row without an id takes its group's least id.
    Other columns are left out.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    new = "n_shingles long, node long, buckets array<long>, bitmap binary"
    signed = shared_table(with_text_columns(docs, "text", new, _signatures(width), ["doc_id"]), "shingle-signatures")

    entries = signed.select(F.explode("buckets").alias("bucket"), "node")
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = shared_table(entries.join(shared.select("bucket"), "bucket").distinct(), "bucket-members")
    # buckets with the same members would only repeat the work
    alike = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("s"))
    once = alike.groupBy("n", "s").agg(F.min("bucket").alias("bucket")).select("bucket")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n")
    )
    bitmaps = signed.select("node", F.col("n_shingles").alias("n"), "bitmap")
    wanted = members.select("node").distinct()
    bitmaps = bitmaps.join(wanted, "node", "left_semi").dropDuplicates(["node"])
    tiles = _in_tiles(members.join(once, "bucket"), "bucket", tile_rows).join(bitmaps, "node")
    tiles = tiles.select("tile", "node", "n", "bitmap", "side").repartition(parts, "tile").sortWithinPartitions("tile")
    groups = connected_components(tiles.mapInArrow(_possible_edges(percent), "a long, b long"))
    groups = shared_table(groups.join(nodes, "node"), "possible-groups")

    wanted = broadcast_keys(groups.select(F.xxhash64("doc_id").alias("key")), "key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).filter(pa.array(passes(wanted.value, batch.column(1).to_numpy())))
            for start, stop in row_runs(texts):
                found = [s for s in shingle_sets(texts.slice(start, stop - start), width) if len(s)]
                columns = [[_node(s) for s in found], [s.tobytes() for s in found], [_bitmap(s) for s in found]]
                kinds = [pa.int64(), pa.binary(), pa.binary()]
                made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(made, ["node", "shingles", "bitmap"])

    texts = docs.select("text", F.xxhash64("doc_id")).mapInArrow(sets, "node long, shingles binary, bitmap binary")
    tiles = _in_tiles(groups, "root", tile_rows).join(texts, "node")
    tiles = tiles.select("tile", "node", "n", "bitmap", "side", "copies", "shingles")
    tiles = tiles.repartition(parts, "tile").sortWithinPartitions("tile")
    links = shared_table(tiles.mapInArrow(_links(percent), "a long, b long, links long"), "links")

    roots = connected_components(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = nodes.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    nodes = shared_table(nodes, "linked-sets")
    least = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    nodes = nodes.join(least, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "n_shingles", "node").join(nodes, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
