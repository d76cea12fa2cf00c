"""Islands of a directed graph: groups of vertices that can all reach each other.

The vertices are cut into blocks.  Each block finds the islands among its own links, all
blocks in parallel, and every island becomes one vertex.  Only islands that a path can enter
from another block and leave again may still grow, so only those go on to the next round, which
has fewer and larger blocks, until one task sees all that is left.  Road networks shrink to
their borders in the first round.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .border_graph import MAX_BLOCK, MIN_BLOCK, ONE_TASK, vertex_blocks

# The block function runs in Python workers, which may not have this package
# installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a block: a link inside it, and a vertex that a link to or from another block leaves or enters.
INSIDE, LEFT, ENTERED = 0, 1, 2


def _reached(starts, links: dict[int, list[int]], seen: set[int]) -> list[int]:
    """All vertices that links lead to from ``starts`` and that weren't seen, each one after those
    that were reached from it."""
    done = []
    for start in starts:
        if start in seen:
            continue
        seen.add(start)
        stack = [(start, iter(links.get(start, ())))]
        while stack:
            v, rest = stack[-1]
            for w in rest:
                if w not in seen:
                    seen.add(w)
                    stack.append((w, iter(links.get(w, ()))))
                    break
            else:
                stack.pop()
                done.append(v)
    return done


def _block_islands(rows: pd.DataFrame) -> pd.DataFrame:
    """Lowest vertex of the island of every vertex of a block, by forward and backward reach, and
    whether a path can come from another block to the island and go on to another one."""
    out, into = defaultdict(list), defaultdict(list)
    left, entered, vertices = [], [], {}
    for kind, src, dst in zip(*(rows[c].tolist() for c in ("kind", "src", "dst"))):
        vertices[src] = vertices[dst] = None
        if kind == INSIDE:
            out[src].append(dst)
            into[dst].append(src)
        else:
            (left if kind == LEFT else entered).append(src)
    island, seen = {}, set()
    for v in reversed(_reached(vertices, out, set())):
        members = _reached([v], into, seen)
        island.update(dict.fromkeys(members, min(members, default=v)))
    grows = set(_reached(entered, out, set())) & set(_reached(left, into, set()))
    return pd.DataFrame([(v, i, v in grows) for v, i in island.items()], columns=["id", "island", "grows"])


def islands(links: DataFrame, vertex_xy: DataFrame, blocks: int | None = None, one_task: int = ONE_TASK) -> DataFrame:
    """``id``, ``island`` and ``size`` of every vertex: the lowest id among the vertices that it can
    reach and that can reach it, itself included, and how many they are.

    ``links``: tail and head.  ``vertex_xy``: id, lon, lat of every vertex, with null coordinates
    where they are unknown.  ``one_task`` is the number of links that one task takes whole."""
    checkpoint_dir(links.sparkSession)
    vertex_xy = vertex_xy.checkpoint(eager=True)
    if blocks is None:
        total, cores = vertex_xy.count(), links.sparkSession.sparkContext.defaultParallelism
        blocks = max(1, -(-total // min(MAX_BLOCK, max(MIN_BLOCK, -(-total // (2 * cores))))))
    place = vertex_blocks(vertex_xy, blocks)
    names = vertex_xy.select("id", F.col("id").alias("island"))
    links = links.select(F.col("tail").alias("src"), F.col("head").alias("dst")).where("src != dst").distinct()
    while True:
        for end in ("src", "dst"):
            links = links.join(place.select(F.col("id").alias(end), F.col("block").alias(f"{end}_block")), end)
        links = links.checkpoint(eager=True)
        row = lambda kind, end, other: F.struct(
            F.col(f"{end}_block").alias("block"), F.lit(kind).alias("kind"), F.col(end).alias("src"), F.col(other).alias("dst")
        )
        inside = F.array(row(INSIDE, "src", "dst"))
        between = F.array(row(LEFT, "src", "src"), row(ENTERED, "dst", "dst"))
        rows = links.select(F.explode(F.when(F.col("src_block") == F.col("dst_block"), inside).otherwise(between)).alias("r"))
        rows = rows.select("r.*").repartition(4 * blocks, "block")
        found = rows.groupBy("block").applyInPandas(_block_islands, "id long, island long, grows boolean").checkpoint(eager=True)
        merged = found.select(F.col("id").alias("island"), F.col("island").alias("into"))
        names = names.join(merged, "island", "left").select("id", F.coalesce("into", "island").alias("island"))
        if blocks == 1:
            break
        for end in ("src", "dst"):
            grown = found.where("grows").select(F.col("id").alias(end), F.col("island").alias(f"{end}_island"))
            links = links.join(grown, end)
        links = links.select(F.col("src_island").alias("src"), F.col("dst_island").alias("dst")).where("src != dst").distinct()
        links = links.checkpoint(eager=True)
        fewer = 1 if links.count() <= one_task else max(1, blocks // 8)
        place = place.withColumn("block", F.floor(F.col("block") * fewer / blocks).cast("int"))
        blocks = fewer
    names = names.checkpoint(eager=True)
    return names.join(names.groupBy("island").agg(F.count("*").alias("size")), "island").select("id", "island", "size")
