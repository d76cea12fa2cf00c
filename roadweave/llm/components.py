"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Every (a, b) with the least b of its a.  The minimum is taken before the
    join, so a node with very many neighbours isn't gathered in one task."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
    return edges.join(least, F.col("a") == F.col("of")).select("a", "b", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of
    the edges (``a``, ``b``).

    Large-star and small-star steps take turns until nothing changes; the number
    of turns grows with the logarithm of the longest chain.  A row with a null end
    is ignored.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current = shared_table(current, "component-edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        small = _least_neighbours(large.distinct())
        # each node points to the least one that any of its neighbours knows
        linked = small.select("a", F.col("m").alias("b")).union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        current = shared_table(linked.where("a > b").distinct(), "component-edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
