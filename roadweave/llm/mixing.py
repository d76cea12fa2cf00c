"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: how often its documents should appear on
average so that the source fills its share of the mix.  Every document draws
its own number of copies from the Poisson distribution with that mean, by
inverting the distribution at a number hashed from its id and a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table

_HASH_RANGE = float(2**53)


def _unit_hash(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / _HASH_RANGE


def source_rates(docs: DataFrame, source: str, text: str, targets: DataFrame | None, exponent: float) -> DataFrame:
    """One row for each source: its mean number of copies ``rate`` and ``steps``,
    the cumulative Poisson probabilities of 0, 1, 2, ... copies."""
    size = F.octet_length(F.coalesce(F.col(text).cast("string"), F.lit(""))) + 1
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.sum(size).alias("size"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(exponent)))
    else:
        wanted = targets.groupBy(F.col("source").cast("string").alias("of")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(wanted, F.col("source").eqNullSafe(F.col("of")), "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    rates = weighted.join(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
    # probabilities in logarithms, as exp(-rate) of a large rate is 0; the rest beyond the last step is below 2**-53
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30)
    start = F.struct((-F.col("rate")).alias("log"), F.exp(-F.col("rate")).alias("sum"), F.array(F.exp(-F.col("rate"))).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(F.col("rate")) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.when(F.col("rate") > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), last), start, add)["steps"])
    return rates.withColumn("steps", F.coalesce(steps, F.array(F.lit(1.0))))


def mix_sources(
    docs: DataFrame,
    targets: DataFrame | None = None,
    exponent: float = 0.7,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat or drop documents so that each source fills its target share of the
    bytes, and shuffle the result globally.

    ``targets`` has a column ``source`` and a ``weight`` in any unit; a source
    that it leaves out goes.  Without it a source weighs its size to the power
    ``exponent``, which lifts small sources.  The mix is about as large as the
    input.  Columns stay as they are.  A null source is a source of its own; null
    and empty texts count one byte.  Rows that are equal in id, source and
    text share one draw, so the same input always gives the same mix.
    """
    rates = shared_table(source_rates(docs, source, text, targets, exponent), "source-rates")
    draw = _unit_hash(F.lit(seed), F.col("row")[doc_id], F.col("row")[source], F.col("row")[text])
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(rates, F.col("row")[source].cast("string").eqNullSafe(F.col("source")))
    copies = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    rows = rows.withColumn("draw", draw).select("row", copies.alias("copies")).where("copies > 0")
    rows = rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("row")[doc_id], F.col("row")[text], F.col("copy"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = rows.withColumn("place", place).repartition(parts, "place").sortWithinPartitions("place")
    return shuffled.select("row.*")
