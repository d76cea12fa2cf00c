"""Sharding by sampled splitters.

A size-weighted sample of keys gives quantile boundaries that cut the records
into ranges of nearly equal bytes; a range that turns out overfull is cut again
at boundaries sampled inside it.  Running sums within each range then place
every record in the shard that its bytes fall into.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadweave import session
from roadweave.llm.rows import shared_table

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
_ID_BITS = 24


def _key(doc_id: Column, text: Column) -> Column:
    """Sort key: equal texts are neighbours, ordered among each other by a hash
    of the id, so that boundaries can also fall inside a group of copies."""
    low = (1 << _ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def _range_of(boundaries: np.ndarray):
    """Number of the range that holds a key."""

    @F.pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(boundaries, key.to_numpy(), side="right").astype(np.int32))

    return find(F.col("__key"))


def _sample_keys(rows: DataFrame, n: int) -> np.ndarray:
    """About ``n`` keys, drawn without replacement with odds in proportion to size."""
    total = rows.agg(F.sum("__size")).first()[0] or 1
    order = -F.log(1 - F.rand(11)) / F.col("__size")  # the least of these are a weighted sample
    drawn = rows.select("__key", order.alias("order")).where(F.col("order") < n / total).select("__key")
    return drawn.toArrow()["__key"].to_numpy()


def _quantiles(sample: np.ndarray, parts: int) -> np.ndarray:
    """Boundaries that cut the sample into equal parts."""
    sample = np.sort(sample)
    return sample[np.arange(1, parts) * len(sample) // parts] if len(sample) else sample


def _totals(rows: DataFrame, boundaries: np.ndarray) -> list:
    found = rows.select(_range_of(boundaries).alias("range"), "__size").groupBy("range")
    return found.agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")).orderBy("range").collect()


def shard_records(
    docs: DataFrame,
    shards: int = 40,
    doc_id: str = "doc_id",
    text: str = "text",
    ranges_per_shard: int = 8,
    samples_per_range: int = 48,
) -> DataFrame:
    """Spread records over shards of nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text plus 16), ``shard`` from 0 and
    ``slot``, the gapless position within the shard; columns with these names
    are replaced.  A shard's bytes differ from the mean by less than the largest
    record.  Records with equal texts stay together except where a shard ends.
    Null texts have no bytes.  Repeated rows each take a slot.

    The driver holds ``samples_per_range`` keys and one sum for each range; there
    are ``ranges_per_shard`` ranges a shard, or one for each shuffle partition
    where those are more.
    """
    spark = docs.sparkSession
    keep = [c for c in docs.columns if c.lower() not in {"size", "shard", "slot"}]
    body = F.col(text).cast("string")
    size = F.octet_length(F.coalesce(body, F.lit(""))).cast("long") + RECORD_BYTES
    wide = docs.select(*keep, size.alias("__size"), _key(F.col(doc_id), body).alias("__key"), F.col(doc_id).alias("__id"))
    slim = shared_table(wide.select("__key", "__size", "__id"), "shard-keys")

    ranges = max(shards * ranges_per_shard, session.shuffle_partitions(spark))
    boundaries = _quantiles(_sample_keys(slim, ranges * samples_per_range), ranges)
    boundaries = np.unique(boundaries)
    totals = _totals(slim, boundaries)
    all_bytes = sum(r["bytes"] for r in totals)
    overfull = {r["range"]: r["bytes"] * ranges // all_bytes for r in totals if r["bytes"] * ranges > 2 * all_bytes}
    if overfull:
        inside = slim.where(_range_of(boundaries).isin(list(overfull)))
        pieces = 2 * sum(overfull.values())
        boundaries = np.unique(np.append(boundaries, _quantiles(_sample_keys(inside, pieces * samples_per_range), pieces)))
        totals = _totals(slim, boundaries)

    offsets, at_bytes, at_row = [], 0, 0
    for r in totals:
        offsets.append((r["range"], at_bytes, at_row))
        at_bytes, at_row = at_bytes + r["bytes"], at_row + r["rows"]
    offsets = F.broadcast(spark.createDataFrame(offsets or [(0, 0, 0)], "__range int, __bytes long, __row long"))

    def placed(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("__range").orderBy("__key", "__id", "__size")
        before = F.col("__bytes") + F.sum("__size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__size")
        index = F.col("__row") + F.row_number().over(order) - 1
        rows = rows.withColumn("__range", _range_of(boundaries)).join(offsets, "__range")
        middle = (before + F.col("__size") / 2) * shards / F.lit(max(all_bytes, 1))
        shard = F.least(F.floor(middle).cast("int"), F.lit(shards - 1))
        return rows.withColumns({"shard": shard, "__index": index})

    first = placed(slim).groupBy("shard").agg(F.min("__index").alias("__first")).collect()
    first = F.broadcast(spark.createDataFrame(first or [(0, 0)], "shard int, __first long"))
    slot = (F.col("__index") - F.col("__first")).alias("slot")
    return placed(wide).join(first, "shard").select(*keep, F.col("__size").alias("size"), "shard", slot)
