"""Snap GPS pings to network links continuously as they arrive.

The pings are read with Structured Streaming's file source and a declared
schema.  Redelivered copies are dropped by ``dropDuplicates("ping_id")``,
whose state remembers every id seen, so a copy is dropped however late it
comes.  Each micro-batch is snapped against the fixed link table (written
once to the shared folder before the stream starts) and written to the sink
folder ``batch=<id>`` in overwrite mode: a batch replayed after a failure
replaces its own output instead of adding rows, and the checkpoint records
which batches are done, so a restarted stream neither loses nor repeats pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import snap

OUTPUT_COLUMNS = ["ping_id", "link_id", "distance_m", "lon", "lat", "fraction"]


def start_ping_snapping(
    spark: SparkSession,
    pings_path: str,
    segments_path: str,
    sink_path: str,
    checkpoint_path: str,
    max_distance: float = 50.0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
):
    """Start the stream and return its StreamingQuery.  ``pings_path`` is a
    folder or a glob (with ``base_path`` its folder) of Parquet files;
    ``segments_path`` holds the link segments (link_id, a_lon, a_lat, b_lon,
    b_lat) as Parquet."""
    reader = spark.readStream.schema(schemas.GPS_PINGS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pings = (
        reader.parquet(pings_path)
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("ping_id", "lon", "lat")
        .dropDuplicates(["ping_id"])
    )

    def snap_batch(batch: DataFrame, batch_id: int) -> None:
        segments = batch.sparkSession.read.parquet(segments_path)
        out = snap.nearest_link(batch, segments, max_distance)
        out.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{sink_path}/batch={int(batch_id)}")

    writer = pings.writeStream.foreachBatch(snap_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The snapped pings written so far."""
    return spark.read.parquet(sink_path).select(*OUTPUT_COLUMNS)
