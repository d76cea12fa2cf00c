"""Observed speeds on the network, from vehicle positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from .snap import nearest_link, unique_located_pings


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def _turn(a: Column, b: Column) -> Column:
    """Degrees between two headings, the short way round."""
    return F.abs(F.pmod(a - b + 180.0, F.lit(360.0)) - 180.0)


def link_speeds(pings: DataFrame, segments: DataFrame, max_distance: float) -> DataFrame:
    """Median speed of each link in every UTC hour of the day.

    A ping counts for the nearest link within ``max_distance`` metres; on a
    two-way road, for the direction closer to its heading (the lower link id if
    both are as close).  Pings without a usable speed or heading are left out, and
    copies count once.  ``segments``: forward_id, reverse_id (null if one-way),
    from_lon, from_lat, to_lon, to_lat, speed_mps.  Returns link_id, hour, pings,
    median_speed, and speed_share, the median as a share of the link's own speed.
    """
    speed, heading = F.col("speed_mps").cast("double"), F.col("heading_deg").cast("double")
    hour = F.pmod(F.floor(F.unix_seconds("recorded_at") / 3600), F.lit(24)).cast("int")
    usable = pings.where(_finite(speed) & _finite(heading) & (speed >= 0))
    seen = unique_located_pings(usable, speed.alias("seen_speed"), heading.alias("heading"), hour.alias("hour"))
    # The observation travels inside the key, so the pings are read and shuffled
    # without a second join.
    keyed = seen.select(F.struct("ping_id", "seen_speed", "heading", "hour").alias("ping_id"), "lon", "lat")
    lines = segments.select(
        F.col("forward_id").alias("link_id"),
        F.col("from_lon").alias("a_lon"),
        F.col("from_lat").alias("a_lat"),
        F.col("to_lon").alias("b_lon"),
        F.col("to_lat").alias("b_lat"),
    )
    matched = nearest_link(keyed, lines, max_distance).where(F.col("link_id").isNotNull())
    along = geo.bearing("from_lon", "from_lat", "to_lon", "to_lat")
    against = geo.bearing("to_lon", "to_lat", "from_lon", "from_lat")
    roads = segments.select("forward_id", "reverse_id", "speed_mps", along.alias("along"), against.alias("against"))
    driven = matched.select(F.col("link_id").alias("forward_id"), "ping_id.*").join(roads, "forward_id")
    backwards = F.col("reverse_id").isNotNull() & (
        _turn(F.col("heading"), F.col("against")) < _turn(F.col("heading"), F.col("along"))
    )
    driven = driven.withColumn("link_id", F.when(backwards, F.col("reverse_id")).otherwise(F.col("forward_id")))
    middle = driven.groupBy("link_id", "hour").agg(
        F.count("*").alias("pings"), F.median("seen_speed").alias("median_speed"), F.first("speed_mps").alias("own")
    )
    return middle.select(
        "link_id", "hour", "pings", "median_speed", F.try_divide("median_speed", "own").alias("speed_share")
    )
