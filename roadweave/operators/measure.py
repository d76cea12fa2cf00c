"""Distances, bearings, turn angles and extents over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from . import linear


def pair_distances(pairs: DataFrame) -> DataFrame:
    """Metres between (lon1, lat1) and (lon2, lat2) of each row of ``pairs``
    (id, lon1, lat1, lon2, lat2) by every distance method; rows with a null
    coordinate are dropped."""
    ok = F.col("lon1").isNotNull() & F.col("lat1").isNotNull() & F.col("lon2").isNotNull() & F.col("lat2").isNotNull()
    cols = [geo.distance("lon1", "lat1", "lon2", "lat2", m).alias(m) for m in geo.DISTANCE_METHODS]
    return pairs.where(ok).select(pairs.columns[0], *cols)


def link_bearings(triplets: DataFrame) -> DataFrame:
    """Heading of every link from tail to head by every bearing method.
    ``triplets``: id, tail_lon, tail_lat, head_lon, head_lat."""
    cols = [geo.bearing("tail_lon", "tail_lat", "head_lon", "head_lat", m).alias(m) for m in geo.BEARING_METHODS]
    return triplets.select("id", *cols)


def turn_angles(triplets: DataFrame) -> DataFrame:
    """Angle in radians between each incoming link a and outgoing link b at their
    shared node (a.head = b.tail, a != b).  The vectors use the cosine of the
    node's latitude for both; a zero vector gives 0.  The join key is the
    junction node, so the output is the in-degree times out-degree of each
    node, which road networks keep small."""
    a = triplets.select(
        F.col("id").alias("in_link"),
        F.col("head").alias("node_id"),
        (F.col("head_lon") - F.col("tail_lon")).alias("a_dl"),
        (F.col("head_lat") - F.col("tail_lat")).alias("a_dp"),
        F.col("head_lat").alias("node_lat"),
    )
    b = triplets.select(
        F.col("id").alias("out_link"),
        F.col("tail").alias("node_id"),
        (F.col("head_lon") - F.col("tail_lon")).alias("b_dl"),
        (F.col("head_lat") - F.col("tail_lat")).alias("b_dp"),
    )
    j = a.join(b, "node_id", "inner").where(F.col("in_link") != F.col("out_link"))
    c = geo.cos_deg(F.col("node_lat"))
    ux, uy = F.col("a_dl") * c, F.col("a_dp")
    vx, vy = F.col("b_dl") * c, F.col("b_dp")
    nu = F.sqrt(ux * ux + uy * uy)
    nv = F.sqrt(vx * vx + vy * vy)
    ratio = (ux * vx + uy * vy) / (nu * nv)
    ang = F.when((nu == 0) | (nv == 0), F.lit(0.0)).otherwise(F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))))
    return j.select("in_link", "out_link", "node_id", ang.alias("angle"))


def line_lengths(polylines: DataFrame) -> DataFrame:
    """Length in metres of every polyline (way_id, points)."""
    return polylines.select("way_id", linear.line_length(F.col("points")).alias("length_m"))


def point_extent(points: DataFrame, key: str) -> DataFrame:
    """Bounding box of each group's located points; all null when a group has
    none.  Partial aggregation runs before the shuffle, so a hot group costs
    one row per task."""
    ok = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return points.groupBy(key).agg(
        F.min(F.when(ok, F.col("lon"))).alias("min_x"),
        F.min(F.when(ok, F.col("lat"))).alias("min_y"),
        F.max(F.when(ok, F.col("lon"))).alias("max_x"),
        F.max(F.when(ok, F.col("lat"))).alias("max_y"),
    )


def geometry_extent(lines: DataFrame, key: str) -> DataFrame:
    """Merged envelope of each group's lines (key, points); lines without points
    are skipped and a group with none gets nulls."""
    env = lines.select(
        key,
        F.array_min(F.transform("points", lambda p: p["lon"])).alias("_x0"),
        F.array_min(F.transform("points", lambda p: p["lat"])).alias("_y0"),
        F.array_max(F.transform("points", lambda p: p["lon"])).alias("_x1"),
        F.array_max(F.transform("points", lambda p: p["lat"])).alias("_y1"),
    )
    return env.groupBy(key).agg(
        F.min("_x0").alias("min_x"), F.min("_y0").alias("min_y"), F.max("_x1").alias("max_x"), F.max("_y1").alias("max_y")
    )


def trip_lengths(pings: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Distance travelled, ping counts and time span of each trip.

    Consecutive located pings of a trip (by recorded_at, then ping_id) are
    paired without sending a whole trip to one task: pings are windowed per
    (trip, hour of recorded_at), each bucket keeps its first and last ping, and
    a second, much smaller window over bucket summaries pairs the last ping of
    a bucket with the first of the next.  A long trip therefore spreads over
    as many tasks as it has hours.
    """
    from pyspark.sql import Window

    trips = pings.where(F.col("trip_id").isNotNull())
    uniq = trips.dropDuplicates(["ping_id"])
    located = uniq.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "trip_id",
        "ping_id",
        "recorded_at",
        "lon",
        "lat",
        F.floor(F.unix_micros("recorded_at") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    w = Window.partitionBy("trip_id", "bucket").orderBy("recorded_at", "ping_id")
    prev = F.lag(F.struct("lon", "lat")).over(w)
    step = geo.planar_metres(prev["lon"], prev["lat"], F.col("lon"), F.col("lat"))
    order_key = F.struct("recorded_at", "ping_id", "lon", "lat")
    per_bucket = (
        located.select("trip_id", "bucket", order_key.alias("_k"), step.alias("_s"))
        .groupBy("trip_id", "bucket")
        .agg(F.min("_k").alias("first"), F.max("_k").alias("last"), F.sum("_s").alias("inner"))
    )
    wb = Window.partitionBy("trip_id").orderBy("bucket")
    prev_last = F.lag("last").over(wb)
    joint = geo.planar_metres(prev_last["lon"], prev_last["lat"], F.col("first.lon"), F.col("first.lat"))
    lengths = (
        per_bucket.select("trip_id", F.coalesce(F.col("inner"), F.lit(0.0)).alias("inner"), joint.alias("joint"))
        .groupBy("trip_id")
        .agg((F.sum("inner") + F.coalesce(F.sum("joint"), F.lit(0.0))).alias("length_m"))
    )
    counts = uniq.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.lit(1))).alias("located"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )
    return counts.join(lengths, "trip_id", "left").select(
        "trip_id", "pings", "located", F.coalesce(F.col("length_m"), F.lit(0.0)).alias("length_m"), "first_at", "last_at"
    )

