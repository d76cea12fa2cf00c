"""Snapping points to network nodes, links, ways and regions.

Every job here is a grid equi-join (``grid.contained_pairs``) followed by an
exact distance test and a ``min(struct(distance, id))`` per probe, so the work
is spread by grid cell and the result never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo
from ..session import checkpoint_dir
from . import grid

K = geo.METRES_PER_DEGREE


def search_box(lon, lat, d) -> tuple:
    """Corners of the search box around (lon, lat): the point moved ``d``
    metres at bearing 225 and at bearing 45."""
    sw = geo.offset_point(lon, lat, 225.0, d)
    ne = geo.offset_point(lon, lat, 45.0, d)
    return sw, ne


def _probe_boxes(probes: DataFrame, d: float) -> DataFrame:
    sw, ne = search_box(F.col("p_lon"), F.col("p_lat"), float(d))
    boxes = probes.select(
        "probe_id",
        "p_lon",
        "p_lat",
        sw["lon"].alias("min_x"),
        sw["lat"].alias("min_y"),
        ne["lon"].alias("max_x"),
        ne["lat"].alias("max_y"),
    )
    return grid.split_wrapped_boxes(boxes)


def nearest_in_box(probes: DataFrame, nodes: DataFrame, d: float) -> DataFrame:
    """For each probe (probe_id, p_lon, p_lat), the node (id, lon, lat) inside
    its box of size ``d`` closest to it, ties to the lowest id.  Probes with an
    empty box give no row.  Returns probe_id, node_id, distance_m."""
    pts = nodes.select(F.col("id").alias("node_id"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    pairs = grid.contained_pairs(_probe_boxes(probes, d), pts)
    dist = geo.planar_metres(F.col("p_lon"), F.col("p_lat"), F.col("x"), F.col("y"))
    best = pairs.groupBy("probe_id").agg(F.min(F.struct(dist.alias("distance_m"), F.col("node_id"))).alias("_b"))
    return best.select("probe_id", F.col("_b.node_id").alias("node_id"), F.col("_b.distance_m").alias("distance_m"))


def attempt_distances(first: float = 1000.0, attempts: int = 3, factor: float = 10.0) -> list[float]:
    """Box sizes of the growing series: first * max(1, i * factor)."""
    return [float(first) * max(1.0, i * float(factor)) for i in range(int(attempts))]


def nearest_node(
    probes: DataFrame, nodes: DataFrame, first: float = 1000.0, attempts: int = 3, factor: float = 10.0
) -> DataFrame:
    """Snap probes to the nearest node inside the first non-empty box of a growing
    series.  ``probes``: probe_id, p_lon, p_lat (null coordinates allowed);
    ``nodes``: id, lon, lat.  One row per probe: probe_id, node_id, distance_m,
    both null when the coordinates are null or every box is empty.

    Each box is searched from the inside out: first an eighth of its size, whose
    answer stands if no node outside that inner box can be nearer, then the whole
    box for the probes still open.  So a probe in a dense area meets few nodes.
    Matches are checkpointed, and the remaining probes are a cheap anti-join."""
    spark = probes.sparkSession
    checkpoint_dir(spark)
    remaining = (
        probes.where(F.col("p_lon").isNotNull() & F.col("p_lat").isNotNull())
        .select("probe_id", "p_lon", "p_lat")
        .checkpoint(eager=True)
    )
    found = None
    sizes = [(size, d) for d in attempt_distances(first, attempts, factor) for size in (d / 8, d)]
    for i, (size, d) in enumerate(sizes):
        if size < d:
            # The inner box reaches 0.7 sizes to each side; away from the poles and
            # for boxes of this size the curvature can't use up the difference to 0.5.
            if size > 50_000:
                continue
            near = nearest_in_box(remaining.where(F.abs("p_lat") < 85), nodes, size)
            hit = near.where(F.col("distance_m") <= size / 2).checkpoint(eager=True)
        else:
            hit = nearest_in_box(remaining, nodes, d).checkpoint(eager=True)
        found = hit if found is None else found.unionByName(hit)
        if i + 1 < len(sizes):
            remaining = remaining.join(hit.select("probe_id"), "probe_id", "left_anti").checkpoint(eager=True)
            if remaining.isEmpty():
                break
    all_probes = probes.select("probe_id")
    if found is None:
        return all_probes.select("probe_id", F.lit(None).cast("long").alias("node_id"), F.lit(None).cast("double").alias("distance_m"))
    return all_probes.join(found, "probe_id", "left")


def closest_node(nodes: DataFrame, lon: float, lat: float, d: float = 1000.0) -> DataFrame:
    """The node nearest to (lon, lat) inside its search box of size ``d``: zero
    or one row of id, lon, lat, distance_m.  The box bounds are constants, so the
    box is a plain range filter; the pick is a top-1 by (distance, id)."""
    sw, ne = search_box(F.lit(float(lon)), F.lit(float(lat)), float(d))
    min_x, min_y, max_x, max_y = sw["lon"], sw["lat"], ne["lon"], ne["lat"]
    inside_y = F.col("lat").between(min_y, max_y)
    inside_x = F.when(min_x <= max_x, F.col("lon").between(min_x, max_x)).otherwise(
        (F.col("lon") >= min_x) | (F.col("lon") <= max_x)
    )
    dist = geo.planar_metres(F.lit(float(lon)), F.lit(float(lat)), F.col("lon"), F.col("lat"))
    return (
        nodes.where(inside_x & inside_y)
        .select("id", "lon", "lat", dist.alias("distance_m"))
        .orderBy("distance_m", "id")
        .limit(1)
    )


def _segment_boxes(segs: DataFrame, margin_m: float, lat_ref) -> DataFrame:
    """Grow each segment's bounding box by ``margin_m`` metres; ``lat_ref`` is the
    largest absolute latitude the distance factor can use."""
    dy = margin_m / K * (1 + 1e-9) + 1e-12
    c = grid.cos_floor(lat_ref + F.lit(dy))
    dx = F.lit(dy) / c
    return segs.select(
        "*",
        (F.least("a_lon", "b_lon") - dx).alias("min_x"),
        (F.least("a_lat", "b_lat") - F.lit(dy)).alias("min_y"),
        (F.greatest("a_lon", "b_lon") + dx).alias("max_x"),
        (F.greatest("a_lat", "b_lat") + F.lit(dy)).alias("max_y"),
    )


def unique_located_pings(pings: DataFrame, *payload: Column | str) -> DataFrame:
    """Distinct ping_id with non-null coordinates (copies are identical), and any
    further columns named."""
    return (
        pings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("ping_id", "lon", "lat", *payload)
        .dropDuplicates(["ping_id"])
    )


def nearest_link(pings: DataFrame, link_segments: DataFrame, max_distance: float) -> DataFrame:
    """Snap each ping to its nearest link within ``max_distance`` metres.

    ``pings``: ping_id (of any type), lon, lat (distinct, located).  ``link_segments``:
    link_id, a_lon, a_lat, b_lon, b_lat, one row per segment in its forward
    orientation with the lowest link id of the links drawn on it.  The factor is
    the cosine of the mean latitude of the ping and both ends.  Returns
    ping_id, link_id, distance_m, lon, lat, fraction (nulls when none is near).
    """
    if not max_distance > 0:
        raise ValueError("max_distance must be positive")
    lat_ref = F.greatest(F.abs("a_lat"), F.abs("b_lat"))
    boxes = _segment_boxes(link_segments, float(max_distance), lat_ref)
    pts = pings.select("ping_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    pairs = grid.contained_pairs(boxes, pts, keep_points=True)
    c = geo.cos_deg((F.col("y") + F.col("a_lat") + F.col("b_lat")) / 3.0)
    foot = geo.segment_foot(F.col("x"), F.col("y"), F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat"), c)
    scored = pairs.select(
        "ping_id",
        "link_id",
        (F.lit(K) * foot["dist"]).alias("distance_m"),
        foot["t"].alias("t"),
        "a_lon",
        "a_lat",
        "b_lon",
        "b_lat",
    )
    near = F.struct("distance_m", "link_id", "t", "a_lon", "a_lat", "b_lon", "b_lat")
    best = scored.groupBy("ping_id").agg(F.min(F.when(F.col("distance_m") <= float(max_distance), near)).alias("_b"))
    t = F.col("_b.t")
    return best.select(
        "ping_id",
        F.col("_b.link_id").alias("link_id"),
        F.col("_b.distance_m").alias("distance_m"),
        (F.col("_b.a_lon") + t * (F.col("_b.b_lon") - F.col("_b.a_lon"))).alias("lon"),
        (F.col("_b.a_lat") + t * (F.col("_b.b_lat") - F.col("_b.a_lat"))).alias("lat"),
        F.when(
            (F.col("_b.a_lon") == F.col("_b.b_lon")) & (F.col("_b.a_lat") == F.col("_b.b_lat")), F.lit(0.0)
        ).otherwise(t).alias("fraction"),
    )


def polyline_segments(polylines: DataFrame) -> DataFrame:
    """One row per segment of each polyline (a one-point line gives one
    zero-length segment), with the line's latitude sum and point count for the
    per-line distance factor: way_id, seg, a_lon, a_lat, b_lon, b_lat, lat_sum,
    n_points, max_abs_lat."""
    n = F.size("points")
    idx = F.when(n == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), n - 2))
    lat_sum = F.aggregate("points", F.lit(0.0), lambda acc, p: acc + p["lat"])
    max_abs = F.aggregate("points", F.lit(0.0), lambda acc, p: F.greatest(acc, F.abs(p["lat"])))
    base = polylines.where(n >= 1).select(
        "way_id", "points", n.alias("n_points"), lat_sum.alias("lat_sum"), max_abs.alias("max_abs_lat"), F.explode(idx).alias("seg")
    )
    a = F.col("points")[F.col("seg")]
    b = F.when(F.col("n_points") == 1, a).otherwise(F.col("points")[F.col("seg") + 1])
    return base.select(
        "way_id",
        "seg",
        a["lon"].alias("a_lon"),
        a["lat"].alias("a_lat"),
        b["lon"].alias("b_lon"),
        b["lat"].alias("b_lat"),
        "lat_sum",
        "n_points",
        "max_abs_lat",
    )


def points_near_lines(pings: DataFrame, polylines: DataFrame, d: float) -> DataFrame:
    """Every (ping, way) pair whose distance, with one factor per line (the
    cosine of the mean latitude of the ping and all the line's points), is at
    most ``d`` metres.  Candidates come from segment boxes grown by ``d``; the
    nearest segment of a pair within ``d`` is always among them."""
    if not d > 0:
        raise ValueError("d must be positive")
    segs = polyline_segments(polylines)
    boxes = _segment_boxes(segs, float(d), F.col("max_abs_lat"))
    pts = pings.select("ping_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    pairs = grid.contained_pairs(boxes, pts)
    c = geo.cos_deg((F.col("y") + F.col("lat_sum")) / (F.col("n_points") + 1))
    foot = geo.segment_foot(F.col("x"), F.col("y"), F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat"), c)
    per_pair = pairs.groupBy("ping_id", "way_id").agg(F.min(foot["dist"]).alias("_d"))
    return per_pair.select("ping_id", "way_id", (F.lit(K) * F.col("_d")).alias("distance_m")).where(
        F.col("distance_m") <= F.lit(float(d))
    )


def points_in_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """(point_id, region_id) for every region box holding the point, edges
    included.  ``points``: point_id, x, y.  ``regions``: region_id, min_x,
    min_y, max_x, max_y."""
    return grid.contained_pairs(regions, points).select("point_id", "region_id")


def offset_points(points: DataFrame, bearing_deg: float, metres: float) -> DataFrame:
    """Move every (id, lon, lat) row by a bearing and a distance; rows with null
    coordinates are dropped."""
    moved = geo.offset_point(F.col("lon"), F.col("lat"), float(bearing_deg), float(metres))
    return points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        points.columns[0], moved["lon"].alias("lon"), moved["lat"].alias("lat")
    )

