"""Linear referencing on polylines stored as ``array<struct<lon, lat>>``.

Each job joins its observations to the lines on the line id (an equi-join that
AQE can split when one line is hot) and then works on the line's point array
with higher-order functions, so a line is never exploded and regrouped.
Running lengths are summed in point order, which makes every offset, total and
cut reproducible bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo

K = geo.METRES_PER_DEGREE


def _seg_len(p: Column, q: Column) -> Column:
    return geo.planar_metres(p["lon"], p["lat"], q["lon"], q["lat"])


def cumulative_lengths(points: Column) -> Column:
    """``array<double>`` of running lengths: 0 at the first point, then each
    point adds the length of the segment ending at it.  Null line gives null."""
    n = F.size(points)
    steps = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.when(
        points.isNotNull() & (n >= 1),
        F.aggregate(
            steps,
            F.array(F.lit(0.0)),
            lambda acc, i: F.concat(acc, F.array(F.element_at(acc, -1) + _seg_len(points[i - 1], points[i]))),
        ),
    )


def line_length(points: Column) -> Column:
    """Length in metres summed in point order; 0 for a null or one-point line."""
    cum = cumulative_lengths(points)
    return F.coalesce(F.element_at(cum, -1), F.lit(0.0))


def locate(points: Column, cum: Column, d: Column) -> Column:
    """Point at ``d`` metres along the line: ``struct<lon, lat, segment, fraction>``.
    d <= 0 gives the start (segment 1, fraction 0); d >= length gives the end
    (last segment, fraction 1); otherwise the first segment whose running
    length reaches d, so a vertex belongs to the earlier segment."""
    n = F.size(points)
    total = F.element_at(cum, -1)
    j = F.element_at(F.filter(F.sequence(F.lit(1), n - 1), lambda k: cum[k] >= d), 1)
    a = points[j - 1]
    b = points[j]
    r = (d - cum[j - 1]) / (cum[j] - cum[j - 1])
    inner = F.struct(
        (a["lon"] + r * (b["lon"] - a["lon"])).alias("lon"),
        (a["lat"] + r * (b["lat"] - a["lat"])).alias("lat"),
        j.alias("segment"),
        (d / total).alias("fraction"),
    )
    first = F.struct(
        points[0]["lon"].alias("lon"), points[0]["lat"].alias("lat"), F.lit(1).alias("segment"), F.lit(0.0).alias("fraction")
    )
    last = F.struct(
        points[n - 1]["lon"].alias("lon"),
        points[n - 1]["lat"].alias("lat"),
        (n - 1).alias("segment"),
        F.lit(1.0).alias("fraction"),
    )
    return F.when(d <= 0, first).when(d >= total, last).otherwise(inner)


def trim(points: Column, f: Column, g: Column, a: Column, b: Column) -> Column:
    """The part of the line between fractions f and g of its length, given the
    located cut points ``a`` = locate(f * L) and ``b`` = locate(g * L); null when
    f >= g, the line itself for (0, 1).  Cuts outside [0, 1] land on the ends;
    a cut on an inner vertex repeats it."""
    s, t = a["segment"], b["segment"]
    middle = F.slice(points, s + 1, t - s)
    cut = F.concat(
        F.array(F.struct(a["lon"].alias("lon"), a["lat"].alias("lat"))),
        middle,
        F.array(F.struct(b["lon"].alias("lon"), b["lat"].alias("lat"))),
    )
    return F.when(f >= g, F.lit(None)).when((f == 0) & (g == 1), points).otherwise(cut)


def line_segments(polylines: DataFrame, min_points: int = 1) -> DataFrame:
    """One row per segment of each line with at least ``min_points`` points:
    way_id, seg (1-based), a_lon, a_lat, b_lon, b_lat, before_m (running
    length before the segment, summed in point order), seg_m (its own length),
    total_m, lat_sum (sum of the line's latitudes) and n_points.  A one-point
    line gives one segment from the point to itself.

    Per-line arrays are computed once per line; everything per segment is a
    plain column, so the distance math runs in generated code."""
    n = F.size("points")
    lines = polylines.where(F.col("points").isNotNull() & (n >= F.lit(max(1, int(min_points))))).select(
        "way_id",
        "points",
        n.alias("n_points"),
        cumulative_lengths(F.col("points")).alias("_cum"),
        F.aggregate("points", F.lit(0.0), lambda acc, p: acc + p["lat"]).alias("lat_sum"),
    )
    idx = F.when(F.col("n_points") >= 2, F.sequence(F.lit(0), F.col("n_points") - 2)).otherwise(F.array(F.lit(0)))
    segs = lines.select("*", F.explode(idx).alias("_i"))
    a = F.col("points")[F.col("_i")]
    b = F.when(F.col("n_points") >= 2, F.col("points")[F.col("_i") + 1]).otherwise(a)
    segs = segs.select(
        "way_id",
        (F.col("_i") + 1).alias("seg"),
        a["lon"].alias("a_lon"),
        a["lat"].alias("a_lat"),
        b["lon"].alias("b_lon"),
        b["lat"].alias("b_lat"),
        F.col("_cum")[F.col("_i")].alias("before_m"),
        F.element_at("_cum", -1).alias("total_m"),
        "lat_sum",
        "n_points",
    )
    return segs.withColumn("seg_m", geo.planar_metres("a_lon", "a_lat", "b_lon", "b_lat"))


def point_line_distances(pings: DataFrame, polylines: DataFrame) -> DataFrame:
    """Distance from each ping (ping_id, lon, lat, road_hint) to its hinted line,
    with one factor per line: the cosine of the mean latitude of the ping and
    all the line's points.  Pings meet their line's segments in an equi-join on
    the way id (AQE splits a hot way), and the least distance per ping is a
    partially aggregated minimum."""
    segs = line_segments(polylines).withColumnRenamed("way_id", "road_hint")
    j = pings.join(segs, "road_hint", "inner")
    c = geo.cos_deg((F.col("lat") + F.col("lat_sum")) / (F.col("n_points") + 1))
    foot = geo.segment_foot("lon", "lat", "a_lon", "a_lat", "b_lon", "b_lat", c)
    best = j.groupBy("ping_id", "road_hint").agg(F.min(foot["dist"]).alias("_d"))
    return best.select("ping_id", F.col("road_hint").alias("way_id"), (F.lit(K) * F.col("_d")).alias("distance_m"))


def _segment_feet(points: Column, lon: Column, lat: Column) -> Column:
    """For each segment of a line, the distance of a place from it in scaled degrees, its number
    (1-based) and where along it the foot lies: ``array<struct<dist, seg, t>>``.  The same sums as
    in ``geo.segment_foot``, in steps, so that costly values aren't worked out again."""

    def planar(i: Column) -> Column:
        a, b = points[i - 1], points[i]
        c = geo.cos_deg((lat + a["lat"] + b["lat"]) / 3.0)
        sides = {"abx": (b["lon"] - a["lon"]) * c, "aby": b["lat"] - a["lat"], "apx": (lon - a["lon"]) * c, "apy": lat - a["lat"]}
        return F.struct(i.alias("seg"), *[side.alias(name) for name, side in sides.items()])

    def along(s: Column) -> Column:
        ab2 = s["abx"] * s["abx"] + s["aby"] * s["aby"]
        t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (s["apx"] * s["abx"] + s["apy"] * s["aby"]) / ab2))
        return F.struct(s.alias("s"), F.when(ab2 == 0.0, F.lit(0.0)).otherwise(t).alias("t"))

    def foot(f: Column) -> Column:
        s, t = f["s"], f["t"]
        dx, dy = s["apx"] - t * s["abx"], s["apy"] - t * s["aby"]
        return F.struct(F.sqrt(dx * dx + dy * dy).alias("dist"), s["seg"].alias("seg"), t.alias("t"))

    segments = F.sequence(F.lit(1), F.size(points) - 1)
    return F.transform(F.transform(F.transform(segments, planar), along), foot)


def project_onto_lines(pings: DataFrame, polylines: DataFrame) -> DataFrame:
    """Foot, segment, offset and fraction of each ping on its hinted line (lines
    of at least two points).  Each segment uses the cosine of the mean latitude
    of the ping and the segment's ends; the first segment with the least
    distance wins.  A ping stays one row: its segments are compared inside it, so
    that only pings and lines are shuffled and sorted."""
    lines = polylines.where(F.size("points") >= 2).select(F.col("way_id").alias("road_hint"), "points")
    lines = lines.withColumn("_cum", cumulative_lengths(F.col("points")))
    best = F.array_min(_segment_feet(F.col("points"), F.col("lon"), F.col("lat"))).alias("_b")
    found = pings.join(lines, "road_hint", "inner").select("ping_id", "road_hint", "points", "_cum", best)
    seg, t = F.col("_b.seg"), F.col("_b.t")
    a, b = F.col("points")[seg - 1], F.col("points")[seg]
    offset = F.col("_cum")[seg - 1] + t * _seg_len(a, b)
    total = F.element_at("_cum", -1)
    return found.select(
        "ping_id",
        F.col("road_hint").alias("way_id"),
        seg.alias("segment"),
        (a["lon"] + t * (b["lon"] - a["lon"])).alias("lon"),
        (a["lat"] + t * (b["lat"] - a["lat"])).alias("lat"),
        (F.lit(K) * F.col("_b.dist")).alias("distance_m"),
        offset.alias("offset_m"),
        F.when(total == 0, F.lit(0.0)).otherwise(offset / total).alias("fraction"),
    )


def _with_cum(events: DataFrame, polylines: DataFrame) -> DataFrame:
    lines = polylines.where(F.size("points") >= 2).select("way_id", "points")
    lines = lines.withColumn("_cum", cumulative_lengths(F.col("points")))
    return events.join(lines, "way_id", "inner")


def locate_along_lines(events: DataFrame, polylines: DataFrame) -> DataFrame:
    """Coordinate at ``at_metres`` along each event's line (lines of at least two
    points): event_id, lon, lat, segment, fraction."""
    j = _with_cum(events, polylines)
    loc = locate(F.col("points"), F.col("_cum"), F.col("at_metres"))
    return j.select("event_id", loc.alias("_l")).select("event_id", "_l.lon", "_l.lat", "_l.segment", "_l.fraction")


def trim_lines(events: DataFrame, polylines: DataFrame) -> DataFrame:
    """Each event's line cut to [from_fraction, to_fraction]: event_id, points."""
    j = _with_cum(events, polylines).withColumn("_L", F.element_at("_cum", -1))
    f, g = F.col("from_fraction"), F.col("to_fraction")
    j = j.withColumn("_a", locate(F.col("points"), F.col("_cum"), f * F.col("_L"))).withColumn(
        "_b", locate(F.col("points"), F.col("_cum"), g * F.col("_L"))
    )
    return j.select("event_id", trim(F.col("points"), f, g, F.col("_a"), F.col("_b")).alias("points"))


def affected_links(events: DataFrame, polylines_indexed: DataFrame, link_ways: DataFrame) -> DataFrame:
    """(event_id, link_id) for every link whose stretch along its way overlaps the
    event's [f * L, g * L] by a positive length.

    ``events``: event_id, way_id, from_fraction, to_fraction with f < g.
    ``polylines_indexed``: way_id, idxs, points.  ``link_ways``: way_id, oneway
    for the ways that make links.  Link ids follow the network's rule."""
    from .network import LINK_WAY_FACTOR

    lines = polylines_indexed.join(link_ways, "way_id", "inner").where(F.size("points") >= 2)
    f = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("from_fraction")))
    g = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("to_fraction")))
    j = events.join(lines, "way_id", "inner").select(
        "event_id", "way_id", "oneway", "idxs", "points", f.alias("f"), g.alias("g")
    )
    cum = cumulative_lengths(F.col("points"))
    j = j.withColumn("cum", cum).withColumn("L", F.element_at("cum", -1))
    k = F.col("k")
    segs = j.select("*", F.explode(F.sequence(F.lit(0), F.size("points") - 2)).alias("k"))
    lo = F.greatest(F.col("cum")[k], F.col("f") * F.col("L"))
    hi = F.least(F.col("cum")[k + 1], F.col("g") * F.col("L"))
    hit = segs.where(hi - lo > 0)
    fwd = F.col("way_id") * LINK_WAY_FACTOR + F.col("idxs")[k].cast("long") * 2
    ids = F.when(F.col("oneway"), F.array(fwd)).otherwise(F.array(fwd, fwd + 1))
    return hit.select("event_id", F.explode(ids).alias("link_id"))
