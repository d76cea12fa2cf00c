"""Named jobs over a data folder.

Each function takes ``(spark, data_dir, **parameters)``, reads the input
tables it needs from ``data_dir`` with declared schemas and returns a lazy
DataFrame (sink jobs write first and return what they read back).  Parameters
that a job needs but the caller leaves out are derived from the tables: the
default routing point is the located depot with the lowest id, the default box
is the first valid zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import grid, islands, linear, measure, paths, regions, snap, traffic
from ..operators import network as net_ops
from ..sources import network_files as nf
from ..sources import tables
from . import context as ctx


# ---------------------------------------------------------------------------
# scans and the conversion
# ---------------------------------------------------------------------------
def osm_nodes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each map node: id, latitude, longitude."""
    return net_ops.current_nodes(tables.read_osm_nodes(spark, data_dir))


def osm_ways_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each map way: id, tags, nodes as stored."""
    return net_ops.current_ways(tables.read_osm_ways(spark, data_dir))


def road_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ways with a highway tag of any value, with that value."""
    return ctx.osm_network(spark, data_dir).road_ways


def way_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded tags of every way, one value per key (the last one)."""
    return ctx.osm_network(spark, data_dir).way_tags


def way_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed in m/s of every road way from its maxspeed tag."""
    return ctx.osm_network(spark, data_dir).way_speed


def way_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each road way is one-way (oneway=yes or a roundabout)."""
    return ctx.osm_network(spark, data_dir).way_oneway


def rejected_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road ways whose maxspeed is present but not a number."""
    return ctx.osm_network(spark, data_dir).rejected_ways


def way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node reference of every road way."""
    return ctx.osm_network(spark, data_dir).way_nodes


def way_node_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road way references with the coordinates of located nodes."""
    return ctx.osm_network(spark, data_dir).way_node_coordinates


def way_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive located references of every road way."""
    return ctx.osm_network(spark, data_dir).way_segments


def way_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located references of every road way in index order, as a polyline."""
    return ctx.osm_network(spark, data_dir).way_polylines


def link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable forward and reverse link ids of every road segment."""
    return ctx.osm_network(spark, data_dir).link_ids


def directed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with its way and direction flag."""
    return ctx.osm_network(spark, data_dir).directed_links


def osm_to_network(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "json") -> DataFrame:
    """Convert the map extract and store the network.

    Writes ``nodes`` and ``links`` in the given format, the ways that couldn't be
    converted as ``rejected_ways`` and the ``conversion_counts`` as JSON lines,
    overwriting an earlier conversion in ``out_dir``.  Returns the links read back.
    """
    n = ctx.osm_network(spark, data_dir)
    folder = out_dir or session.work_dir(spark, "network")
    nf.write_network(n.nodes, n.links, folder, fmt)
    n.rejected_ways.write.mode("overwrite").json(f"{folder}/rejected_ways")
    net_ops.conversion_counts(n).write.mode("overwrite").json(f"{folder}/conversion_counts")
    return nf.read_links(spark, f"{folder}/links", fmt)


def network_refresh(
    spark: SparkSession,
    data_dir: str,
    since: str = "2026-01-01 00:00:00",
    network_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Bring a stored network up to date and list the links that changed.

    The links stored in ``network_dir`` are compared with the conversion of the
    whole extract, which then replaces them.  If no links are stored there, the map
    as it was at ``since`` (UTC) is converted and stored first.  The new network is
    complete in a folder of its own before the stored one is touched; if the job
    stops while overwriting it, run the job again.
    """
    folder = network_dir or session.work_dir(spark, "network")
    moment = F.lit(datetime.fromisoformat(since).replace(tzinfo=timezone.utc))
    osm_nodes, osm_ways = tables.read_osm_nodes(spark, data_dir), tables.read_osm_ways(spark, data_dir)
    if not nf.is_written(spark, f"{folder}/links"):
        past = net_ops.OsmNetwork(*(t.where(F.col("timestamp") <= moment) for t in (osm_nodes, osm_ways)))
        nf.write_network(past.nodes, past.links, folder, fmt)

    present, staged = net_ops.OsmNetwork(osm_nodes, osm_ways), session.work_dir(spark, "refreshed-network")
    nf.write_network(present.nodes, present.links, staged, fmt)
    nodes, links = nf.read_network(spark, staged, fmt)
    changes = session.work_dir(spark, "link-changes")
    net_ops.link_changes(nf.read_links(spark, f"{folder}/links", fmt), links).write.parquet(changes)
    nf.write_network(nodes, links, folder, fmt)
    return spark.read.parquet(changes)


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The converted network's node table."""
    return ctx.osm_network(spark, data_dir).nodes


def link_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in metres of every link."""
    return ctx.osm_network(spark, data_dir).links.select("id", "length")


def link_cost(spark: SparkSession, data_dir: str, cost: str = "distance") -> DataFrame:
    """Edge weight of every link; null where impassable."""
    return net_ops.link_cost(ctx.osm_network(spark, data_dir).links, cost)


def link_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving direction name of every link."""
    return net_ops.link_direction(ctx.osm_network(spark, data_dir).links)


def link_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-point geometry rebuilt from the end nodes for links without it."""
    n = ctx.osm_network(spark, data_dir)
    return net_ops.link_geometry(n.links.drop("points"), n.nodes)


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with both end vertices' coordinates."""
    n = ctx.osm_network(spark, data_dir)
    return net_ops.graph_triplets(n.nodes, n.links)


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts in one row."""
    n = ctx.osm_network(spark, data_dir)
    return net_ops.network_counts(n.nodes, n.links)


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and output sizes of the conversion in one row."""
    return net_ops.conversion_counts(ctx.osm_network(spark, data_dir))


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex, the group of vertices that it can reach and return from: routing between
    two groups fails in at least one direction."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    return islands.islands(links, paths.vertex_coordinates(links, ctx.stored_vertices(nodes, links)))


def nodes_in_box(spark: SparkSession, data_dir: str, box: tuple | None = None) -> DataFrame:
    """Network nodes inside a box (default: the first valid zone's box)."""
    b = box or ctx.first_valid_zone_box(spark, data_dir)
    return net_ops.nodes_in_box(ctx.osm_network(spark, data_dir).nodes, *b)


def nodes_by_id(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Network nodes for a table of ids (default: the nodes trip origins snap to,
    repeats and nulls included)."""
    n = ctx.osm_network(spark, data_dir)
    if ids is None:
        ids = nearest_node(spark, data_dir).select("node_id")
    return net_ops.nodes_by_id(n.nodes, ids)


# ---------------------------------------------------------------------------
# snapping
# ---------------------------------------------------------------------------
def _request_probes(spark: SparkSession, data_dir: str, end: str = "origin") -> DataFrame:
    r = tables.read_trip_requests(spark, data_dir)
    return r.select(
        F.col("request_id").alias("probe_id"), F.col(f"{end}_lon").alias("p_lon"), F.col(f"{end}_lat").alias("p_lat")
    )


def nearest_node(spark: SparkSession, data_dir: str, first=1000.0, attempts=3, factor=10.0) -> DataFrame:
    """Every trip request origin snapped to a network node."""
    n = ctx.osm_network(spark, data_dir)
    s = snap.nearest_node(_request_probes(spark, data_dir), ctx.node_points(n.nodes), first, attempts, factor)
    return s.select(F.col("probe_id").alias("request_id"), "node_id", "distance_m")


def closest_node(spark: SparkSession, data_dir: str, lon=None, lat=None, d: float = 1000.0) -> DataFrame:
    """The single node nearest to a point within one box (default point: the
    first depot)."""
    if lon is None or lat is None:
        lon, lat = ctx.first_depot(spark, data_dir)
    return snap.closest_node(ctx.node_points(ctx.osm_network(spark, data_dir).nodes), lon, lat, d)


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_gps_pings(spark, data_dir)


def link_segment_lines(n: net_ops.OsmNetwork) -> DataFrame:
    """One row per link-making segment in way order, with its forward link id."""
    return n.link_segments.select(
        F.col("forward_id").alias("link_id"),
        F.col("from_lon").alias("a_lon"),
        F.col("from_lat").alias("a_lat"),
        F.col("to_lon").alias("b_lon"),
        F.col("to_lat").alias("b_lat"),
    )


def nearest_link(spark: SparkSession, data_dir: str, max_distance: float = 50.0) -> DataFrame:
    """Every distinct located ping snapped to its nearest link within max_distance."""
    n = ctx.osm_network(spark, data_dir)
    pings = snap.unique_located_pings(_pings(spark, data_dir))
    return snap.nearest_link(pings, link_segment_lines(n), max_distance)


def link_traffic_speeds(spark: SparkSession, data_dir: str, max_distance: float = 50.0) -> DataFrame:
    """Observed median speed of every link by hour of day, from the pings near it."""
    session.checkpoint_dir(spark)
    segments = ctx.osm_network(spark, data_dir).link_segments.select(
        "forward_id", "reverse_id", "from_lon", "from_lat", "to_lon", "to_lat", "speed_mps"
    )
    return traffic.link_speeds(_pings(spark, data_dir), segments.checkpoint(eager=True), max_distance)


def points_near_lines(spark: SparkSession, data_dir: str, d: float = 25.0) -> DataFrame:
    """Every (ping, road way) pair within d metres."""
    n = ctx.osm_network(spark, data_dir)
    pings = snap.unique_located_pings(_pings(spark, data_dir))
    return snap.points_near_lines(pings, n.way_polylines, d)


def _valid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.load_regions(tables.read_zones(spark, data_dir)).where("valid")


def _pings_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct located ping with each valid zone that holds it."""
    pings = snap.unique_located_pings(_pings(spark, data_dir), "device_id").withColumnsRenamed({"lon": "x", "lat": "y"})
    zones = _valid_zones(spark, data_dir).select("zone_id", "min_x", "min_y", "max_x", "max_y")
    return grid.contained_pairs(zones, pings)


def points_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ping, valid zone) pair with the ping inside the zone."""
    return _pings_in_zones(spark, data_dir).select("ping_id", "zone_id")


def zone_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pings and devices inside each valid zone (0 when empty)."""
    per_zone = (
        _pings_in_zones(spark, data_dir)
        .groupBy("zone_id")
        .agg(F.count("ping_id").alias("pings"), F.count_distinct("device_id").alias("devices"))
    )
    return _valid_zones(spark, data_dir).select("zone_id").join(per_zone, "zone_id", "left").select(
        "zone_id",
        F.coalesce(F.col("pings"), F.lit(0).cast("long")).alias("pings"),
        F.coalesce(F.col("devices"), F.lit(0).cast("long")).alias("devices"),
    )


# ---------------------------------------------------------------------------
# geometry
# ---------------------------------------------------------------------------
def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination distance of every trip request by four methods."""
    r = tables.read_trip_requests(spark, data_dir).select(
        "request_id",
        F.col("origin_lon").alias("lon1"),
        F.col("origin_lat").alias("lat1"),
        F.col("dest_lon").alias("lon2"),
        F.col("dest_lat").alias("lat2"),
    )
    return measure.pair_distances(r)


def link_bearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading of every link by three methods."""
    n = ctx.osm_network(spark, data_dir)
    return measure.link_bearings(n.directed.select(F.col("link_id").alias("id"), "tail_lon", "tail_lat", "head_lon", "head_lat"))


def turn_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Angle between every incoming and outgoing link pair at each junction."""
    n = ctx.osm_network(spark, data_dir)
    tri = n.directed.select(F.col("link_id").alias("id"), "tail", "head", "tail_lon", "tail_lat", "head_lon", "head_lat")
    return measure.turn_angles(tri)


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every road way's polyline."""
    return measure.line_lengths(ctx.osm_network(spark, data_dir).way_polylines)


def _hinted_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _pings(spark, data_dir)
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("road_hint").isNotNull())
        .select("ping_id", "lon", "lat", "road_hint")
        .dropDuplicates(["ping_id"])
    )


def point_line_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every hinted ping from its hinted road way."""
    return linear.point_line_distances(_hinted_pings(spark, data_dir), ctx.osm_network(spark, data_dir).way_polylines)


def project_onto_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear reference of every hinted ping on its hinted road way."""
    return linear.project_onto_lines(_hinted_pings(spark, data_dir), ctx.osm_network(spark, data_dir).way_polylines)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_road_events(spark, data_dir).dropDuplicates(["event_id"])


def locate_along_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate of every road event's spot along its way."""
    ev = _events(spark, data_dir).where(F.col("at_metres").isNotNull()).select("event_id", "way_id", "at_metres")
    return linear.locate_along_lines(ev, ctx.osm_network(spark, data_dir).way_polylines)


def trim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road event's way cut to its affected stretch."""
    ev = _events(spark, data_dir).where(
        F.col("from_fraction").isNotNull() & F.col("to_fraction").isNotNull()
    ).select("event_id", "way_id", "from_fraction", "to_fraction")
    return linear.trim_lines(ev, ctx.osm_network(spark, data_dir).way_polylines)


def event_affected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links overlapped by each road event's affected stretch."""
    n = ctx.osm_network(spark, data_dir)
    ev = _events(spark, data_dir).where(
        F.col("from_fraction").isNotNull()
        & F.col("to_fraction").isNotNull()
        & (F.col("from_fraction") < F.col("to_fraction"))
    ).select("event_id", "way_id", "from_fraction", "to_fraction")
    making = n.link_segments.select("way_id", "oneway").dropDuplicates(["way_id"])
    return linear.affected_links(ev, n.way_polylines_indexed, making)


def offset_points(spark: SparkSession, data_dir: str, bearing: float = 45.5, d: float = 1000.0) -> DataFrame:
    """Every located depot moved by a bearing and a distance."""
    return snap.offset_points(tables.read_depots(spark, data_dir).select("depot_id", "lon", "lat"), bearing, d)


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone boxes parsed and flagged, with size and outline."""
    return regions.load_regions(tables.read_zones(spark, data_dir))


def grow_regions(spark: SparkSession, data_dir: str, d: float = 100.0) -> DataFrame:
    """Valid zone boxes grown by d metres on all sides."""
    return regions.grow_regions(load_regions(spark, data_dir), d)


def point_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each device's reported positions."""
    return measure.point_extent(_pings(spark, data_dir).select("device_id", "lon", "lat"), "device_id")


def geometry_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged envelope of the road polylines of each highway value."""
    n = ctx.osm_network(spark, data_dir)
    lines = n.road_ways.join(n.way_polylines, "way_id", "left").select("highway", "points")
    return measure.geometry_extent(lines, "highway")


def trip_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travelled distance, ping counts and time span of every trip."""
    return measure.trip_lengths(_pings(spark, data_dir))


# ---------------------------------------------------------------------------
# files
# ---------------------------------------------------------------------------
def _written_network(spark: SparkSession, data_dir: str, fmt: str = "json", folder: str | None = None) -> str:
    """Convert the map extract and write its nodes and links to a folder
    (default: a new one), overwriting; return the folder."""
    n = ctx.osm_network(spark, data_dir)
    folder = folder or session.work_dir(spark, "network")
    nf.write_network(n.nodes, n.links, folder, fmt)
    return folder


def network_json_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write nodes/ and links/ as JSON lines; return the links read back."""
    return nf.read_links(spark, f"{_written_network(spark, data_dir, 'json', out_dir)}/links", "json")


def network_json_source(
    spark: SparkSession, data_dir: str, partitions: int = 0, network_dir: str | None = None
) -> DataFrame:
    """Load a JSON network (default: one converted now) with declared schemas and return its
    nodes.  A missing field is null; links may lead to nodes that aren't listed."""
    folder = network_dir or _written_network(spark, data_dir, "json")
    return nf.read_network(spark, folder, "json", partitions)[0]


def nodes_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write nodes as id,lon,lat CSV; return the rows read back."""
    folder = out_dir or session.work_dir(spark, "nodes-csv")
    nf.write_nodes(ctx.osm_network(spark, data_dir).nodes, folder, "csv")
    return nf.read_nodes_csv_flat(spark, folder)


def links_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write links as CSV with WKT geometry; return the rows read back."""
    folder = out_dir or session.work_dir(spark, "links-csv")
    nf.write_links(ctx.osm_network(spark, data_dir).links, folder, "csv")
    return nf.read_links_csv_flat(spark, folder)


def nodes_csv_source(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Load a node CSV (default: one written now) back into nested nodes."""
    folder = csv_dir or session.work_dir(spark, "nodes-csv")
    if csv_dir is None:
        nf.write_nodes(ctx.osm_network(spark, data_dir).nodes, folder, "csv")
    return nf.read_nodes(spark, folder, "csv")


def links_csv_source(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Load a link CSV (default: one written now) back into nested links, geometry parsed from WKT."""
    folder = csv_dir or session.work_dir(spark, "links-csv")
    if csv_dir is None:
        nf.write_links(ctx.osm_network(spark, data_dir).links, folder, "csv")
    return nf.read_links(spark, folder, "csv")


def network_file_layout(
    spark: SparkSession,
    data_dir: str,
    nodes_files: int = 0,
    links_files: int = 0,
    write_nodes: bool = True,
    write_links: bool = True,
    fmt: str = "json",
    out_dir: str | None = None,
) -> DataFrame:
    """Write each table with a chosen file count (0: as it is partitioned), or
    skip it; report what was written."""
    n = ctx.osm_network(spark, data_dir)
    folder = out_dir or session.work_dir(spark, "layout")
    report = []
    for name, df, files, flag, writer, reader in (
        ("nodes", n.nodes, nodes_files, write_nodes, nf.write_nodes, nf.read_nodes),
        ("links", n.links, links_files, write_links, nf.write_links, nf.read_links),
    ):
        if not flag:
            report.append((name, False, 0, 0))
            continue
        path = f"{folder}/{name}"
        writer(df, path, fmt, files)
        rows = reader(spark, path, fmt).count()
        report.append((name, True, nf.data_files(spark, path, fmt), rows))
    return spark.createDataFrame(report, "table string, written boolean, files int, rows long")


def network_format_convert(
    spark: SparkSession,
    data_dir: str,
    in_format: str = "json",
    out_format: str = "json",
    in_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read a network stored in one format (default: one converted now) and write
    it in another; return the links read back from the new files."""
    src = in_dir or _written_network(spark, data_dir, nf.check_format(in_format))
    nodes, links = nf.read_network(spark, src, in_format)
    dst = out_dir or session.work_dir(spark, "network-converted")
    nf.write_network(nodes, links, dst, nf.check_format(out_format))
    return nf.read_links(spark, f"{dst}/links", out_format)


# ---------------------------------------------------------------------------
# routing
# ---------------------------------------------------------------------------
def _weight(kind: str):
    return net_ops.cost_expr(net_ops.normalise_cost_kind(kind))


def _hops_weight():
    return F.lit(1.0)


def _source_vertex(spark: SparkSession, data_dir: str, nodes: DataFrame) -> int:
    lon, lat = ctx.first_depot(spark, data_dir)
    return ctx.snap_coordinate(nodes, lon, lat)


def sssp_distance(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Least metres from one vertex (default: the first depot's node) to every vertex."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    src = _source_vertex(spark, data_dir, nodes) if source is None else source
    return paths.path_tree(spark, links, ctx.stored_vertices(nodes, links), src, _weight("distance"))


def sssp_travel_time(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Least travel time in seconds from one vertex to every vertex."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    src = _source_vertex(spark, data_dir, nodes) if source is None else source
    return paths.path_tree(spark, links, ctx.stored_vertices(nodes, links), src, _weight("travel_time"))


def _landmarks(spark: SparkSession, data_dir: str, nodes: DataFrame) -> DataFrame:
    return ctx.depot_landmarks(spark, data_dir, nodes).select("landmark").distinct()


def landmark_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest links from every vertex to each depot's node."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    lm = _landmarks(spark, data_dir, nodes)
    r = paths.to_landmarks(spark, links, lm, _hops_weight(), ctx.stored_vertices(nodes, links))
    return r.select("id", "landmark", "hops")


def landmark_costs(spark: SparkSession, data_dir: str, cost: str = "distance") -> DataFrame:
    """Least weighted cost from every vertex to each depot's node."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    lm = _landmarks(spark, data_dir, nodes)
    r = paths.to_landmarks(spark, links, lm, _weight(cost), ctx.stored_vertices(nodes, links))
    return r.select("id", "landmark", "cost")


def depot_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex, the depot reachable in the least travel time."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    snapped = ctx.depot_landmarks(spark, data_dir, nodes).checkpoint(eager=True)
    best = paths.nearest_landmarks(spark, links, snapped, _weight("travel_time"), ctx.stored_vertices(nodes, links))
    best = best.withColumnRenamed("cost", "travel_time")
    depot = snapped.groupBy("landmark").agg(F.min("depot_id").alias("depot_id"))
    return best.join(depot, "landmark", "inner").select("id", "landmark", "depot_id", "travel_time")


def zone_reachability(spark: SparkSession, data_dir: str, budget: float = 60.0) -> DataFrame:
    """For every valid zone, how many of its network nodes can reach a depot
    within a travel time in seconds."""
    nearest = depot_nearest(spark, data_dir).where(F.col("travel_time") <= budget).select(F.col("id").alias("point_id"))
    points = ctx.node_points(ctx.osm_network(spark, data_dir).nodes)
    points = points.select(F.col("id").alias("point_id"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    points = session.shared_table(points, "zone-points")
    zones = _valid_zones(spark, data_dir).select(F.col("zone_id").alias("region_id"), "min_x", "min_y", "max_x", "max_y")
    # a vertex lies in many zones: it is looked up among those near a depot once, not in each zone
    found = {"vertices": points, "reached": points.join(nearest, "point_id", "left_semi")}
    counts = [
        snap.points_in_regions(inside, zones).groupBy("region_id").agg(F.count("*").alias(name)) for name, inside in found.items()
    ]
    n = F.coalesce("vertices", F.lit(0))
    return zones.join(counts[0], "region_id", "left").join(counts[1], "region_id", "left").select(
        F.col("region_id").alias("zone_id"),
        n.alias("vertices"),
        F.coalesce("reached", F.lit(0)).alias("reached"),
        F.when(n > 0, F.coalesce("reached", F.lit(0)) / n).alias("share"),
    )


def route_from_point(
    spark: SparkSession, data_dir: str, lon=None, lat=None, cost: str = "distance", out_dir: str | None = None
) -> DataFrame:
    """Snap a point (default: the first depot) and write the least-cost path
    tree from it as CSV into shortest-path-vertices; return the rows read back."""
    kind = net_ops.normalise_cost_kind(cost)
    if lon is None or lat is None:
        lon, lat = ctx.first_depot(spark, data_dir)
    nodes, links = ctx.materialized_network(spark, data_dir)
    src = ctx.snap_coordinate(nodes, lon, lat)
    tree = paths.path_tree(spark, links, ctx.stored_vertices(nodes, links), src, net_ops.cost_expr(kind))
    folder = out_dir or session.work_dir(spark, "route")
    return nf.read_path_tree(spark, nf.write_path_tree(tree, folder))


def path_tree_csv_sink(
    spark: SparkSession, data_dir: str, lon=None, lat=None, cost: str = "distance", out_dir: str | None = None
) -> DataFrame:
    """The path tree of route_from_point written as CSV and read back."""
    return route_from_point(spark, data_dir, lon, lat, cost, out_dir)


def stored_network_routes(
    spark: SparkSession,
    data_dir: str,
    network_dir: str | None = None,
    fmt: str = "json",
    out_dir: str | None = None,
    lon: float | None = None,
    lat: float | None = None,
    cost: str = "distance",
    first: float = 1000.0,
    attempts: int = 3,
    factor: float = 10.0,
) -> DataFrame:
    """Least cost from a coordinate's node to every vertex of a stored network,
    and least cost and fewest links from there back.

    ``network_dir`` holds a network written by ``osm_to_network`` in the format
    ``fmt``; without it the map extract is converted and stored first.  The
    coordinate (default: the first depot) snaps to a node in boxes of ``first``
    metres, ``factor`` times larger at each of ``attempts``.  Nothing is written if
    no node is found.  The rows are written as CSV to ``out_dir``, overwriting.
    """
    weight = _weight(cost)
    if lon is None or lat is None:
        lon, lat = ctx.first_depot(spark, data_dir)
    session.checkpoint_dir(spark)
    nodes, links = nf.read_network(spark, network_dir or _written_network(spark, data_dir, fmt), fmt)
    nodes, links = session.shared_table(nodes, "nodes"), session.shared_table(links.drop("points"), "links")
    node = ctx.snap_coordinate(nodes, lon, lat, first, attempts, factor)
    verts = ctx.stored_vertices(nodes, links)
    landmark = spark.range(1).select(F.lit(node).cast("long").alias("landmark"))
    costs = paths.to_landmarks(spark, links, landmark, weight, verts).select("id", F.col("cost").alias("cost_to"))
    hops = paths.to_landmarks(spark, links, landmark, _hops_weight(), verts).select("id", F.col("hops").alias("hops_to"))
    tree = paths.path_tree(spark, links, verts, node, weight)
    rows = tree.join(costs, "id", "left").join(hops, "id", "left")
    rows = rows.select("id", "minCost", "predecessor", "cost_to", "hops_to")
    folder = out_dir or session.work_dir(spark, "stored-routes")
    rows.write.mode("overwrite").option("header", True).csv(folder)
    return spark.read.schema(rows.schema).option("header", True).csv(folder)


def _to_point(spark: SparkSession, data_dir: str, lon, lat, weight, value: str, integer: bool, out_dir):
    if lon is None or lat is None:
        lon, lat = ctx.first_depot(spark, data_dir)
    nodes, links = ctx.materialized_network(spark, data_dir)
    target = ctx.snap_coordinate(nodes, lon, lat)
    lm = spark.range(1).select(F.lit(int(target)).cast("long").alias("landmark"))
    verts = ctx.stored_vertices(nodes, links)
    r = session.shared_table(paths.to_landmarks(spark, links, lm, weight, verts), "costs-to-point")
    val = r["hops"] if integer else r["cost"]
    per_vertex = r.select("id", "landmark", val.alias(value))
    folder = out_dir or session.work_dir(spark, "to-point")
    nf.write_landmark_text(nf.landmark_text(per_vertex, verts, value, integer), folder)
    out = verts.join(per_vertex.select("id", value), "id", "left")
    return out.select("id", F.lit(int(target)).cast("long").alias("landmark"), F.col(value))


def hops_to_point(spark: SparkSession, data_dir: str, lon=None, lat=None, out_dir: str | None = None) -> DataFrame:
    """Fewest links from every vertex to the node a point snaps to; the landmark
    text is written as CSV."""
    return _to_point(spark, data_dir, lon, lat, _hops_weight(), "hops", True, out_dir)


def cost_to_point(
    spark: SparkSession, data_dir: str, lon=None, lat=None, cost: str = "distance", out_dir: str | None = None
) -> DataFrame:
    """Least weighted cost from every vertex to the node a point snaps to."""
    return _to_point(spark, data_dir, lon, lat, _weight(cost), "cost", False, out_dir)


def landmark_csv_sink(
    spark: SparkSession, data_dir: str, cost: str = "distance", out_dir: str | None = None
) -> DataFrame:
    """Landmark costs of every vertex formatted as text, written as CSV and read back."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    lm = _landmarks(spark, data_dir, nodes)
    verts = ctx.stored_vertices(nodes, links)
    costs = paths.to_landmarks(spark, links, lm, _weight(cost), verts).select("id", "landmark", "cost")
    folder = out_dir or session.work_dir(spark, "landmarks")
    nf.write_landmark_text(nf.landmark_text(costs, verts, "cost"), folder)
    return nf.read_landmark_text(spark, folder)


def isochrone_from_point(spark: SparkSession, data_dir: str, lon=None, lat=None, budget_s: float = 120.0) -> DataFrame:
    """Vertices reachable from a snapped point within a travel-time budget."""
    if lon is None or lat is None:
        lon, lat = ctx.first_depot(spark, data_dir)
    nodes, links = ctx.materialized_network(spark, data_dir)
    src = ctx.snap_coordinate(nodes, lon, lat)
    origin = spark.range(1).select(F.lit(int(src)).cast("long").alias("origin"))
    xy = paths.vertex_coordinates(links, ctx.stored_vertices(nodes, links))
    labels = paths.run_paths(
        spark, paths.link_edges(links, _weight("travel_time")), origin, xy, max_cost=float(budget_s)
    )
    return labels.select("id", F.col("cost").alias("travel_time"))


def _snapped_requests(spark: SparkSession, data_dir: str, nodes: DataFrame) -> DataFrame:
    """request_id, cost_kind, origin_node and dest_node of every trip request."""
    points = ctx.node_points(nodes)
    ends = [
        snap.nearest_node(_request_probes(spark, data_dir, end), points).select(
            F.col("probe_id").alias("request_id"), F.col("node_id").alias(f"{end}_node")
        )
        for end in ("origin", "dest")
    ]
    kind = F.lower(F.trim(F.col("cost_type")))
    kind = F.when(F.col("cost_type").isNull(), F.lit("distance")).when(kind.isin(*net_ops.COST_KINDS), kind)
    requests = tables.read_trip_requests(spark, data_dir).select("request_id", kind.alias("cost_kind"))
    return requests.join(ends[0], "request_id").join(ends[1], "request_id").checkpoint(eager=True)


def trip_route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least cost from every trip request's snapped origin to its snapped
    destination, by the requested cost kind."""
    nodes, links = ctx.materialized_network(spark, data_dir)
    requests, answers = _snapped_requests(spark, data_dir, nodes), []
    verts = ctx.stored_vertices(nodes, links)
    for kind in net_ops.COST_KINDS:
        pairs = requests.where((F.col("cost_kind") == kind) & F.col("origin_node").isNotNull() & F.col("dest_node").isNotNull())
        found = paths.pair_costs(spark, links, pairs, _weight(kind), verts)
        answers.append(found.withColumn("cost_kind", F.lit(kind)))
    return requests.join(answers[0].union(answers[1]), ["origin_node", "dest_node", "cost_kind"], "left").select(
        "request_id", "origin_node", "dest_node", "cost_kind", "cost"
    )


# ---------------------------------------------------------------------------
# streaming
# ---------------------------------------------------------------------------
def ping_snap_stream(
    spark: SparkSession, data_dir: str, max_distance: float = 50.0, stream_dir: str | None = None
) -> DataFrame:
    """Run the continuous ping snapping over the whole ping table until it is
    consumed; return the sink's rows.  ``stream_dir`` keeps the progress: a later
    run on it takes up where the last one stopped."""
    from ..streaming import ping_snap

    n = ctx.osm_network(spark, data_dir)
    folder = stream_dir or session.work_dir(spark, "ping-stream")
    segments = f"{folder}/segments"
    link_segment_lines(n).write.mode("overwrite").parquet(segments)
    # the stream source lists files under a folder: name the table by a glob
    # that matches it whether it is one file or a folder of parts
    table = tables.table_path(data_dir, "gps_pings")
    q = ping_snap.start_ping_snapping(
        spark,
        table[:-1] + "[" + table[-1] + "]",
        segments,
        f"{folder}/sink",
        f"{folder}/checkpoint",
        max_distance,
        base_path=data_dir.rstrip("/"),
    )
    q.awaitTermination()
    return ping_snap.read_sink(spark, f"{folder}/sink")
