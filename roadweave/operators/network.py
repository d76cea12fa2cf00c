"""OpenStreetMap extract to a directed road network.

The conversion is one lazy DataFrame plan per output:

1. Keep each node's and way's current row (highest version; copies count once).
2. Resolve tags per row with array expressions: highway, maxspeed, oneway,
   junction.  Ways with a ``highway`` key of any value are roads.  A road whose
   maxspeed is present but not a number is rejected: it makes no links, but its
   nodes still belong to the network.
3. Explode road node references, attach coordinates with an equi-join on the
   node id (unknown or unlocated nodes drop out, so their neighbours pair up),
   and pair each located reference with the next one in index order using
   ``lead`` over a window per way.
4. Each segment gives a forward link and, unless the way is one-way, a reversed
   link.  Link ids are ``way_id * 131072 + 2 * index`` (+1 for the reverse), so
   they do not depend on partitioning or file order.

Speed, one-way and rejection flags ride along with the exploded references, so
no join back to the way table is needed.  The node dedup hash-partitions nodes
by id, which the coordinate join then reuses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geo, tags

LINK_WAY_FACTOR = 131072  # 2 * 65536 ids per way: two directions per index
MAX_WAY_ID = 1 << 46  # way_id * 131072 must stay inside a signed long
MAX_INDEX = 65536
REJECT_REASON = "maxspeed not numeric"

DIRECTION_NAMES = {0: "CLOSED", 1: "START2END", 2: "END2START", 3: "BOTH"}


def current_rows(df: DataFrame, key: str, version: str, keep: list[str]) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.  Rows equal in
    (key, version) are copies, so any of them will do."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*keep), version).alias("_cur"))
        .select(key, *[F.col(f"_cur.{c}").alias(c) for c in keep])
    )


def current_nodes(osm_nodes: DataFrame) -> DataFrame:
    """id, latitude, longitude of each node's current row (nulls kept).

    One ``max_by`` per coordinate keeps the aggregation buffers fixed-width, so
    Spark hash-aggregates (with a map-side partial step) instead of sorting the
    largest input; rows tied on version are copies, so both picks agree."""
    return osm_nodes.groupBy("id").agg(
        F.max_by("latitude", "version").alias("latitude"), F.max_by("longitude", "version").alias("longitude")
    )


def current_ways(osm_ways: DataFrame) -> DataFrame:
    """id, tags, nodes of each way's current row, stored order kept."""
    return current_rows(osm_ways, "id", "version", ["tags", "nodes"])


def located_nodes(cur_nodes: DataFrame) -> DataFrame:
    """Current nodes with both coordinates: id, lon, lat."""
    return cur_nodes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", F.col("longitude").alias("lon"), F.col("latitude").alias("lat")
    )


def way_tags(cur_ways: DataFrame) -> DataFrame:
    """One row per (way, decoded key) with the last value of that key."""
    return cur_ways.select(F.col("id").alias("way_id"), F.inline(tags.decoded_tags(F.col("tags"))))


def road_attributes(cur_ways: DataFrame) -> DataFrame:
    """Road ways with their resolved attributes:
    way_id, highway, maxspeed, speed_mps, oneway, rejected, nodes."""
    t = F.col("tags")
    maxspeed = tags.last_tag(t, "maxspeed")
    speed = tags.kmh_to_mps(maxspeed)
    oneway = F.coalesce(tags.last_tag(t, "oneway") == "yes", F.lit(False)) | F.coalesce(
        tags.last_tag(t, "junction") == "roundabout", F.lit(False)
    )
    return (
        cur_ways.where(tags.has_tag(t, "highway"))
        .select(
            F.col("id").alias("way_id"),
            tags.last_tag(t, "highway").alias("highway"),
            maxspeed.alias("maxspeed"),
            speed.alias("speed_mps"),
            oneway.alias("oneway"),
            "nodes",
        )
        .withColumn("rejected", F.col("maxspeed").isNotNull() & F.col("speed_mps").isNull())
    )


def checked_link_id(way_id: Column, idx: Column, reverse: Column | bool = False) -> Column:
    """Stable link id; fails the job when the way id or index is out of range."""
    ok = (way_id >= 0) & (way_id < MAX_WAY_ID) & (idx >= 0) & (idx < MAX_INDEX)
    base = way_id * LINK_WAY_FACTOR + idx.cast("long") * 2
    rev = reverse if isinstance(reverse, Column) else F.lit(reverse)
    value = base + F.when(rev, F.lit(1)).otherwise(F.lit(0))
    return F.when(ok, value).otherwise(
        F.raise_error(F.format_string("link id out of range: way %s index %s", way_id, idx))
    )


class OsmNetwork:
    """Lazy conversion of an OSM node and way table into a road network.

    Each attribute is a DataFrame built once, so jobs that use several outputs
    share the same plan fragments and Spark can reuse their exchanges.
    """

    def __init__(self, osm_nodes: DataFrame, osm_ways: DataFrame):
        self.osm_nodes = osm_nodes
        self.osm_ways = osm_ways

    # -- current rows -------------------------------------------------------
    @cached_property
    def current_nodes(self) -> DataFrame:
        return current_nodes(self.osm_nodes)

    @cached_property
    def current_ways(self) -> DataFrame:
        return current_ways(self.osm_ways)

    @cached_property
    def located_nodes(self) -> DataFrame:
        return located_nodes(self.current_nodes)

    # -- ways and tags ------------------------------------------------------
    @cached_property
    def road_attributes(self) -> DataFrame:
        return road_attributes(self.current_ways)

    @cached_property
    def road_ways(self) -> DataFrame:
        return self.road_attributes.select("way_id", "highway")

    @cached_property
    def way_tags(self) -> DataFrame:
        return way_tags(self.current_ways)

    @cached_property
    def way_speed(self) -> DataFrame:
        return self.road_attributes.select("way_id", "maxspeed", "speed_mps")

    @cached_property
    def way_oneway(self) -> DataFrame:
        return self.road_attributes.select("way_id", "oneway")

    @cached_property
    def rejected_ways(self) -> DataFrame:
        return self.road_attributes.where("rejected").select(
            "way_id", "maxspeed", F.lit(REJECT_REASON).alias("reason")
        )

    # -- references and coordinates ----------------------------------------
    @cached_property
    def road_way_nodes(self) -> DataFrame:
        """One row per node reference of a road way, with the way's flags."""
        return self._references(self.road_attributes)

    @staticmethod
    def _references(ways: DataFrame) -> DataFrame:
        return ways.select(
            "way_id", "speed_mps", "oneway", "rejected", F.inline("nodes")
        ).select(
            "way_id",
            F.col("index").alias("idx"),
            F.col("nodeId").alias("node_id"),
            "speed_mps",
            "oneway",
            "rejected",
        )

    @cached_property
    def way_nodes(self) -> DataFrame:
        return self.road_way_nodes.select("way_id", "idx", "node_id")

    @cached_property
    def located_refs(self) -> DataFrame:
        """Road references joined to located nodes, flags kept."""
        return self._located(self.road_way_nodes)

    def _located(self, refs: DataFrame) -> DataFrame:
        return refs.join(self.located_nodes.withColumnRenamed("id", "node_id"), "node_id", "inner")

    @cached_property
    def way_node_coordinates(self) -> DataFrame:
        return self.located_refs.select("way_id", "idx", "node_id", "lon", "lat")

    @cached_property
    def segments(self) -> DataFrame:
        """Consecutive located references per road way, flags kept."""
        return self._segments(self.located_refs)

    @staticmethod
    def _segments(located: DataFrame) -> DataFrame:
        w = Window.partitionBy("way_id").orderBy("idx", "node_id")
        nxt = F.lead(F.struct("idx", "node_id", "lon", "lat")).over(w)
        return (
            located.select(
                "way_id",
                "speed_mps",
                "oneway",
                "rejected",
                F.col("idx").alias("from_idx"),
                F.col("node_id").alias("from_node"),
                F.col("lon").alias("from_lon"),
                F.col("lat").alias("from_lat"),
                nxt.alias("_n"),
            )
            .where(F.col("_n").isNotNull())
            .select(
                "*",
                F.col("_n.idx").alias("to_idx"),
                F.col("_n.node_id").alias("to_node"),
                F.col("_n.lon").alias("to_lon"),
                F.col("_n.lat").alias("to_lat"),
            )
            .drop("_n")
        )

    @cached_property
    def way_segments(self) -> DataFrame:
        return self.segments.select(
            "way_id", "from_idx", "to_idx", "from_node", "to_node", "from_lon", "from_lat", "to_lon", "to_lat"
        )

    @cached_property
    def way_polylines_indexed(self) -> DataFrame:
        """way_id, idxs, node_ids, points: located references in index order."""
        g = self.located_refs.groupBy("way_id").agg(
            F.sort_array(F.collect_list(F.struct("idx", "node_id", "lon", "lat"))).alias("_r")
        )
        return g.select(
            "way_id",
            F.transform("_r", lambda r: r["idx"]).alias("idxs"),
            F.transform("_r", lambda r: r["node_id"]).alias("node_ids"),
            F.transform("_r", lambda r: F.struct(r["lon"].alias("lon"), r["lat"].alias("lat"))).alias("points"),
        )

    @cached_property
    def way_polylines(self) -> DataFrame:
        return self.way_polylines_indexed.select("way_id", "node_ids", "points")

    # -- links --------------------------------------------------------------
    @cached_property
    def link_segments(self) -> DataFrame:
        """Segments of road ways that are not rejected, with both link ids.  Fails
        on any road way whose id or indexes are out of range, also where they
        would make no link."""
        highest, lowest = (f(F.transform("nodes", lambda n: n["index"])) for f in (F.array_max, F.array_min))
        ok = F.col("way_id").between(0, MAX_WAY_ID - 1)
        ok &= F.coalesce((lowest >= 0) & (highest < MAX_INDEX), F.lit(True))
        message = F.format_string("link id out of range: way %s, index %s", F.col("way_id"), highest)
        ways = self.road_attributes.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
        s = self._segments(self._located(self._references(ways))).where(~F.col("rejected"))
        fwd = checked_link_id(F.col("way_id"), F.col("from_idx"))
        return s.withColumn("forward_id", fwd).withColumn(
            "reverse_id", F.when(~F.col("oneway"), F.col("forward_id") + 1)
        )

    @cached_property
    def link_ids(self) -> DataFrame:
        return self.link_segments.select("way_id", F.col("from_idx").alias("idx"), "forward_id", "reverse_id")

    @cached_property
    def directed(self) -> DataFrame:
        """One row per link with way, direction flag and end coordinates."""
        s = self.link_segments
        fwd = F.struct(
            F.col("forward_id").alias("link_id"),
            F.lit(False).alias("reverse"),
            F.col("from_node").alias("tail"),
            F.col("to_node").alias("head"),
            F.col("from_lon").alias("tail_lon"),
            F.col("from_lat").alias("tail_lat"),
            F.col("to_lon").alias("head_lon"),
            F.col("to_lat").alias("head_lat"),
        )
        rev = F.struct(
            F.col("reverse_id").alias("link_id"),
            F.lit(True).alias("reverse"),
            F.col("to_node").alias("tail"),
            F.col("from_node").alias("head"),
            F.col("to_lon").alias("tail_lon"),
            F.col("to_lat").alias("tail_lat"),
            F.col("from_lon").alias("head_lon"),
            F.col("from_lat").alias("head_lat"),
        )
        both = F.when(F.col("oneway"), F.array(fwd)).otherwise(F.array(fwd, rev))
        return s.select("way_id", "from_idx", "speed_mps", F.inline(both))

    @cached_property
    def directed_links(self) -> DataFrame:
        return self.directed.select("link_id", "way_id", "tail", "head", "reverse")

    @cached_property
    def links(self) -> DataFrame:
        """The network's link table (osm_to_network)."""
        d = self.directed
        return d.select(
            F.col("link_id").alias("id"),
            "tail",
            "head",
            geo.planar_metres("tail_lon", "tail_lat", "head_lon", "head_lat").alias("length"),
            F.col("speed_mps").alias("speed"),
            F.lit(1).alias("drivingDirection"),
            F.array(geo.point(F.col("tail_lon"), F.col("tail_lat")), geo.point(F.col("head_lon"), F.col("head_lat"))).alias(
                "points"
            ),
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The network's node table: located nodes used by any road way."""
        used = self.way_nodes.select(F.col("node_id").alias("id"))
        return self.located_nodes.join(used, "id", "left_semi").select(
            "id", geo.point(F.col("lon"), F.col("lat")).alias("point")
        )


def link_direction(links: DataFrame) -> DataFrame:
    """Name each link's direction code; a null or unknown code fails the job."""
    code = F.col("drivingDirection")
    name = F.raise_error(F.format_string("unknown driving direction %s on link %s", code.cast("string"), F.col("id")))
    for k in sorted(DIRECTION_NAMES, reverse=True):
        name = F.when(code == k, F.lit(DIRECTION_NAMES[k])).otherwise(name)
    return links.select("id", "drivingDirection", name.alias("direction"))


COST_KINDS = ("distance", "travel_time")


def normalise_cost_kind(cost: str | None) -> str:
    """Parse a cost name: case-insensitive, spaces around ignored; default
    distance.  Unknown names raise."""
    kind = "distance" if cost is None else cost.strip().lower()
    if kind not in COST_KINDS:
        raise ValueError(f"unknown cost {cost!r}; expected one of {COST_KINDS}")
    return kind


def cost_expr(kind: str) -> Column:
    """Edge weight of a link; null for null, NaN or infinite results, and a
    failure for negative ones."""
    if kind == "distance":
        raw = F.col("length")
    else:
        raw = F.try_divide(F.col("length"), F.col("speed"))
    usable = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != float("inf"))
    w = F.when(usable, raw)
    return F.when(w < 0, F.raise_error(F.format_string("negative link cost on link %s", F.col("id")))).otherwise(w)


def link_cost(links: DataFrame, cost: str | None = "distance") -> DataFrame:
    """id, cost for every link under the named cost."""
    kind = normalise_cost_kind(cost)
    return links.select("id", cost_expr(kind).alias("cost"))


def link_geometry(links_without_points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Two-point geometry from the tail and head node coordinates; links with
    an unknown end drop out."""
    t = nodes.select(F.col("id").alias("tail"), F.col("point").alias("_tp"))
    h = nodes.select(F.col("id").alias("head"), F.col("point").alias("_hp"))
    return (
        links_without_points.join(t, "tail", "inner")
        .join(h, "head", "inner")
        .select("id", F.array("_tp", "_hp").alias("points"))
    )


def vertices(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct vertex ids among nodes, link tails and link heads."""
    return (
        nodes.select("id")
        .unionByName(links.select(F.col("tail").alias("id")))
        .unionByName(links.select(F.col("head").alias("id")))
        .distinct()
    )


def located_vertices(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The vertices with their coordinates (id, lon, lat), null for a link end that is not a node."""
    unknown = F.lit(None).cast("double")
    ends = links.select(F.explode(F.array("tail", "head")).alias("id"), unknown.alias("lon"), unknown.alias("lat"))
    known = nodes.select("id", F.col("point.lon").alias("lon"), F.col("point.lat").alias("lat"))
    return known.unionByName(ends).groupBy("id").agg(F.max("lon").alias("lon"), F.max("lat").alias("lat"))


def graph_triplets(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each link with both ends' coordinates; an end that is not a node gets nulls."""
    t = nodes.select(F.col("id").alias("tail"), F.col("point.lon").alias("tail_lon"), F.col("point.lat").alias("tail_lat"))
    h = nodes.select(F.col("id").alias("head"), F.col("point.lon").alias("head_lon"), F.col("point.lat").alias("head_lat"))
    return (
        links.select("id", "tail", "head")
        .join(t, "tail", "left")
        .join(h, "head", "left")
        .select("id", "tail", "head", "tail_lon", "tail_lat", "head_lon", "head_lat")
    )


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of the links that differ between two networks, with ``change``: added,
    removed, or changed in any column."""
    columns = F.struct(*[c for c in new.columns if c != "id"])
    both = old.select("id", columns.alias("before")).join(new.select("id", columns.alias("after")), "id", "full")
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    )
    return both.select("id", change.alias("change")).where(F.col("change").isNotNull())


def one_row(**counts: DataFrame) -> DataFrame:
    """Fold single-value DataFrames (one row, one column) into one row with a
    column per keyword, without a cross join."""
    parts = [df.select(F.lit(name).alias("_k"), F.col(df.columns[0]).cast("long").alias("_v")) for name, df in counts.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy().agg(*[F.max(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in counts])


def conversion_counts(net: OsmNetwork) -> DataFrame:
    """Input and output sizes of a conversion in one row."""
    return one_row(
        input_nodes=net.osm_nodes.agg(F.count(F.lit(1))),
        input_ways=net.osm_ways.agg(F.count(F.lit(1))),
        network_nodes=net.nodes.agg(F.count(F.lit(1))),
        links=net.links.agg(F.count(F.lit(1))),
        rejected_ways=net.rejected_ways.agg(F.count(F.lit(1))),
    )


def network_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Vertex and edge counts of a network in one row."""
    return one_row(
        vertices=vertices(nodes, links).agg(F.count(F.lit(1))),
        edges=links.agg(F.count(F.lit(1))),
    )


def nodes_in_box(nodes: DataFrame, min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> DataFrame:
    """Nodes inside a box, edges included; plain range filters that reach the scan."""
    lon, lat = F.col("point.lon"), F.col("point.lat")
    return nodes.where(lon.between(min_lon, max_lon) & lat.between(min_lat, max_lat)).select(
        "id", lon.alias("lon"), lat.alias("lat")
    )


def nodes_by_id(nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """Nodes whose id appears in the one-column ``ids`` table (repeats and nulls ignored)."""
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).where(F.col("id").isNotNull())
    return nodes.join(wanted, "id", "left_semi")
