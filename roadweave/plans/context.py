"""Shared inputs of the named jobs: the network converted from a data folder,
the snapped depots, and defaults derived from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import network as net_ops
from ..operators import regions, snap
from ..session import shared_table
from ..sources import tables


class NodeNotFoundError(LookupError):
    """A coordinate snapped to no network node."""


def osm_network(spark: SparkSession, data_dir: str) -> net_ops.OsmNetwork:
    return net_ops.OsmNetwork(tables.read_osm_nodes(spark, data_dir), tables.read_osm_ways(spark, data_dir))


def materialized_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The converted network's nodes and links, stored once so that jobs
    scanning them several times (snapping, block assignment, edges) do not
    repeat the conversion.  The links go without their geometry, which
    searches don't need: it repeats the nodes' coordinates."""
    n = osm_network(spark, data_dir)
    return shared_table(n.nodes, "nodes"), shared_table(n.links.drop("points"), "links")


def stored_vertices(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The network's vertices with their coordinates, stored once for searches."""
    return shared_table(net_ops.located_vertices(nodes, links), "vertices")


def node_points(nodes: DataFrame) -> DataFrame:
    """Network nodes flattened to id, lon, lat."""
    return nodes.select("id", F.col("point.lon").alias("lon"), F.col("point.lat").alias("lat"))


def snap_coordinate(nodes: DataFrame, lon: float, lat: float, first=1000.0, attempts=3, factor=10.0) -> int:
    """Node id nearest to one coordinate by the growing-box rule; raises
    NodeNotFoundError when every box is empty.  Each box is one filter over the
    nodes, and only the single answer reaches the driver."""
    points = node_points(nodes)
    for d in snap.attempt_distances(first, attempts, factor):
        row = snap.closest_node(points, lon, lat, d).first()
        if row is not None:
            return int(row["id"])
    raise NodeNotFoundError(f"no network node near ({lon}, {lat})")


def first_depot(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """Coordinate of the located depot with the lowest id: the default point for
    the single-point routing jobs."""
    row = (
        tables.read_depots(spark, data_dir)
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .orderBy("depot_id")
        .select("lon", "lat")
        .first()
    )
    if row is None:
        raise NodeNotFoundError("no located depot to route from")
    return float(row["lon"]), float(row["lat"])


def depot_landmarks(spark: SparkSession, data_dir: str, nodes: DataFrame) -> DataFrame:
    """Located depots snapped to nodes (default growing box); depots that snap
    to nothing are dropped.  Returns depot_id, landmark."""
    depots = tables.read_depots(spark, data_dir).select(
        F.col("depot_id").alias("probe_id"), F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat")
    )
    snapped = snap.nearest_node(depots, node_points(nodes))
    return snapped.where(F.col("node_id").isNotNull()).select(
        F.col("probe_id").alias("depot_id"), F.col("node_id").alias("landmark")
    )


def first_valid_zone_box(spark: SparkSession, data_dir: str) -> tuple[float, float, float, float]:
    """Bounds of the valid zone with the lowest id: the default box query."""
    z = regions.load_regions(tables.read_zones(spark, data_dir)).where("valid").orderBy("zone_id").first()
    if z is None:
        return (0.0, 0.0, -1.0, -1.0)
    return (z["min_x"], z["min_y"], z["max_x"], z["max_y"])
