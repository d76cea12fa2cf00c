"""Readers for the input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<table>.parquet``.  Tables are read
with a declared schema, which gives stable types and lets Catalyst push filters
and column pruning into the scan.  Because a declared schema silently turns a
missing column into nulls, the reader first checks the stored footer schema and
fails when a required column is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas


class MissingColumnError(ValueError):
    """A required input column is absent from the stored table."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] = ()
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if a ``required`` column is
    not stored.  Only the footer is read for the check."""
    if required:
        stored = set(spark.read.parquet(path).columns)
        missing = [c for c in required if c not in stored]
        if missing:
            raise MissingColumnError(f"{path} lacks required column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_osm_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(data_dir, "osm_nodes"), schemas.OSM_NODES, ("id", "version", "latitude", "longitude")
    )


def read_osm_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag keys and values may be stored as text or bytes; both read as bytes."""
    return read_declared(spark, table_path(data_dir, "osm_ways"), schemas.OSM_WAYS, ("id", "version", "tags", "nodes"))


def read_gps_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "gps_pings"), schemas.GPS_PINGS, ("ping_id", "lon", "lat"))


def read_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "trip_requests"), schemas.TRIP_REQUESTS, ("request_id",))


def read_road_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "road_events"), schemas.ROAD_EVENTS, ("event_id", "way_id"))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "zones"), schemas.ZONES, ("zone_id", "bounds"))


def read_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "depots"), schemas.DEPOTS, ("depot_id", "lon", "lat"))
