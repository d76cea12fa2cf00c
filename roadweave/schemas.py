"""Declared schemas for every table the package reads or writes.

Reading with a declared schema keeps column types stable and stops inference
from reordering struct fields (JSON inference would turn a point into
``(lat, lon)``).
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
POINTS = T.ArrayType(POINT)

TAG = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
NODE_REF = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("nodeId", T.LongType())])

# Map extract, as exported (columns the jobs use).
OSM_NODES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
OSM_WAYS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("nodes", T.ArrayType(NODE_REF)),
    ]
)

# Network tables.
NETWORK_NODES = T.StructType([T.StructField("id", T.LongType()), T.StructField("point", POINT)])
NETWORK_LINKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tail", T.LongType()),
        T.StructField("head", T.LongType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("drivingDirection", T.IntegerType()),
        T.StructField("points", POINTS),
    ]
)
NODES_CSV = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)
LINKS_CSV = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tail", T.LongType()),
        T.StructField("head", T.LongType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("drivingDirection", T.IntegerType()),
        T.StructField("geom", T.StringType()),
    ]
)
PATH_TREE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("minCost", T.DoubleType()),
        T.StructField("predecessor", T.LongType()),
    ]
)
LANDMARK_DISTANCES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("landmarksDistance", T.StringType())]
)

# Operational tables.
GPS_PINGS = T.StructType(
    [
        T.StructField("ping_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("accuracy_m", T.FloatType()),
        T.StructField("speed_mps", T.FloatType()),
        T.StructField("heading_deg", T.FloatType()),
        T.StructField("provider", T.StringType()),
        T.StructField("road_hint", T.LongType()),
    ]
)
TRIP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("origin_lon", T.DoubleType()),
        T.StructField("origin_lat", T.DoubleType()),
        T.StructField("dest_lon", T.DoubleType()),
        T.StructField("dest_lat", T.DoubleType()),
        T.StructField("cost_type", T.StringType()),
    ]
)
ROAD_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("way_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("from_fraction", T.DoubleType()),
        T.StructField("to_fraction", T.DoubleType()),
        T.StructField("at_metres", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)
ZONES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("bounds", T.StringType()),
    ]
)
DEPOTS = T.StructType(
    [
        T.StructField("depot_id", T.LongType()),
        T.StructField("depot_name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)
