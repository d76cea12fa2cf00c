"""Each job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from roadweave.plans import jobs
from roadweave.plans import reference_sql as R

TABLES = ["osm_nodes", "osm_ways", "gps_pings", "trip_requests", "road_events", "zones", "depots"]

# acos is ill-conditioned near +-1 (turns close to straight or U-turns), and
# the cosine law may differ by 0.5 m near zero distance
TOLERANCE = {"turn_angles": (1e-9, 1e-6), "pair_distances": (1e-9, 0.5)}

# job name -> (reference SQL, key columns)
CASES = {
    "osm_nodes_scan": (R.OSM_NODES_SCAN, ["id"]),
    "road_ways": (R.ROAD_WAYS, ["way_id"]),
    "way_speed": (R.WAY_SPEED, ["way_id"]),
    "way_oneway": (R.WAY_ONEWAY, ["way_id"]),
    "rejected_ways": (R.REJECTED_WAYS, ["way_id"]),
    "way_nodes": (R.WAY_NODES, ["way_id", "idx", "node_id"]),
    "way_node_coordinates": (R.WAY_NODE_COORDINATES, ["way_id", "idx", "node_id"]),
    "way_segments": (R.WAY_SEGMENTS, ["way_id", "from_idx", "from_node"]),
    "way_polylines": (R.WAY_POLYLINES, ["way_id"]),
    "link_ids": (R.LINK_IDS, ["way_id", "idx", "forward_id"]),
    "directed_links": (R.DIRECTED_LINKS, ["link_id"]),
    "osm_to_network": (R.OSM_TO_NETWORK, ["id"]),
    "network_nodes": (R.NETWORK_NODES, ["id"]),
    "link_length": (R.LINK_LENGTH, ["id"]),
    "link_cost": (R.LINK_COST, ["id"]),
    "link_direction": (R.LINK_DIRECTION, ["id"]),
    "graph_triplets": (R.GRAPH_TRIPLETS, ["id"]),
    "network_counts": (R.NETWORK_COUNTS, []),
    "conversion_counts": (R.CONVERSION_COUNTS, []),
    "line_lengths": (R.LINE_LENGTHS, ["way_id"]),
    "link_bearings": (R.LINK_BEARINGS, ["id"]),
    "turn_angles": (R.TURN_ANGLES, ["in_link", "out_link"]),
    "pair_distances": (R.PAIR_DISTANCES, ["request_id"]),
    "point_extent": (R.POINT_EXTENT, ["device_id"]),
    "load_regions": (R.LOAD_REGIONS, ["zone_id"]),
    "grow_regions": (R.GROW_REGIONS, ["zone_id"]),
    "points_in_regions": (R.POINTS_IN_REGIONS, ["ping_id", "zone_id"]),
    "zone_ping_counts": (R.ZONE_PING_COUNTS, ["zone_id"]),
    "trip_lengths": (R.TRIP_LENGTHS, ["trip_id"]),
    "offset_points": (R.OFFSET_POINTS, ["depot_id"]),
    "geometry_extent": (R.GEOMETRY_EXTENT, ["highway"]),
}


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sort_key(row, idx):
    return tuple((0,) if row[i] is None else (1, row[i]) for i in idx)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    sql, keys = CASES[name]
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = [norm(tuple(r)) for r in df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [norm(tuple(r)) for r in res.fetchall()]
    assert names == cols
    idx = [cols.index(k) for k in keys] or list(range(len(cols)))
    got.sort(key=lambda r: sort_key(r, idx))
    want.sort(key=lambda r: sort_key(r, idx))
    assert len(got) == len(want)
    rel, abs_ = TOLERANCE.get(name, (1e-9, 1e-9))
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
