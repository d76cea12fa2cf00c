"""Observed link speeds on two hand-made roads, and a stored network brought up
to date with a small extract."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from roadweave.operators.traffic import link_speeds
from roadweave.plans import jobs
from roadweave.sources import network_files

SEGMENTS = "forward_id long, reverse_id long, from_lon double, from_lat double, to_lon double, to_lat double, speed_mps double"
PINGS = "ping_id long, lon double, lat double, speed_mps float, heading_deg float, recorded_at timestamp"


def _at(hour, year=2026):
    return datetime(year, 10, 5, hour, 30, tzinfo=timezone.utc)


def test_link_speeds_by_direction_and_hour(spark):
    # a two-way road running east, and a one-way road running east further north
    segments = [(10, 11, 9.0, 43.5, 9.01, 43.5, 10.0), (20, None, 9.0, 43.6, 9.01, 43.6, 0.0)]
    pings = [
        (1, 9.002, 43.5, 4.0, 80.0, _at(7)),
        (1, 9.002, 43.5, 4.0, 80.0, _at(7)),  # delivered twice
        (2, 9.003, 43.5, 6.0, 450.0, _at(7)),  # east, one full turn on
        (3, 9.004, 43.5, 8.0, 270.0, _at(7)),
        (4, 9.004, 43.5, 0.0, 95.0, _at(8)),
        (5, 9.004, 43.6, 3.0, 270.0, _at(7)),  # against the one-way road
        (6, 9.004, 43.5, None, 90.0, _at(7)),
        (7, 9.004, 43.5, 5.0, float("nan"), _at(7)),
        (8, 9.004, 43.5, -1.0, 90.0, _at(7)),
        (9, 9.004, 43.55, 5.0, 90.0, _at(7)),  # far from any road
        (10, None, 43.5, 5.0, 90.0, _at(7)),
    ]
    found = link_speeds(spark.createDataFrame(pings, PINGS), spark.createDataFrame(segments, SEGMENTS), 50.0)
    assert sorted(map(tuple, found.collect())) == [
        (10, 7, 2, 5.0, 0.5),
        (10, 8, 1, 0.0, 0.0),
        (11, 7, 1, 8.0, 0.8),
        (20, 7, 1, 3.0, None),
    ]


@pytest.fixture
def extract(spark, tmp_path):
    nodes = [(i, 1, _at(0, 2025), 43.5, 9.0 + i / 1000) for i in range(1, 6)] + [(2, 2, _at(0), 43.5001, 9.002)]
    road = [(bytearray(b"highway"), bytearray(b"service"))]
    way = lambda key, version, year, tags, *ids: (key, version, _at(0, year), tags, list(enumerate(ids)))
    ways = [
        way(1, 1, 2025, road, 1, 2),
        way(2, 1, 2025, road, 3, 4),
        way(3, 1, 2025, road, 4, 5),
        way(3, 2, 2026, [], 4, 5),
        way(4, 1, 2026, road, 1, 5),
    ]
    head = "id long, version int, timestamp timestamp"
    spark.createDataFrame(nodes, f"{head}, latitude double, longitude double").write.parquet(f"{tmp_path}/osm_nodes.parquet")
    kinds = "tags array<struct<key:binary,value:binary>>, nodes array<struct<index:int,nodeId:long>>"
    spark.createDataFrame(ways, f"{head}, {kinds}").write.parquet(f"{tmp_path}/osm_ways.parquet")
    return str(tmp_path)


def test_refresh_lists_changes_and_updates_the_store(spark, extract):
    store = f"{extract}/network"
    changes = jobs.network_refresh(spark, extract, network_dir=store)
    ids = lambda way: {way * 131072, way * 131072 + 1}
    want = {i: change for way, change in ((1, "changed"), (3, "removed"), (4, "added")) for i in ids(way)}
    assert {r["id"]: r["change"] for r in changes.collect()} == want
    nodes, links = network_files.read_network(spark, store, "parquet")
    assert {r["id"] for r in links.collect()} == ids(1) | ids(2) | ids(4)
    assert sorted(map(tuple, nodes.collect())) == sorted(map(tuple, jobs.network_nodes(spark, extract).collect()))
    assert jobs.network_refresh(spark, extract, since="2027-01-01 00:00:00", network_dir=store).count() == 0


def test_refresh_compares_with_what_is_stored(spark, extract):
    store, present = f"{extract}/stored", f"{extract}/present"
    jobs.osm_to_network(spark, extract, out_dir=present, fmt="parquet")
    nodes, links = network_files.read_network(spark, present, "parquet")
    network_files.write_network(nodes, links.where("id != 2 * 131072"), store, "parquet")
    assert [tuple(r) for r in jobs.network_refresh(spark, extract, network_dir=store).collect()] == [(2 * 131072, "added")]
    assert jobs.network_refresh(spark, extract, network_dir=store).count() == 0
