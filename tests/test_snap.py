"""Snapping: growing search boxes, grid joins against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadweave.functions import geo
from roadweave.operators import snap

NODES = [(1, 12.5364106, 41.8960846), (2, 12.5361810, 41.8966241)]


@pytest.mark.parametrize(
    "lon,lat,first,attempts,factor,expected",
    [
        (12.53647, 41.89617, 1000, 3, 10, 1),
        (12.53627, 41.89663, 1000, 3, 10, 2),
        (12.53957, 41.89361, 100, 1, 10, None),
        (12.53957, 41.89361, 100, 2, 10, 1),
        (12.53957, 41.89361, 100, 2, 3, None),
        (12.53957, 41.89361, 100, 3, 3, 1),
    ],
)
def test_nearest_node_growing_box(spark, lon, lat, first, attempts, factor, expected):
    nodes = spark.createDataFrame(NODES, "id long, lon double, lat double")
    probes = spark.createDataFrame([(0, lon, lat)], "probe_id long, p_lon double, p_lat double")
    got = snap.nearest_node(probes, nodes, first, attempts, factor).first()
    assert got["node_id"] == expected


def test_nearest_node_null_probe_and_ties(spark):
    nodes = spark.createDataFrame([(5, 1.0, 1.0), (3, 1.0, 1.0), (9, 1.001, 1.0)], "id long, lon double, lat double")
    probes = spark.createDataFrame([(0, 1.0, 1.0), (1, None, 1.0)], "probe_id long, p_lon double, p_lat double")
    got = {r["probe_id"]: r for r in snap.nearest_node(probes, nodes).collect()}
    assert got[0]["node_id"] == 3 and got[0]["distance_m"] == 0.0
    assert got[1]["node_id"] is None and got[1]["distance_m"] is None


def test_nearest_node_equals_brute_force(spark):
    """Dense and sparse areas, so that inner boxes, whole boxes and larger boxes all answer."""
    rnd = random.Random(11)
    nodes = [(i, 9 + rnd.uniform(0, 0.03), 43.5 + rnd.uniform(0, 0.03)) for i in range(400)]
    nodes += [(1000 + i, 9.2 + rnd.uniform(0, 0.2), 43.5 + rnd.uniform(0, 0.2)) for i in range(15)]
    probes = [(i, 9 + rnd.uniform(-0.01, 0.4), 43.5 + rnd.uniform(-0.01, 0.2)) for i in range(80)]
    probes += [(100 + i, 9 + rnd.uniform(0, 0.03), 43.5 + rnd.uniform(0, 0.03)) for i in range(80)]
    ndf = spark.createDataFrame(nodes, "id long, lon double, lat double")
    pdf = spark.createDataFrame(probes, "probe_id long, p_lon double, p_lat double")
    boxes = [{r["probe_id"]: r for r in snap._probe_boxes(pdf, d).collect()} for d in snap.attempt_distances()]
    metres = geo.planar_metres(F.col("p_lon"), F.col("p_lat"), F.col("lon"), F.col("lat"))
    apart = {(r["probe_id"], r["id"]): r["m"] for r in pdf.crossJoin(ndf).select("probe_id", "id", metres.alias("m")).collect()}
    got = {r["probe_id"]: r["node_id"] for r in snap.nearest_node(pdf, ndf).collect()}
    for p, _, _ in probes:
        want = None
        for box in (b[p] for b in boxes):
            held = [
                (apart[p, i], i)
                for i, x, y in nodes
                if box["min_x"] <= x <= box["max_x"] and box["min_y"] <= y <= box["max_y"]
            ]
            if held:
                want = min(held)[1]
                break
        assert got[p] == want


def test_closest_node(spark):
    nodes = spark.createDataFrame(NODES, "id long, lon double, lat double")
    assert snap.closest_node(nodes, 12.53647, 41.89617).first()["id"] == 1
    assert snap.closest_node(nodes, 12.53957, 41.89361, 100).count() == 0


def _brute_nearest_link(pings, segs, maxd):
    out = {}
    for pid, x, y in pings:
        best = None
        for lid, ax, ay, bx, by in segs:
            c = __import__("math").cos(__import__("math").radians((y + ay + by) / 3))
            abx, aby, apx, apy = (bx - ax) * c, by - ay, (x - ax) * c, y - ay
            ab2 = abx * abx + aby * aby
            t = 0.0 if ab2 == 0 else min(1.0, max(0.0, (apx * abx + apy * aby) / ab2))
            d = geo.METRES_PER_DEGREE * ((apx - t * abx) ** 2 + (apy - t * aby) ** 2) ** 0.5
            if d <= maxd and (best is None or (d, lid) < best[:2]):
                best = (d, lid)
        out[pid] = best
    return out


def test_nearest_link_equals_brute_force(spark):
    rnd = random.Random(3)
    segs = []
    for lid in range(80):
        ax, ay = 9 + rnd.uniform(0, 0.02), 43.5 + rnd.uniform(0, 0.02)
        segs.append((2 * lid, ax, ay, ax + rnd.uniform(-0.003, 0.003), ay + rnd.uniform(-0.003, 0.003)))
    pings = [(i, 9 + rnd.uniform(-0.001, 0.021), 43.5 + rnd.uniform(-0.001, 0.021)) for i in range(300)]
    sdf = spark.createDataFrame(segs, "link_id long, a_lon double, a_lat double, b_lon double, b_lat double")
    pdf = spark.createDataFrame(pings, "ping_id long, lon double, lat double")
    got = {r["ping_id"]: r for r in snap.nearest_link(pdf, sdf, 60.0).collect()}
    want = _brute_nearest_link(pings, segs, 60.0)
    assert len(got) == len(pings)
    for pid, w in want.items():
        if w is None:
            assert got[pid]["link_id"] is None
        else:
            assert got[pid]["link_id"] == w[1]
            assert got[pid]["distance_m"] == pytest.approx(w[0], rel=1e-9, abs=1e-9)


def test_points_near_lines_equals_brute_force(spark):
    import math

    rnd = random.Random(5)
    lines = []
    for wid in range(40):
        x, y = 9 + rnd.uniform(0, 0.02), 43.5 + rnd.uniform(0, 0.02)
        pts = [(x, y)]
        for _ in range(rnd.randint(0, 5)):
            x, y = x + rnd.uniform(-0.002, 0.002), y + rnd.uniform(-0.002, 0.002)
            pts.append((x, y))
        lines.append((wid, pts))
    pings = [(i, 9 + rnd.uniform(0, 0.02), 43.5 + rnd.uniform(0, 0.02)) for i in range(200)]
    d = 80.0
    want = set()
    for pid, x, y in pings:
        for wid, pts in lines:
            c = math.cos(math.radians((y + sum(p[1] for p in pts)) / (len(pts) + 1)))
            segs = [(pts[i], pts[i + 1]) for i in range(len(pts) - 1)] or [(pts[0], pts[0])]
            best = min(
                math.hypot(
                    (x - a[0]) * c - t * (b[0] - a[0]) * c,
                    (y - a[1]) - t * (b[1] - a[1]),
                )
                for a, b in segs
                for t in [
                    0.0
                    if ((b[0] - a[0]) * c) ** 2 + (b[1] - a[1]) ** 2 == 0
                    else min(1.0, max(0.0, (((x - a[0]) * c) * ((b[0] - a[0]) * c) + (y - a[1]) * (b[1] - a[1])) / (((b[0] - a[0]) * c) ** 2 + (b[1] - a[1]) ** 2)))
                ]
            )
            if geo.METRES_PER_DEGREE * best <= d:
                want.add((pid, wid))
    ldf = spark.createDataFrame(
        [(wid, [{"lon": p[0], "lat": p[1]} for p in pts]) for wid, pts in lines],
        "way_id long, points array<struct<lon:double,lat:double>>",
    )
    pdf = spark.createDataFrame(pings, "ping_id long, lon double, lat double")
    got = {(r["ping_id"], r["way_id"]) for r in snap.points_near_lines(pdf, ldf, d).collect()}
    assert got == want


def test_points_stay_in_place_when_boxes_are_few(spark):
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "region_id long, min_x double, min_y double, max_x double, max_y double")
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.0, 0.5)], "point_id long, x double, y double")
    found = snap.points_in_regions(points, boxes)
    assert "BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, 1)]
