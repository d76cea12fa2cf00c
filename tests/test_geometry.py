"""Geometry jobs on worked cases: distances, bearings, turns, lengths,
projection, locate, trim, offsets and region boxes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadweave import schemas
from roadweave.functions import geo
from roadweave.operators import linear, measure, regions, snap

K = 111195.0797
L = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}]


def lines(spark, rows):
    return spark.createDataFrame(rows, "way_id long, points array<struct<lon:double,lat:double>>")


def test_pair_distances(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0, 1.0, 0.0), (2, 0.0, 60.0, 1.0, 60.0), (3, 5.0, 5.0, 5.0, 5.0), (4, None, 1.0, 2.0, 2.0)],
        "id long, lon1 double, lat1 double, lon2 double, lat2 double",
    )
    got = {r["id"]: r for r in measure.pair_distances(df).collect()}
    k_exact = geo.METRES_PER_DEGREE_EXACT
    for m in geo.DISTANCE_METHODS:
        assert got[1][m] == pytest.approx(k_exact, rel=1e-9)
    assert got[2]["equirectangular"] == pytest.approx(k_exact / 2, rel=1e-9)
    assert got[3]["equirectangular"] == 0 and got[3]["haversine"] == 0 and got[3]["start_latitude"] == 0
    assert got[3]["cosine_law"] == pytest.approx(0.0, abs=0.5)
    assert 4 not in got


def test_bearings(spark):
    rows = [(i, 0.0, 0.0, float(x), float(y)) for i, (x, y) in enumerate([(0, 1), (1, 0), (0, -1), (-1, 0), (0, 0)])]
    df = spark.createDataFrame(rows, "id long, tail_lon double, tail_lat double, head_lon double, head_lat double")
    got = {r["id"]: r for r in measure.link_bearings(df).collect()}
    for m in geo.BEARING_METHODS:
        assert [got[i][m] for i in range(5)] == pytest.approx([0, 90, 180, 270, 0], abs=1e-9)
        assert all(0 <= got[i][m] < 360 for i in range(5))


def test_turn_angles(spark):
    # straight on through node 2; right angle at node 3; U-turn back at node 4
    tri = spark.createDataFrame(
        [
            (1, 1, 2, 0.0, 0.0, 1.0, 0.0),
            (2, 2, 3, 1.0, 0.0, 2.0, 0.0),
            (3, 3, 4, 2.0, 0.0, 2.0, 1.0),
            (4, 4, 3, 2.0, 1.0, 2.0, 0.0),
            (5, 3, 3, 2.0, 0.0, 2.0, 0.0),
        ],
        "id long, tail long, head long, tail_lon double, tail_lat double, head_lon double, head_lat double",
    )
    got = {(r["in_link"], r["out_link"]): r["angle"] for r in measure.turn_angles(tri).collect()}
    assert got[(1, 2)] == pytest.approx(0.0)
    assert got[(2, 3)] == pytest.approx(math.pi / 2)
    assert got[(3, 4)] == pytest.approx(math.pi)
    assert got[(2, 5)] == 0.0
    assert (5, 5) not in got


def test_line_lengths(spark):
    df = lines(spark, [(1, L), (2, None), (3, [L[0]]), (4, [L[0], L[1], L[0]])])
    got = {r["way_id"]: r["length_m"] for r in measure.line_lengths(df).collect()}
    assert got[1] == pytest.approx(2 * K) and got[2] == 0 and got[3] == 0 and got[4] == pytest.approx(2 * K)


def test_projection_and_distance(spark):
    pl = lines(spark, [(7, L)])
    pings = spark.createDataFrame([(1, 0.5, -0.1, 7)], "ping_id long, lon double, lat double, road_hint long")
    p = linear.project_onto_lines(pings, pl).first()
    assert p["segment"] == 1
    assert (p["lon"], p["lat"]) == pytest.approx((0.5, 0.0))
    assert p["fraction"] == pytest.approx(0.25)
    assert p["offset_m"] == pytest.approx(0.5 * K)
    # per-segment factor: cosine of the mean latitude of (-0.1, 0, 0)
    assert p["distance_m"] == pytest.approx(0.1 * K, rel=1e-6)
    d = linear.point_line_distances(pings, pl).first()
    assert d["distance_m"] == pytest.approx(0.1 * K, rel=1e-6)


def test_projection_sorts_pings_and_not_their_segments(spark, capsys):
    pings = spark.createDataFrame([(1, 0.5, -0.1, 7)], "ping_id long, lon double, lat double, road_hint long")
    linear.project_onto_lines(pings, lines(spark, [(7, L)])).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "explode" not in plan and "ping_id" not in "".join(x for x in plan.splitlines() if "Sort [" in x)


def test_locate_and_trim(spark):
    pl = lines(spark, [(7, L)])
    ev = spark.createDataFrame(
        [(1, 7, 1.0 * K), (2, 7, 1.5 * K), (3, 7, -5.0), (4, 7, 9 * K)], "event_id long, way_id long, at_metres double"
    )
    got = {r["event_id"]: r for r in linear.locate_along_lines(ev, pl).collect()}
    assert (got[1]["lon"], got[1]["lat"], got[1]["segment"]) == pytest.approx((1.0, 0.0, 1))
    assert (got[2]["lon"], got[2]["lat"], got[2]["segment"]) == pytest.approx((1.0, 0.5, 2))
    assert got[2]["fraction"] == pytest.approx(0.75)
    assert (got[3]["lon"], got[3]["segment"], got[3]["fraction"]) == (0.0, 1, 0.0)
    assert (got[4]["lat"], got[4]["segment"], got[4]["fraction"]) == (1.0, 2, 1.0)
    tr = spark.createDataFrame(
        [(1, 7, 0.25, 0.75), (2, 7, 0.5, 0.5), (3, 7, 0.0, 1.0), (4, 7, 0.5, 0.75), (5, 7, -1.0, 2.0)],
        "event_id long, way_id long, from_fraction double, to_fraction double",
    )
    cut = {r["event_id"]: r["points"] for r in linear.trim_lines(tr, pl).collect()}
    assert [c for p in cut[1] for c in (p["lon"], p["lat"])] == pytest.approx([0.5, 0.0, 1.0, 0.0, 1.0, 0.5])
    assert cut[2] is None
    assert [(p["lon"], p["lat"]) for p in cut[3]] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]
    # a cut starting exactly on the inner vertex repeats it
    assert [c for p in cut[4] for c in (p["lon"], p["lat"])] == pytest.approx([1.0, 0.0, 1.0, 0.0, 1.0, 0.5])
    assert [(p["lon"], p["lat"]) for p in cut[5]] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]


def test_offset_points(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 179.9999, 0.0), (3, None, 1.0)], "id long, lon double, lat double")
    got = {r["id"]: r for r in snap.offset_points(df, 90.0, 1000.0).collect()}
    assert (got[1]["lon"], got[1]["lat"]) == pytest.approx((0.00898315, 0.0), abs=1e-8)
    assert -180 < got[2]["lon"] < 0
    assert 3 not in got
    same = {r["id"]: r for r in snap.offset_points(df, 45.0, 0.0).collect()}
    assert (same[1]["lon"], same[1]["lat"]) == (0.0, 0.0)


def test_load_and_grow_regions(spark):
    # made-up bounds texts covering the accepted and rejected shapes
    texts = [
        (1, "0,-1,2,1"),
        (2, ",,,"),
        (3, None),
        (4, "--1,0,1,1"),
        (5, "0,0,1"),
        (6, "0;0;1;1"),
        (7, " 1.5e0 , -2 ,2, 3 "),
        (8, "2,0,1,1"),
        (9, "1,1,1,1"),
    ]
    z = spark.createDataFrame(texts, "zone_id long, bounds string")
    got = {r["zone_id"]: r for r in regions.load_regions(z).collect()}
    assert got[1]["valid"] and (got[1]["width"], got[1]["height"]) == (2.0, 2.0)
    assert got[1]["polygon_wkt"] == "POLYGON ((0.0 -1.0, 2.0 -1.0, 2.0 1.0, 0.0 1.0, 0.0 -1.0))"
    assert [got[i]["valid"] for i in (2, 3, 4, 5, 6, 8)] == [False] * 6
    assert all(got[i]["min_x"] is None and got[i]["polygon_wkt"] is None for i in (2, 3, 4, 5, 6, 8))
    assert got[7]["valid"] and got[7]["min_x"] == 1.5 and got[7]["max_y"] == 3.0
    assert got[9]["valid"] and got[9]["width"] == 0.0
    loaded = regions.load_regions(z.where("zone_id = 1"))
    grown = regions.grow_regions(loaded, K).first()
    assert (grown["min_x"], grown["min_y"], grown["max_x"], grown["max_y"]) == pytest.approx((-1, -2, 3, 2))
    shrunk = regions.grow_regions(loaded, -K / 2).first()
    assert (shrunk["min_x"], shrunk["min_y"], shrunk["max_x"], shrunk["max_y"]) == pytest.approx((0.5, -0.5, 1.5, 0.5))
    gone = regions.grow_regions(loaded, -3 * K).first()
    assert gone["min_x"] is None and gone["max_y"] is None


def test_extents(spark):
    pts = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 3.0, -1.0), ("a", None, 5.0), ("b", None, None), ("a", 1.0, 2.0)],
        "device_id string, lon double, lat double",
    )
    got = {r["device_id"]: r for r in measure.point_extent(pts, "device_id").collect()}
    assert (got["a"]["min_x"], got["a"]["min_y"], got["a"]["max_x"], got["a"]["max_y"]) == (1.0, -1.0, 3.0, 2.0)
    assert got["b"]["min_x"] is None
    ln = spark.createDataFrame(
        [("r", L), ("r", [{"lon": -1.0, "lat": 5.0}]), ("s", None)],
        "highway string, points array<struct<lon:double,lat:double>>",
    )
    ge = {r["highway"]: r for r in measure.geometry_extent(ln, "highway").collect()}
    assert (ge["r"]["min_x"], ge["r"]["min_y"], ge["r"]["max_x"], ge["r"]["max_y"]) == (-1.0, 0.0, 1.0, 5.0)
    assert ge["s"]["min_x"] is None


def test_trip_lengths_bucketed_equals_sequential(spark):
    import datetime as dt

    base = dt.datetime(2026, 10, 5, 23, 50)
    rows = []
    pid = 0
    for i in range(40):
        pid += 1
        rows.append((pid, "d", 1, base + dt.timedelta(minutes=i), 9.0 + 0.001 * i, 43.5 + 0.0005 * (i % 3)))
    rows.append((pid, "d", 1, base + dt.timedelta(minutes=39), 9.0 + 0.001 * 39, 43.5 + 0.0005 * (39 % 3)))
    rows.append((999, "d", 1, base, None, None))
    rows.append((1000, "d", None, base, 1.0, 1.0))
    df = spark.createDataFrame(rows, "ping_id long, device_id string, trip_id long, recorded_at timestamp, lon double, lat double")
    got = measure.trip_lengths(df, bucket_seconds=600).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["pings"], r["located"]) == (41, 40)
    pts = [(9.0 + 0.001 * i, 43.5 + 0.0005 * (i % 3)) for i in range(40)]

    def dist(a, b):
        dx = (b[0] - a[0]) * math.cos(math.radians((a[1] + b[1]) / 2))
        return K * math.sqrt(dx * dx + (b[1] - a[1]) ** 2)

    assert r["length_m"] == pytest.approx(sum(dist(pts[i], pts[i + 1]) for i in range(39)), rel=1e-12)


def test_link_csv_wkt_round_trip(spark, tmp_path):
    from roadweave.sources import network_files as nf

    rows = [(1, 2, 3, 10.5, 13.9, 1, [{"lon": 1e-4, "lat": -41.123456789012}, {"lon": 12.5, "lat": 1e-10}])]
    links = spark.createDataFrame(rows, schemas.NETWORK_LINKS)
    nf.write_links(links, str(tmp_path / "l"), "csv")
    back = nf.read_links(spark, str(tmp_path / "l"), "csv").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in links.collect()]
    bad = spark.createDataFrame([("LINESTRING (1 2, 3)",), ("POINT (1 2)",), ("LINESTRING( 1 2 ,3 4 )",)], "geom string")
    parsed = [r["p"] for r in bad.select(nf.parse_linestring(F.col("geom")).alias("p")).collect()]
    assert parsed[0] is None and parsed[1] is None
    assert [(p["lon"], p["lat"]) for p in parsed[2]] == [(1.0, 2.0), (3.0, 4.0)]


def _seg(px, py, ax, ay, bx, by, c):
    abx, aby, apx, apy = (bx - ax) * c, by - ay, (px - ax) * c, py - ay
    ab2 = abx * abx + aby * aby
    t = 0.0 if ab2 == 0 else min(1.0, max(0.0, (apx * abx + apy * aby) / ab2))
    return math.sqrt((apx - t * abx) ** 2 + (apy - t * aby) ** 2), t


def _len(a, b):
    dx = (b[0] - a[0]) * math.cos(math.radians((a[1] + b[1]) / 2))
    return K * math.sqrt(dx * dx + (b[1] - a[1]) ** 2)


def test_point_to_line_jobs_equal_brute_force(spark):
    import random

    rnd = random.Random(11)
    lines = {}
    for wid in range(30):
        x, y = 9 + rnd.uniform(0, 0.01), 43.5 + rnd.uniform(0, 0.01)
        pts = [(x, y)]
        for _ in range(rnd.randint(0, 6)):
            if rnd.random() < 0.15:
                pts.append(pts[-1])  # repeated point: a zero-length segment
            else:
                x, y = x + rnd.uniform(-0.001, 0.001), y + rnd.uniform(-0.001, 0.001)
                pts.append((x, y))
        lines[wid] = pts
    pings = [(i, 9 + rnd.uniform(0, 0.01), 43.5 + rnd.uniform(0, 0.01), rnd.choice(list(lines) + [None, 999])) for i in range(150)]
    ldf = spark.createDataFrame(
        [(w, [{"lon": p[0], "lat": p[1]} for p in pts]) for w, pts in lines.items()],
        "way_id long, points array<struct<lon:double,lat:double>>",
    )
    pdf = spark.createDataFrame(pings, "ping_id long, lon double, lat double, road_hint long")
    dist = {r["ping_id"]: r for r in linear.point_line_distances(pdf, ldf).collect()}
    proj = {r["ping_id"]: r for r in linear.project_onto_lines(pdf, ldf).collect()}
    for pid, x, y, hint in pings:
        pts = lines.get(hint)
        if pts is None:
            assert pid not in dist and pid not in proj
            continue
        c = math.cos(math.radians((y + sum(p[1] for p in pts)) / (len(pts) + 1)))
        segs = list(zip(pts, pts[1:])) or [(pts[0], pts[0])]
        want = K * min(_seg(x, y, a[0], a[1], b[0], b[1], c)[0] for a, b in segs)
        assert dist[pid]["distance_m"] == pytest.approx(want, rel=1e-9, abs=1e-9)
        if len(pts) < 2:
            assert pid not in proj
            continue
        best = None
        for i, (a, b) in enumerate(zip(pts, pts[1:])):
            ci = math.cos(math.radians((y + a[1] + b[1]) / 3))
            d, t = _seg(x, y, a[0], a[1], b[0], b[1], ci)
            if best is None or d < best[0]:
                best = (d, i, t)
        d, i, t = best
        before = sum(_len(pts[k], pts[k + 1]) for k in range(i))
        total = sum(_len(pts[k], pts[k + 1]) for k in range(len(pts) - 1))
        offset = before + t * _len(pts[i], pts[i + 1])
        got = proj[pid]
        assert got["segment"] == i + 1
        assert got["distance_m"] == pytest.approx(K * d, rel=1e-9, abs=1e-9)
        assert got["offset_m"] == pytest.approx(offset, rel=1e-9, abs=1e-9)
        assert got["fraction"] == pytest.approx(offset / total if total else 0.0, rel=1e-9, abs=1e-12)
        assert got["lon"] == pytest.approx(pts[i][0] + t * (pts[i + 1][0] - pts[i][0]), abs=1e-12)
