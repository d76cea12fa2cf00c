"""The ping-snapping stream: same rows as the batch job, each ping once, and a
restart resumes from recorded progress."""

from __future__ import annotations

import datetime as dt
import os

from roadweave import schemas
from roadweave.operators import snap
from roadweave.streaming import ping_snap

SEGMENTS = [(0, 9.0, 43.5, 9.01, 43.5), (2, 9.0, 43.5, 9.0, 43.51), (4, 9.005, 43.505, 9.006, 43.506)]


def _pings(ids, base):
    rows = []
    for i in ids:
        t = base + dt.timedelta(seconds=i)
        lon = None if i % 11 == 0 else 9.0 + 0.0001 * (i % 97)
        lat = 43.5 + 0.00005 * (i % 13)
        rows.append((i, "dev", 1, t, t, lon, lat, 5.0, 1.0, 0.0, "gps", None))
    return rows


def test_stream_equals_batch_and_resumes(spark, tmp_path):
    base = dt.datetime(2026, 10, 5, 12, 0)
    src = tmp_path / "pings"
    seg_path = str(tmp_path / "segments")
    spark.createDataFrame(SEGMENTS, "link_id long, a_lon double, a_lat double, b_lon double, b_lat double").write.parquet(seg_path)
    # first delivery: two files, the second repeats some pings of the first
    spark.createDataFrame(_pings(range(0, 60), base), schemas.GPS_PINGS).coalesce(1).write.mode("append").parquet(str(src))
    spark.createDataFrame(_pings(range(40, 80), base), schemas.GPS_PINGS).coalesce(1).write.mode("append").parquet(str(src))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = ping_snap.start_ping_snapping(spark, str(src), seg_path, sink, ckpt, 300.0, max_files_per_trigger=1)
    q.awaitTermination()
    first = ping_snap.read_sink(spark, sink).count()
    # later delivery after a stop: new pings plus redelivered copies of old ones
    spark.createDataFrame(_pings(list(range(70, 120)) + [1, 2, 3], base), schemas.GPS_PINGS).coalesce(1).write.mode(
        "append"
    ).parquet(str(src))
    q = ping_snap.start_ping_snapping(spark, str(src), seg_path, sink, ckpt, 300.0, max_files_per_trigger=1)
    q.awaitTermination()
    out = ping_snap.read_sink(spark, sink)
    got = {r["ping_id"]: r for r in out.collect()}
    assert out.count() == len(got)  # every ping once
    located = [i for i in range(120) if i % 11 != 0]
    assert first == len([i for i in range(80) if i % 11 != 0])
    assert sorted(got) == located
    all_pings = spark.createDataFrame(_pings(range(120), base), schemas.GPS_PINGS)
    batch = snap.nearest_link(
        snap.unique_located_pings(all_pings), spark.read.parquet(seg_path), 300.0
    ).collect()
    want = {r["ping_id"]: r for r in batch}
    assert set(want) == set(got)
    for k, w in want.items():
        assert tuple(got[k]) == tuple(w)
    assert os.path.isdir(ckpt)
