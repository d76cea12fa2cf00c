"""OSM conversion on a hand-made extract: tags, one-way rules, rejected ways,
missing nodes, link ids and lengths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadweave.operators.network import OsmNetwork, conversion_counts, link_direction, network_counts

NODE_SCHEMA = "id long, version int, latitude double, longitude double"
WAY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("tags", T.ArrayType(T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]))),
        T.StructField("nodes", T.ArrayType(T.StructType([T.StructField("index", T.IntegerType()), T.StructField("nodeId", T.LongType())]))),
    ]
)


def _tags(*kv):
    return [(bytearray(k.encode()), bytearray(v.encode()) if isinstance(v, str) else bytearray(v)) for k, v in kv]


def _refs(*ids):
    return [(i, n) for i, n in enumerate(ids)]


@pytest.fixture(scope="module")
def extract(spark):
    nodes = [(i, 1, 41.9, 12.5 + 0.001 * i) for i in range(1, 10)]
    # an older version of node 3 a few metres off, an exact copy of node 4,
    # and node 10 with no coordinates
    nodes += [(3, 0, 41.9001, 12.5031), (4, 1, 41.9, 12.504), (10, 1, None, None)]
    ways = [
        (10, 1, _tags(("highway", "residential")), [(2, 3), (0, 1), (1, 2)]),
        (11, 1, _tags(("highway", "primary"), ("oneway", "yes"), ("maxspeed", "36")), _refs(3, 4)),
        (12, 1, _tags(("highway", "primary"), ("junction", "roundabout"), ("oneway", "no")), _refs(4, 5, 6, 4)),
        (13, 1, _tags(("highway", "primary"), ("oneway", "-1")), _refs(6, 7)),
        (14, 1, _tags(("highway", "primary"), ("maxspeed", "30 mph")), _refs(7, 8)),
        (15, 1, _tags(("building", "yes")), _refs(8, 9)),
        (16, 1, _tags(("highway", "footway")), _refs(1, 99, 7)),
        (17, 1, _tags(("highway", "service")), _refs(2)),
        (18, 1, _tags(("highway", "residential"), ("oneway", "no"), ("oneway", "yes")), _refs(2, 5)),
        (19, 1, _tags(("highway", "service")), _refs(10, 9)),
        # an older version of way 11 without tags, and an exact copy of way 13
        (11, 0, [], _refs(3, 4)),
        (13, 1, _tags(("highway", "primary"), ("oneway", "-1")), _refs(6, 7)),
    ]
    return OsmNetwork(spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(ways, WAY_SCHEMA))


def test_links(extract):
    links = {(r["tail"], r["head"]): r for r in extract.links.collect()}
    assert set(links) == {
        (1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (4, 5), (5, 6), (6, 4), (6, 7), (7, 6), (1, 7), (7, 1), (2, 5)
    }
    one_two = links[(1, 2)]
    assert one_two["id"] == 1310720
    assert one_two["length"] == pytest.approx(82.764, abs=1e-3)
    assert links[(2, 1)]["id"] == 1310721
    assert links[(2, 1)]["length"] == one_two["length"]
    assert links[(3, 4)]["speed"] == pytest.approx(10.0)
    assert links[(1, 2)]["speed"] == pytest.approx(50 / 3.6)
    assert one_two["points"][0]["lon"] == pytest.approx(12.501) and one_two["points"][1]["lon"] == pytest.approx(12.502)
    assert all(r["drivingDirection"] == 1 for r in links.values())
    assert links[(1, 7)]["id"] == 16 * 131072 and links[(7, 1)]["id"] == 16 * 131072 + 1


def test_nodes_and_counts(extract):
    ids = {r["id"] for r in extract.nodes.collect()}
    # node 9 is used by way 19 (its only located reference); node 10 has no coordinates
    assert ids == {1, 2, 3, 4, 5, 6, 7, 8, 9}
    row = conversion_counts(extract).first()
    assert (row["network_nodes"], row["links"], row["rejected_ways"]) == (9, 13, 1)
    assert (row["input_nodes"], row["input_ways"]) == (12, 12)
    nc = network_counts(extract.nodes, extract.links).first()
    assert (nc["vertices"], nc["edges"]) == (9, 13)


def test_current_version_is_used(extract):
    cur = {r["id"]: r for r in extract.current_nodes.collect()}
    assert cur[3]["longitude"] == pytest.approx(12.503)
    assert {r["way_id"] for r in extract.way_oneway.where("oneway").collect()} == {11, 12, 18}


def test_tags_and_rejections(extract):
    rej = extract.rejected_ways.collect()
    assert [(r["way_id"], r["maxspeed"], r["reason"]) for r in rej] == [(14, "30 mph", "maxspeed not numeric")]
    tags = {(r["way_id"], r["key"]): r["value"] for r in extract.way_tags.collect()}
    assert tags[(18, "oneway")] == "yes"
    assert (15, "building") in tags
    roads = {r["way_id"]: r["highway"] for r in extract.road_ways.collect()}
    assert 15 not in roads and roads[16] == "footway"


def test_invalid_utf8_is_replaced(spark):
    ways = [(1, 1, [(bytearray(b"highway"), bytearray(b"res\xffidential")), (bytearray(b"name"), bytearray(b"A"))], [])]
    n = OsmNetwork(spark.createDataFrame([], NODE_SCHEMA), spark.createDataFrame(ways, WAY_SCHEMA))
    assert n.road_ways.first()["highway"] == "res�idential"


def test_segments_skip_missing_nodes(extract):
    segs = {(r["way_id"], r["from_idx"]): (r["from_node"], r["to_node"], r["to_idx"]) for r in extract.way_segments.collect()}
    assert segs[(16, 0)] == (1, 7, 2)
    assert (17, 0) not in segs
    poly = {r["way_id"]: r["node_ids"] for r in extract.way_polylines.collect()}
    assert poly[12] == [4, 5, 6, 4] and poly[10] == [1, 2, 3] and poly[17] == [2]
    assert 19 in poly and poly[19] == [9]


def test_speed_parsing(spark):
    values = ["50", " 50", "13.5", "30 mph", "none", "signals", "50;30", "", "walk", None]
    ways = []
    for i, v in enumerate(values):
        tags = _tags(("highway", "residential")) + ([] if v is None else _tags(("maxspeed", v)))
        ways.append((i, 1, tags, []))
    n = OsmNetwork(spark.createDataFrame([], NODE_SCHEMA), spark.createDataFrame(ways, WAY_SCHEMA))
    got = {r["way_id"]: r["speed_mps"] for r in n.way_speed.collect()}
    assert got[0] == pytest.approx(50 / 3.6) and got[1] == pytest.approx(50 / 3.6) and got[2] == pytest.approx(13.5 / 3.6)
    assert all(got[i] is None for i in range(3, 9))
    assert got[9] == pytest.approx(50 / 3.6)


def test_link_id_range_is_checked(spark):
    nodes = [(1, 1, 0.0, 0.0), (2, 1, 0.0, 0.001)]
    ways = [(1 << 46, 1, _tags(("highway", "residential")), _refs(1, 2))]
    n = OsmNetwork(spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(ways, WAY_SCHEMA))
    with pytest.raises(Exception, match="out of range"):
        n.links.collect()


def test_link_direction_names_and_failure(spark, extract):
    names = {r["direction"] for r in link_direction(extract.links).collect()}
    assert names == {"START2END"}
    bad = extract.links.limit(1).withColumn("drivingDirection", F.lit(7))
    with pytest.raises(Exception, match="unknown driving direction"):
        link_direction(bad).collect()
