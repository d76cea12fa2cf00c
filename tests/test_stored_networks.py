"""Jobs with folders of the caller's choice, on a small made-up map extract."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from roadweave import schemas
from roadweave.operators.network import OsmNetwork
from roadweave.plans import context, jobs
from roadweave.sources import network_files as files


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("networks"))
    for fmt in ("json", "csv", "parquet"):
        jobs.osm_to_network(spark, sf0001, f"{folder}/{fmt}", fmt)
    return folder


def network(spark, way_id: int, indexes: list[int]) -> OsmNetwork:
    """One road over nodes 0, 1, 2, ...; the last reference is to an absent node."""
    stamp = dict(version=1, timestamp=None, changeset=1, uid=None, user_sid=None)
    row = lambda schema, **x: tuple((stamp | x).get(f.name) for f in schema)
    tags = [(bytearray(b"highway"), bytearray(b"service"))]
    nodes = [row(schemas.OSM_NODES, id=k, tags=[], latitude=1.0, longitude=k / 100) for k in range(3)]
    refs = [(i, k) for k, i in enumerate(indexes[:-1])] + [(indexes[-1], 999)]
    ways = [row(schemas.OSM_WAYS, id=way_id, tags=tags, nodes=refs)]
    return OsmNetwork(spark.createDataFrame(nodes, schemas.OSM_NODES), spark.createDataFrame(ways, schemas.OSM_WAYS))


def test_ids_and_indexes_out_of_range_fail_even_without_a_link(spark):
    assert network(spark, 2**46 - 1, [0, 1, 65535]).links.count() == 2
    for way_id, indexes in ((2**46, [0]), (5, [0, 1, 65536]), (-1, [0, 1]), (5, [-1, 0])):
        with pytest.raises(PySparkException, match="out of range"):
            network(spark, way_id, indexes).links.collect()


def test_a_conversion_stores_links_nodes_rejected_ways_and_counts(spark, sf0001, stored):
    nodes, links = jobs.network_nodes(spark, sf0001).count(), context.osm_network(spark, sf0001).links.count()
    for fmt in ("json", "csv", "parquet"):
        assert jobs.osm_to_network(spark, sf0001, f"{stored}/{fmt}", fmt).count() == links  # overwrites
        assert files.read_nodes(spark, f"{stored}/{fmt}/nodes", fmt).count() == nodes
        assert spark.read.json(f"{stored}/{fmt}/conversion_counts").count() == 1
        assert os.path.isdir(f"{stored}/{fmt}/rejected_ways")


def test_routes_on_a_stored_network_need_no_map_extract(spark, sf0001, stored, tmp_path):
    lon, lat = context.first_depot(spark, sf0001)
    out = str(tmp_path / "routes")
    rows = jobs.stored_network_routes(spark, "/absent", f"{stored}/csv", "csv", out, lon, lat).collect()
    got = {r["id"]: (r["minCost"], r["predecessor"]) for r in rows}
    assert got == {r["id"]: (r["minCost"], r["predecessor"]) for r in jobs.route_from_point(spark, sf0001).collect()}
    hops = {r["id"]: r["hops"] for r in jobs.hops_to_point(spark, sf0001).collect()}
    assert {r["id"]: r["hops_to"] for r in rows} == hops


def test_nothing_is_written_if_no_node_is_found(spark, sf0001, stored, tmp_path):
    out = str(tmp_path / "none")
    with pytest.raises(context.NodeNotFoundError):
        jobs.stored_network_routes(spark, "/absent", f"{stored}/json", "json", out, -150.0, -60.0)
    for job in (jobs.route_from_point, jobs.hops_to_point, jobs.cost_to_point):
        with pytest.raises(context.NodeNotFoundError):
            job(spark, sf0001, -150.0, -60.0, out_dir=out)
    assert not os.path.exists(out)


@pytest.mark.parametrize("rows", [5, 8, 15, 400])
def test_the_exact_number_of_files_is_written(spark, tmp_path, rows):
    nodes = spark.range(0, rows, 1, 8).selectExpr("id", "named_struct('lon', 1.0D, 'lat', 2.0D) as point")
    files.write_nodes(nodes, str(tmp_path / "n"), "json", 5)
    assert files.data_files(spark, str(tmp_path / "n"), "json") == 5


def test_zone_reachability_by_hand(spark, sf0001):
    near = {r["id"]: r["travel_time"] for r in jobs.depot_nearest(spark, sf0001).collect()}
    nodes = [(r["id"], r["point"]["lon"], r["point"]["lat"]) for r in jobs.network_nodes(spark, sf0001).collect()]
    zones = {r["zone_id"]: r for r in jobs.load_regions(spark, sf0001).where("valid").collect()}
    found = jobs.zone_reachability(spark, sf0001, 60.0).collect()
    assert {r["zone_id"] for r in found} == set(zones)
    for r in found:
        z = zones[r["zone_id"]]
        inside = [i for i, x, y in nodes if z["min_x"] <= x <= z["max_x"] and z["min_y"] <= y <= z["max_y"]]
        reached = sum(near.get(i, 1e9) <= 60.0 for i in inside)
        assert (r["vertices"], r["reached"]) == (len(inside), reached)
        assert r["share"] == (reached / len(inside) if inside else None)


def test_defaults_fit_each_other(spark, sf0001, tmp_path):
    jobs.osm_to_network(spark, sf0001, str(tmp_path / "net"))
    lon, lat = context.first_depot(spark, sf0001)
    rows = jobs.stored_network_routes(spark, "/absent", str(tmp_path / "net"), lon=lon, lat=lat)
    costs = {r["id"]: r["travel_time"] for r in jobs.isochrone_from_point(spark, sf0001, lon, lat, 30.0).collect()}
    assert 0 < len(costs) <= rows.where("minCost < double('Infinity')").count() and max(costs.values()) <= 30.0


def test_json_fields_that_are_missing_are_null(spark, tmp_path):
    for name, line in (("nodes", '{"id": 7}'), ("links", '{"id": 3, "tail": 7}')):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0.json").write_text(line + "\n")
    nodes = jobs.network_json_source(spark, "/absent", network_dir=str(tmp_path)).collect()
    assert [(r["id"], r["point"]) for r in nodes] == [(7, None)]
