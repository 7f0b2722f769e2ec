"""Road graph, multipolygon outlines, tag edits and station demand against reference SQL and laws."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for, duck_rows, sf_dir, spark_rows
from waymark.plans import demand, history, roads

CASES = [
    ("multipolygon_check", roads.multipolygon_check, roads.MULTIPOLYGON_CHECK_SQL),
    ("tag_edit_history", history.tag_edit_history, history.TAG_EDIT_HISTORY_SQL),
    ("map_growth", history.map_growth, history.MAP_GROWTH_SQL),
    ("station_bike_needs", demand.station_bike_needs, demand.STATION_BIKE_NEEDS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data, name, fn, sql):
    assert_same(fn(spark, sf_dir(data)), duck_for(sf_dir(data)), sql)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_road_graph(spark, data, tmp_path):
    found = sorted(spark_rows(roads.road_graph(spark, sf_dir(data), out=str(tmp_path / "graph"))))
    wanted = sorted(duck_rows(duck_for(sf_dir(data)), roads.ROAD_GRAPH_SQL))
    assert [r[:4] for r in found] == [r[:4] for r in wanted]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in wanted], abs=1e-3)
    for a, b in zip(found, found[1:], strict=False):  # stretches of a road join end to end
        assert a[0] != b[0] or (a[3] == b[2] and b[1] == a[1] + 1)
    junctions = {r.node_id for r in spark.read.parquet(str(tmp_path / "graph" / "junctions")).collect()}
    assert {b[2] for b in found if b[1] > 0} <= junctions


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecast_beats_flat_ones(spark, data, tmp_path):
    found = demand.station_demand_forecast(spark, sf_dir(data), out=str(tmp_path / "f"))
    stations = spark.read.parquet(f"{sf_dir(data)}/bike_stations.parquet").count()
    assert found.count() == 168 * stations and found.where("predicted is null or predicted < 0").count() == 0
    errors = spark.read.parquet(str(tmp_path / "f" / "error")).collect()
    assert len(errors) == 2 and all(r.error < r.flat_error for r in errors)


def test_forecast_without_trips(spark):
    folder = sf_dir("sf0.001")
    trips = spark.read.parquet(f"{folder}/bike_trips.parquet").limit(0)
    assert demand.station_demand_forecast(spark, folder, trips=trips).count() == 0
    assert demand.station_bike_needs(spark, folder, trips=trips).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_station_names_at_trip_time(spark, data):
    """Some trips are moved back to times when the map was still being drawn."""
    con = duck_for(sf_dir(data))
    versions = defaultdict(list)
    for kind in ("node", "way", "relation"):
        for i, version, ts, tags in con.execute(f"SELECT {kind}_id, version, ts, tags FROM osm_{kind}s WHERE ts IS NOT NULL").fetchall():
            versions[kind, i].append((ts.replace(tzinfo=None), version is not None, version or 0, {t["v"] for t in tags or []}))
    carriers = defaultdict(set)
    for element, rows in versions.items():
        for *_, values in rows:
            for v in values:
                carriers[v].add(element)
    folder = sf_dir(data)
    trips = spark.read.parquet(f"{folder}/bike_trips.parquet")
    moved = trips.withColumn("started_at", F.expr("started_at - make_interval(pmod(hash(started_at), 15))"))
    changes = sorted(r[0] for e in list(versions)[::50] for r in versions[e])[:40]  # at the very moment of an edit
    named = trips.select("start_station_name").distinct().limit(20).crossJoin(spark.createDataFrame([(t,) for t in changes], "at timestamp"))
    moved = moved.unionByName(named.select(F.col("at").alias("started_at"), "start_station_name"), allowMissingColumns=True)

    def known(name, at):
        for element in carriers.get(name, ()) if name is not None else ():
            state = max((r[1:3] + r[:1] + r[3:] for r in versions[element] if r[0] <= at), key=lambda r: r[:3], default=None)
            if state and name in state[3]:
                return True
        return False

    found = history.station_names_at_trip_time(spark, folder, trips=moved).collect()
    assert len(found) == moved.count() and {r.known for r in found} == {True, False}
    assert all(r.known == known(r.start_station_name, r.started_at) for r in found)


@pytest.mark.parametrize("data,since", [("sf0.01", "2026-01-01T00:00:00Z"), ("odd", "2019-01-01T00:00:00Z")])
def test_updated_components_equal_a_full_run(spark, data, since, tmp_path):
    rows = duck_for(sf_dir(data)).execute("SELECT way_id, version, ts, node_refs, tags FROM osm_ways").fetchall()

    def components(rows):
        current = {}
        for way, version, ts, refs, tags in rows:
            key = (version is not None, version or 0, ts is not None, str(ts))
            if way not in current or key > current[way][0]:
                current[way] = (key, refs or [], tags or [])
        group, at = {}, defaultdict(list)
        for way, (_, refs, tags) in sorted(current.items()):
            if any(t["k"] == "highway" for t in tags):
                group[way] = way
                for node in refs:
                    at[node].append(way)
        for ways in (w for node, w in at.items() if node is not None):
            for way in ways[1:]:
                low, high = sorted((group[ways[0]], group[way]))
                if low != high:
                    group = {w: low if g == high else g for w, g in group.items()}
        return group

    old = components([r for r in rows if r[2] is None or str(r[2]) < since[:10]])
    new = components(rows)
    assert old != new
    found = roads.updated_road_components(spark, sf_dir(data), since=since, out=str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found)) == [(w, old.get(w), new.get(w)) for w in sorted(old | new)]


def test_components_split_join_and_stay(spark):
    """Made-up roads: an edit cuts a chain, another one joins two, and edits may be applied twice."""
    frame = lambda rows: spark.createDataFrame(rows, "way_id long, node_refs array<long>")
    before = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 6)], "way_id long, component_id long")
    now = frame([(1, [1, 2]), (3, [3, 4]), (4, [10, 11]), (5, [12, 13]), (6, [20, 21]), (7, [21, 22]), (8, [11, 12]), (9, [None])])  # 2 is gone
    edited = spark.createDataFrame([(2,), (8,), (9,)], "way_id long")
    after = roads.update_components(before, now, edited)
    wanted = [(1, 1), (3, 3), (4, 4), (5, 4), (6, 6), (7, 6), (8, 4), (9, 9)]
    assert sorted(map(tuple, after.collect())) == wanted
    assert sorted(map(tuple, roads.update_components(after, now, edited).collect())) == wanted
