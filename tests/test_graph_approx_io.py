"""Components against union-find, sketches against exact figures, CSV round trips,
the version merge laws and plan shapes."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for, sf_dir
from waymark import schema as S
from waymark.operators.current import current_versions
from waymark.plans import osm, osm_sql, report, trips
from waymark.sources.tables import read_trips
from waymark.sources.trips_csv import read_trips_csv, write_trips_csv

HIGHWAYS = osm_sql._with("SELECT way_id, node_refs FROM highway_ways")


def union_find_components(ways):
    parent = {w: w for w, _ in ways}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_way = {}
    for w, refs in ways:
        for n in refs or []:
            if n is None:
                continue
            if n in first_way:
                a, b = find(w), find(first_way[n])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_way[n] = w
    comps = {}
    for w in parent:
        comps.setdefault(find(w), []).append(w)
    return sorted((w, min(ws)) for ws in comps.values() for w in ws)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data):
    ways = duck_for(sf_dir(data)).execute(HIGHWAYS).fetchall()
    got = sorted(tuple(r) for r in osm.road_network_components(spark, sf_dir(data)).collect())
    assert got == union_find_components(ways)


def test_components_long_chain(spark):
    # a path of 40 ways, numbered so that labels must travel far, plus a lone way
    order = [(i * 17) % 41 + 1 for i in range(40)]
    rows = [(w, [i, i + 1]) for i, w in enumerate(order)] + [(1000, [])]
    df = spark.createDataFrame(rows, "way_id bigint, node_refs array<bigint>")
    from waymark.operators.graph import way_components
    got = sorted(tuple(r) for r in way_components(df).collect())
    assert got == sorted([(w, min(order)) for w in order] + [(1000, 1000)])


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_within_error(spark, data):
    exact = {r[0]: r[3] for r in duck_for(sf_dir(data)).execute(osm_sql.TAG_KEY_STATS_SQL).fetchall()}
    est = {r.k: r.n_values_est for r in osm.approx_distinct_tag_values(spark, sf_dir(data)).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n, k
        else:
            assert abs(est[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data):
    sql = osm_sql._with("""SELECT coalesce(len(node_refs), 0) FROM cur_ways
        WHERE len(list_filter(tags, lambda t: t.k = 'building')) > 0""")
    counts = sorted(r[0] for r in duck_for(sf_dir(data)).execute(sql).fetchall())
    (p50, p90), = [tuple(r) for r in osm.approx_building_node_quantiles(spark, sf_dir(data)).collect()]
    n = len(counts)
    for value, q in ((p50, 0.5), (p90, 0.9)):
        lo = sum(c < value for c in counts)
        hi = sum(c <= value for c in counts)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_route_duration_quantiles_within_rank_error(spark, data):
    con = duck_for(sf_dir(data))
    exact = {}
    for s, e, d in con.execute(
            "SELECT start_station_name, end_station_name, duration FROM bike_trips").fetchall():
        exact.setdefault((s, e), []).append(d)
    got = {(r.start_place, r.end_place): r for r in trips.route_durations(spark, sf_dir(data)).collect()}
    assert set(got) == set(exact)
    for route, durations in exact.items():
        r = got[route]
        assert r.n_trips == len(durations)
        values = sorted(d for d in durations if d is not None)
        n = len(values)
        if n == 0:
            assert r.p50_duration is None and r.p90_duration is None
            continue
        for value, q in ((r.p50_duration, 0.5), (r.p90_duration, 0.9)):
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, route


def test_quantiles_and_average_empty(spark):
    empty = spark.createDataFrame([], S.WAYS)
    from waymark.sources.tables import Extract
    ex = Extract(spark.createDataFrame([], S.NODES), empty, spark.createDataFrame([], S.RELATIONS))
    assert [tuple(r) for r in osm.approx_building_node_quantiles(spark, "", extract=ex).collect()] == [(None, None)]
    assert [tuple(r) for r in osm.avg_building_nodes(spark, "", extract=ex).collect()] == [(None, None)]
    assert [tuple(r) for r in osm.building_count(spark, "", extract=ex).collect()] == [(0,)]


def _row_key(r):
    return repr(tuple(r))


def test_trips_csv_round_trip_by_header(spark):
    folder = sf_dir("odd")
    t = read_trips(spark, os.path.join(folder, "bike_trips.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "trips")
    write_trips_csv(t, out, columns=list(reversed(S.TRIP_COLUMNS)))
    back = read_trips_csv(spark, out)
    assert back.columns == S.TRIP_COLUMNS
    assert sorted(back.collect(), key=_row_key) == sorted(t.collect(), key=_row_key)
    loaded = trips.load_bike_trips(spark, out)
    assert loaded.count() == t.count()


def test_merge_current_laws(spark):
    folder = sf_dir("odd")
    cur = osm.current_osm_elements(spark, folder)
    nodes = spark.read.parquet(os.path.join(folder, "osm_nodes.parquet"))
    from waymark.operators.current import as_elements
    again = osm.merge_current(cur, as_elements(nodes.select(*[f.name for f in S.NODES.fields]), "node"))
    assert sorted(again.select(*cur.columns).collect(), key=_row_key) == sorted(cur.collect(), key=_row_key)
    # an older version read after a newer one never wins
    rows = [(1, 2, None), (1, 1, None), (2, None, None), (2, 1, None)]
    df = spark.createDataFrame(rows, "node_id bigint, version bigint, ts timestamp")
    assert sorted(tuple(r) for r in current_versions(df, "node_id", ["version"]).collect()) == [(1, 2), (2, 1)]


def test_report_writes_every_analysis(spark):
    out = tempfile.mkdtemp(prefix="report-")
    folder = sf_dir("sf0.001")
    summary = {r.analysis: r.n_rows for r in report.osm_extract_report(spark, folder, out=out).collect()}
    assert set(summary) == set(report.EXTRACT_ANALYSES) | set(report.TRIP_ANALYSES) | set(report.TRIP_ONLY_ANALYSES)
    for name in summary:
        assert os.path.isdir(os.path.join(out, name))
    assert summary["building_count"] == 1
    for group in (report.EXTRACT_ANALYSES, report.TRIP_ANALYSES, report.TRIP_ONLY_ANALYSES):
        for name, fn in group.items():
            assert summary[name] == fn(spark, folder).count(), name


def test_versions_are_merged_once(spark):
    """The report's analyses take a merged extract as it is, and find the same in it."""
    from waymark.functions.tags import has_key
    from waymark.operators import current as C
    from waymark.sources.tables import read_extract

    whole = read_extract(spark, sf_dir("odd"))
    once = C.merge_once(whole)
    bag = lambda df: sorted(df.collect(), key=_row_key)
    for kind, id_col in S.KIND_ID.items():
        found = C.current_versions(once.table(kind), id_col)
        assert bag(found) == bag(C.current_versions(whole.table(kind), id_col)) and "Exchange" not in _plan(found)
        assert C.is_merged(once.table(kind), id_col) and not C.is_merged(whole.table(kind), id_col)
        assert not C.is_merged(found, id_col)  # a union of such rows has to be merged again
    for rows in (lambda ex: C.current_where(ex.ways, "way_id", has_key("highway"), ["tags"]), lambda ex: C.current_tagged(ex, has_key("building")),
                 lambda ex: osm.top_ways_by_humps(spark, "", extract=ex), lambda ex: trips.top_start_places(spark, sf_dir("odd"), extract=ex)):
        assert bag(rows(once)) == bag(rows(whole))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark):
    folder = sf_dir("sf0.01")
    top = osm.top_highways_by_nodes(spark, folder)
    top.collect()
    assert "TakeOrderedAndProject" in _plan(top)
    for df in (osm.lift_gate_ways(spark, folder), trips.top_start_places(spark, folder),
               osm.junction_nodes(spark, folder)):
        df.collect()
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    scan = osm.way_node_counts(spark, folder)
    formatted = scan._jdf.queryExecution().executedPlan().toString()
    assert "tags" not in formatted.split("ReadSchema")[-1].split("\n")[0]
