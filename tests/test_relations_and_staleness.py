"""Member tallies per relation type, stale elements, per-key station matches and route
durations on small hand-built tables with odd rows, on both the broadcast and shuffled
paths."""

from __future__ import annotations

import datetime as dt

from waymark import schema as S
from waymark.operators.places import value_matches_by_key
from waymark.plans import osm
from waymark.sources.tables import Extract

T0 = dt.datetime(2010, 1, 1)
T1 = dt.datetime(2020, 1, 1)


def m(kind, ref, role=""):
    return (kind, ref, role)


def _extract(spark):
    nodes = spark.createDataFrame([
        (1, 1, 0, 7, "a", T0, 0.0, 0.0, [("name", "Torget")]),
        (2, 1, 0, 7, "a", T0, 0.0, 0.0, None),
        (2, 2, 0, 8, "b", T1, 0.0, 0.0, [("name", "Torget"), ("name", "Torget")]),
        (3, None, 0, None, None, None, 0.0, 0.0, None),
    ], S.NODES)
    ways = spark.createDataFrame([
        (10, 1, 0, 7, "a", T0, [1, 2], [("addr:street", "Torget")]),
        (10, 1, 0, 7, "a", T0, [1, 2], [("addr:street", "Torget")]),
    ], S.WAYS)
    relations = spark.createDataFrame([
        (100, 1, 0, 7, "a", T0, [m("node", 1), m("way", 10), m("node", 99)], [("type", "route")]),
        (100, 2, 0, 9, "c", T1, [m("node", 1), m("way", 10), m("node", 99), m("relation", 101)],
         [("type", "route")]),
        (101, 1, 0, 7, "a", T0, [m("way", 11), m("area", 1), m("node", None)],
         [("type", "multipolygon"), ("type", "route")]),
        (102, 1, 0, None, None, T0, None, [("name", "x")]),
        (103, 1, 0, 7, "a", T0, [], None),
    ], S.RELATIONS)
    return Extract(nodes, ways, relations)


def test_relation_member_kinds_both_paths(spark):
    ex = _extract(spark)
    want = {
        ("route", 1, 2, 1, 1, 1),
        ("multipolygon", 1, 1, 1, 0, 3),
        (None, 2, 0, 0, 0, 0),
    }
    for max_refs in (1_000, 0):
        got = {tuple(r) for r in osm.relation_member_kinds(spark, "", extract=ex, max_refs=max_refs).collect()}
        assert got == want, max_refs


def test_stale_elements(spark):
    ex = _extract(spark)
    got = {tuple(r) for r in osm.stale_elements(spark, "", before="2015-01-01", extract=ex).collect()}
    assert got == {("node", 7, 1, T0), ("way", 7, 1, T0), ("relation", 7, 2, T0), ("relation", None, 1, T0)}
    none = osm.stale_elements(spark, "", before="2000-01-01", extract=ex)
    assert none.count() == 0


def test_value_matches_by_key(spark):
    ex = _extract(spark)
    names = spark.createDataFrame([("Torget",), ("Torget",), (None,), ("x",), ("Elsewhere",)], "name string")
    got = {tuple(r) for r in value_matches_by_key(ex, names).collect()}
    assert got == {("Torget", "name", 2), ("Torget", "addr:street", 1), ("x", "name", 1)}


def test_route_durations_odd_rows(spark):
    from waymark.operators.trips import route_durations

    rows = [("a", "b", 10), ("a", "b", 30), ("a", "b", 20), ("a", "b", None),
            ("a", None, None), (None, "b", 5), (None, "b", 5)]
    df = spark.createDataFrame(rows, "start_station_name string, end_station_name string, duration bigint")
    got = {(r.start_place, r.end_place): tuple(r)[2:] for r in route_durations(df).collect()}
    assert got == {("a", "b"): (4, 20, 30), ("a", None): (1, None, None), (None, "b"): (2, 5, 5)}
