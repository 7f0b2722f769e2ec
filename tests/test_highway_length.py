"""Highway lengths on a small hand-built extract along the equator, where one degree
of longitude is 2 * pi * R / 360 km."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from waymark import schema as S
from waymark.plans import osm
from waymark.sources.tables import Extract

DEG_KM = 2 * math.pi * osm.EARTH_RADIUS_KM / 360
T = dt.datetime(2020, 1, 1)


def test_highway_length_per_type(spark):
    nodes = spark.createDataFrame([
        (1, 1, 0, 1, "a", T, 0.0, 0.0, None),
        (2, 1, 0, 1, "a", T, 0.0, 1.0, None),
        (3, 1, 0, 1, "a", T, 0.0, 2.0, None),
        (3, 2, 0, 1, "a", T, 0.0, 3.0, None),   # newer position wins
        (4, 1, 0, 1, "a", T, None, None, None),  # no position
    ], S.NODES)
    hw = [("highway", "path")]
    ways = spark.createDataFrame([
        (10, 1, 0, 1, "a", T, [1, 2, 3], hw),            # 1 + 2 degrees
        (11, 1, 0, 1, "a", T, [1, 99, 2, 4, 3], hw),     # no consecutive pair is complete
        (12, 1, 0, 1, "a", T, [1, 2, 1], [("highway", "road"), ("highway", "path")]),  # ring: 2 degrees
        (13, 1, 0, 1, "a", T, [], hw),
        (14, 1, 0, 1, "a", T, None, [("highway", "road")]),
        (15, 1, 0, 1, "a", T, [1, 2], [("name", "not a highway")]),
    ], S.WAYS)
    ex = Extract(nodes, ways, spark.createDataFrame([], S.RELATIONS))
    got = {r.highway_type: (r.n_ways, r.length_km)
           for r in osm.highway_length_per_type(spark, "", extract=ex).collect()}
    assert set(got) == {"path", "road"}
    assert got["path"][0] == 3 and got["path"][1] == pytest.approx(3 * DEG_KM, abs=1e-3)
    assert got["road"][0] == 2 and got["road"][1] == pytest.approx(2 * DEG_KM, abs=1e-3)
