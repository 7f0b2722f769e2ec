"""Inputs at the edges of the formats: all names and values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S
from waymark.functions.names import ASCII_ONLY
from waymark.functions.text import space_split
from waymark.operators.tags import approx_distinct_values
from waymark.operators.trips import write_checked
from waymark.operators.xml import ingest_lines
from waymark.sources.trips_csv import read_trips_csv, write_trips_csv


@pytest.mark.parametrize("block_lines", [1, 2, 1000])
def test_elements_anywhere_in_a_line(spark, block_lines):
    text = ['<?xml version="1.0"?><osm><node id="1"/>', ' <node id="2"/> <node id="3"><tag k="a" v="b"/></node><way id="4"><nd ref="1"/>', "</way><node",
            ' id="5"/>', '<node id="6"/></way>', '<node id="7"><tag k="x"', '<relation id="8"><member type="way" ref="4" role=""/></relation></osm>']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(text, 1)], "file_name string, line_no long, line string")
    found = ingest_lines(lines, block_lines).collect()
    assert sorted((r.line_no, r.element_type, r.id) for r in found if r.accepted) == [
        (1, "node", 1), (2, "node", 2), (2, "node", 3), (2, "way", 4), (3, "node", 5), (7, "relation", 8)]
    assert sorted((r.line_no, r.element_type) for r in found if not r.accepted) == [(5, "node"), (6, "node")]
    assert next(r.tags for r in found if r.id == 3) == [("a", "b")] and next(r.node_refs for r in found if r.id == 4) == [1]


def test_whole_file_on_one_line(spark):
    line = "<osm>" + "".join(f'<node id="{i}" lat="1" lon="2"/>' for i in range(500)) + "</osm>"
    found = ingest_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string"))
    assert found.where("accepted").agg(F.count_distinct("id")).first()[0] == 500


def test_line_ends_are_not_spaces(spark):
    row = spark.createDataFrame([("abc  \r", "name\u0085")], "a string, b string").select(space_split("a"), F.col("b").rlike(ASCII_ONLY)).first()
    assert row[0] == ["abc", "", "\r"] and row[1] is False


def test_trips_with_quotes_and_line_breaks(spark, tmp_path):
    name = 'Café "Nord",\nved kaia'
    trip = [name if f.name == "start_station_name" else None for f in S.TRIPS.fields]
    write_trips_csv(spark.createDataFrame([trip], S.TRIPS), str(tmp_path / "csv"))
    assert read_trips_csv(spark, str(tmp_path / "csv"), multi_line=True).first().start_station_name == name


def test_no_trips(spark, tmp_path):
    write_checked(spark.createDataFrame([], S.TRIPS), str(tmp_path))
    assert spark.read.schema(S.TRIPS).parquet(str(tmp_path / "quarantine")).count() == 0


def test_keys_with_few_values_are_exact(spark):
    tags = spark.range(6000).select((F.col("id") % 60).cast("string").alias("k"), F.concat(F.lit("v"), (F.col("id") / 60).cast("int")).alias("v"))
    assert {r.n_values_est for r in approx_distinct_values(tags).collect()} == {100.0}


def test_trip_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    trips = spark.createDataFrame([tuple("" if f.dataType == T.StringType() and i % 2 else None for i, f in enumerate(S.TRIPS.fields)),
                                   (None,) * len(S.TRIPS.fields)], S.TRIPS)
    write_trips_csv(trips, str(tmp_path / "csv"))
    assert sorted(map(str, read_trips_csv(spark, str(tmp_path / "csv")).collect())) == sorted(map(str, trips.collect()))
