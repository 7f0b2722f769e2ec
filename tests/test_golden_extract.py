"""Golden answers on a small hand-written extract, parsed from raw XML by the ingest job.

The extract is made up for the test: it exposes ties, closed rings, a dangling
reference, gates before and after the highway tag, gates on nodes, repeated hump
references, elements without tags or nodes, and a relation sharing a way's id.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from waymark import schema as S
from waymark.plans import ingest, osm, trips
from waymark.sources.tables import Extract

MINI = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
 <node id="1" version="1" lat="59.91" lon="10.75"/>
 <node id="2" version="3"><tag k="addr:street" v="Storgata"/></node>
 <node id="3" version="9"><tag k="traffic_calming" v="hump"/></node>
 <node id="4" version="9"><tag k="addr:street" v="Storgata"/><tag k="traffic_calming" v="hump"/></node>
 <node id="5" version="2"><tag k="barrier" v="lift_gate"/></node>
 <node id="6" version="1"><tag k="building" v="yes"/><tag k="name" v="Aker Brygge"/></node>
 <node id="7" version="4"><tag k="addr:street" v="Bygdøy allé"/><tag k="traffic_calming" v="bump"/></node>
 <node id="9000000008" version="1"/>
 <way id="10" version="2">
  <nd ref="1"/><nd ref="2"/><nd ref="3"/><nd ref="1"/>
  <tag k="addr:street" v="Storgata"/><tag k="building" v="yes"/>
 </way>
 <way id="11" version="1">
  <nd ref="1"/><nd ref="2"/><nd ref="7"/><nd ref="6"/><nd ref="1"/>
  <tag k="building" v="house"/><tag k="building:levels" v="007"/>
 </way>
 <way id="12" version="12">
  <nd ref="3"/><nd ref="4"/><nd ref="7"/><nd ref="3"/>
  <tag k="barrier" v="lift_gate"/><tag k="highway" v="service"/>
 </way>
 <way id="13" version="1">
  <nd ref="4"/><nd ref="5"/>
  <tag k="highway" v="path"/><tag k="barrier" v="lift_gate"/>
 </way>
 <way id="14" version="1">
  <nd ref="5"/><nd ref="6"/><nd ref="99"/>
  <tag k="highway" v="road"/>
 </way>
 <way id="15" version="1">
  <nd ref="1"/><nd ref="2"/><nd ref="6"/><nd ref="7"/>
  <tag k="barrier" v="lift_gate"/><tag k="highway" v="residential"/>
 </way>
 <way id="16" version="1"><nd ref="3"/><nd ref="9000000008"/></way>
 <way id="17" version="1"><tag k="highway" v="unclassified"/></way>
 <relation id="10" version="30">
  <member type="way" ref="10" role="outer"/>
  <tag k="addr:street" v="Kirkegata"/><tag k="building" v="yes"/>
 </relation>
</osm>"""

# (start_station_name, start_station_description) of eight made-up trips
TRIPS = [("Storgata", "ved trikken"), ("Storgata", "ved trikken"), ("Storgata", "ved nr. 1, mot nord"),
         ("Aker Brygge", "ved kaia"), ("Aker Brygge", "ved kaia"), ("Bygdøy allé", None),
         ("storgata", "liten s"), (None, "uten navn")]


@pytest.fixture(scope="module")
def mini(spark):
    lines = spark.createDataFrame([("mini.osm", i, ln) for i, ln in enumerate(MINI.split("\n"), 1)], S.XML_LINES)
    el = ingest.ingest_osm_xml(spark, "", lines=lines, block_lines=3).cache()

    def kind(k, id_col, payload):
        rows = el.where(F.col("element_type") == k)
        cols = []
        for f in S.KIND_SCHEMA[k].fields:
            if f.name == id_col:
                cols.append(F.col("id").alias(id_col))
            elif f.name in ("version", "tags", *payload):
                cols.append(F.col(f.name).cast(f.dataType))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return rows.select(*cols)

    extract = Extract(kind("node", "node_id", ["lat", "lon"]), kind("way", "way_id", ["node_refs"]),
                      kind("relation", "relation_id", ["members"]))
    trip_rows = spark.createDataFrame([(n, d) for n, d in TRIPS], "start_station_name string, "
                                      "start_station_description string")
    full = trip_rows.select(*[F.col(c) if c in trip_rows.columns else F.lit(None).cast(t).alias(c)
                              for c, t in ((f.name, f.dataType) for f in S.TRIPS.fields)])
    return extract, full


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(df):
    return sorted(rows(df), key=repr)


def test_extract_analyses(spark, mini):
    ex, _ = mini
    assert rows(osm.building_count(spark, "", extract=ex)) == [(4,)]
    assert bag(osm.street_address_counts(spark, "", extract=ex)) == sorted(
        [("Storgata", 3), ("Bygdøy allé", 1), ("Kirkegata", 1)], key=repr)
    assert bag(osm.street_address_counts_nodes(spark, "", extract=ex)) == sorted(
        [("Storgata", 2), ("Bygdøy allé", 1)], key=repr)
    assert rows(osm.most_updated_node(spark, "", extract=ex)) == [("node", 3, 9)]
    assert rows(osm.most_updated_object(spark, "", extract=ex)) == [("relation", 10, 30)]
    assert rows(osm.top_highways_by_nodes(spark, "", extract=ex)) == [(12, 4), (15, 4), (14, 3), (13, 2), (17, 0)]
    assert rows(osm.avg_building_nodes(spark, "", extract=ex)) == [(4.5, 4)]
    assert bag(osm.lift_gate_ways(spark, "", extract=ex)) == [("path", 1), ("service", 1)]
    assert bag(osm.lift_gate_ways_with_zeros(spark, "", extract=ex)) == [
        ("path", 1), ("road", 0), ("service", 1), ("unclassified", 0)]
    assert bag(osm.lift_gate_ways_by_node(spark, "", extract=ex)) == [("path", 1), ("road", 1)]
    assert rows(osm.top_ways_by_humps(spark, "", extract=ex)) == [(12, 3), (10, 1), (13, 1), (16, 1)]
    assert rows(osm.top_highways_by_humps(spark, "", extract=ex)) == [(12, 2), (13, 1)]
    assert bag(osm.dangling_node_refs(spark, "", extract=ex)) == [(14, 2, 99)]
    assert bag(osm.junction_nodes(spark, "", extract=ex)) == [(4, 2), (5, 2), (6, 2), (7, 2)]
    assert bag(osm.road_network_components(spark, "", extract=ex)) == [
        (12, 12), (13, 12), (14, 12), (15, 12), (17, 17)]


def test_trip_analyses(spark, mini):
    ex, t = mini
    assert rows(trips.top_start_places(spark, "", trips=t, extract=ex)) == [
        ("Storgata", 3), ("Aker Brygge", 2), ("Bygdøy allé", 1)]
    assert rows(trips.top_start_streets(spark, "", trips=t, extract=ex)) == [("Storgata", 3), ("Bygdøy allé", 1)]
    a9 = [("Aker Brygge", "ved kaia"), ("Bygdøy allé", None), ("Storgata", "ved nr. 1, mot nord"),
          ("Storgata", "ved trikken")]
    assert bag(trips.stations_in_extract(spark, "", trips=t, extract=ex)) == sorted(a9, key=repr)
    assert bag(trips.stations_on_streets(spark, "", trips=t, extract=ex)) == sorted(a9[1:], key=repr)
    assert bag(trips.stations_not_in_extract(spark, "", trips=t, extract=ex)) == [("storgata", 1)]
    loose = bag(trips.normalized_station_matches(spark, "", trips=t, extract=ex))
    assert loose == sorted(a9 + [("storgata", "liten s")], key=repr)
