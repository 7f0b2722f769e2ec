"""From a small .osm file and a CSV file, both made up for the test, to checked answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.test_golden_extract import MINI, TRIPS, bag
from waymark import cli, schema as S
from waymark.plans.ingest import read_rejected
from waymark.plans.raw_files import raw_files_report


@pytest.fixture
def files(tmp_path):
    edited = '<node id="90" version="1" changeset="7" uid="8" user="Kari" timestamp="2024-05-11T08:00:00Z"/>'
    (tmp_path / "mini.osm").write_text(MINI.replace("</osm>", edited + '<way id="x"/></osm>'), encoding="utf-8")
    rides = [{"start_station_name": f'"{name}"' if name else "", "start_station_description": f'"{text}"' if text else ""}
             for name, text in TRIPS]
    lines = [",".join(S.TRIP_COLUMNS), *[",".join(ride.get(c, "") for c in S.TRIP_COLUMNS) for ride in rides]]
    (tmp_path / "trips.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return tmp_path


def test_answers_from_raw_files(spark, files):
    out = f"{files}/out"
    found = bag(raw_files_report(spark, f"{files}/mini.osm", f"{files}/trips.csv", out))
    assert found == sorted([
        ("building_count", None, 4.0), ("avg_building_nodes", None, 4.5), ("most_updated_node", "3", 9.0),
        ("street_address_counts", "Storgata", 3.0), ("street_address_counts", "Bygdøy allé", 1.0),
        ("street_address_counts", "Kirkegata", 1.0),
        *[("top_highways_by_nodes", way, n) for way, n in (("12", 4.0), ("15", 4.0), ("14", 3.0), ("13", 2.0), ("17", 0.0))],
        ("lift_gate_ways", "path", 1.0), ("lift_gate_ways", "service", 1.0),
        *[("top_ways_by_humps", way, n) for way, n in (("12", 3.0), ("10", 1.0), ("13", 1.0), ("16", 1.0))],
        ("top_start_places", "Storgata", 3.0), ("top_start_places", "Aker Brygge", 2.0), ("top_start_places", "Bygdøy allé", 1.0),
        ("stations_in_extract", "Storgata", 2.0), ("stations_in_extract", "Aker Brygge", 1.0),
        ("stations_in_extract", "Bygdøy allé", 1.0)], key=repr)
    assert [r.element_type for r in read_rejected(spark, f"{out}/ingested").collect()] == ["way"]
    assert [r.value for r in spark.read.text(f"{out}/building_count").collect()] == ["4"]
    edit = spark.read.parquet(f"{out}/osm_nodes.parquet").where("node_id = 90").first()
    assert (edit.changeset, edit.uid, edit.user_name, edit.ts) == (7, 8, "Kari", datetime(2024, 5, 11, 8))


def test_command_line_goes_from_files_to_report(spark, files, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    tables, out = f"{files}/tables", f"{files}/report"
    cli.main(["ingest", "--input", f"{files}/mini.osm", "--out", tables])
    cli.main(["report", "--nodes", f"{tables}/osm_nodes.parquet", "--ways", f"{tables}/osm_ways.parquet",
              "--relations", f"{tables}/osm_relations.parquet", "--trips", f"{files}/trips.csv", "--csv-trips",
              "--out", out, "--only", "building_count", "top_start_places"])
    assert [tuple(r) for r in spark.read.parquet(f"{out}/building_count").collect()] == [(4,)]
    assert bag(spark.read.parquet(f"{out}/top_start_places")) == sorted(
        [("Storgata", 3), ("Aker Brygge", 2), ("Bygdøy allé", 1)], key=repr)
