"""Streaming jobs equal their batch counterparts, whatever the batching, and a
restart on the same checkpoint counts every row once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for, sf_dir
from waymark import schema as S
from waymark.operators.current import current_versions
from waymark.plans import ingest, trips, trips_sql
from waymark.sources.tables import read_extract, read_nodes, read_stations, read_trips, read_xml_lines
from waymark.streaming import jobs


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_to_files(df, folder, n):
    """Write ``df`` as ``n`` flat Parquet files ``part{i}.parquet``, one per slice of a
    hash of all columns (so copies of a row land in the same file)."""
    os.makedirs(folder, exist_ok=True)
    keyed = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % n)
    scratch = tempfile.mkdtemp(prefix="slices-")
    for i in range(n):
        part_dir = os.path.join(scratch, f"s{i}")
        keyed.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(part_dir)
        (name,) = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
        os.rename(os.path.join(part_dir, name), os.path.join(folder, f"part{i}.parquet"))


def test_trip_counts_stream_with_restart(spark):
    folder = sf_dir("sf0.01")
    t = read_trips(spark, os.path.join(folder, "bike_trips.parquet"))
    base = tempfile.mkdtemp(prefix="stream-trips-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    ck = os.path.join(base, "ck")
    staged = os.path.join(base, "staged")
    _split_to_files(t, staged, 3)
    os.makedirs(src)
    for i in range(2):
        os.rename(os.path.join(staged, f"part{i}.parquet"), os.path.join(src, f"part{i}.parquet"))
    jobs.run_trips_per_station(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    os.rename(os.path.join(staged, "part2.parquet"), os.path.join(src, "part2.parquet"))
    jobs.run_trips_per_station(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    jobs.run_trips_per_station(spark, src, out, ck).awaitTermination()
    got = _bag(jobs.read_counts(spark, os.path.join(out, "counts")))
    assert got == _bag(trips.trips_per_station(spark, folder))
    assert sum(r[1] for r in got) == t.count()


def test_trip_counts_stream_query(spark):
    folder = sf_dir("odd")
    assert _bag(jobs.streaming_trips_per_station(spark, folder)) == _bag(trips.trips_per_station(spark, folder))


def test_top_places_stream(spark):
    folder = sf_dir("sf0.01")
    t = read_trips(spark, os.path.join(folder, "bike_trips.parquet"))
    base = tempfile.mkdtemp(prefix="stream-top-")
    src = os.path.join(base, "in")
    _split_to_files(t, src, 3)
    out = os.path.join(base, "out")
    jobs.run_top_start_places(spark, src, read_extract(spark, folder), out, os.path.join(base, "ck"),
                              max_files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in jobs.read_top(spark, out).collect()]
    assert got == [tuple(r) for r in trips.top_start_places(spark, folder).collect()]
    assert [tuple(r) for r in jobs.streaming_top_start_places(spark, folder).collect()] == got


def test_top_places_stream_small_batches_and_restart(spark):
    folder = sf_dir("odd")
    t = read_trips(spark, os.path.join(folder, "bike_trips.parquet"))
    base = tempfile.mkdtemp(prefix="stream-top-odd-")
    staged, src, out, ck = (os.path.join(base, d) for d in ("staged", "in", "out", "ck"))
    _split_to_files(t, staged, 5)
    os.makedirs(src)
    for i in range(3):
        os.rename(os.path.join(staged, f"part{i}.parquet"), os.path.join(src, f"part{i}.parquet"))
    extract = read_extract(spark, folder)
    jobs.run_top_start_places(spark, src, extract, out, ck, n=3, max_files_per_trigger=1).awaitTermination()
    for i in range(3, 5):
        os.rename(os.path.join(staged, f"part{i}.parquet"), os.path.join(src, f"part{i}.parquet"))
    jobs.run_top_start_places(spark, src, extract, out, ck, n=3, max_files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in jobs.read_top(spark, out).collect()]
    assert got == [tuple(r) for r in trips.top_start_places(spark, folder, n=3).collect()]


def test_current_nodes_stream_any_order(spark):
    folder = sf_dir("odd")
    nodes = read_nodes(spark, os.path.join(folder, "osm_nodes.parquet"))
    base = tempfile.mkdtemp(prefix="stream-nodes-")
    src = os.path.join(base, "in")
    _split_to_files(nodes, src, 4)
    out = os.path.join(base, "out")
    jobs.run_current_nodes(spark, src, out, os.path.join(base, "ck"), max_files_per_trigger=1).awaitTermination()
    want = current_versions(nodes, "node_id").select(*[f.name for f in S.NODES.fields])
    got = jobs.read_current_nodes(spark, os.path.join(out, "changes"))
    assert _bag(got) == _bag(want)
    assert _bag(jobs.streaming_current_nodes(spark, folder)) == _bag(want)


def test_osm_ingest_stream(spark):
    folder = sf_dir("sf0.1")
    lines = read_xml_lines(spark, os.path.join(folder, "osm_xml_lines.parquet"))
    base = tempfile.mkdtemp(prefix="stream-xml-")
    src = os.path.join(base, "in")
    # two copies of the extract file under other names, each a file of its own
    os.makedirs(src)
    for i in range(2):
        one = os.path.join(base, f"copy{i}")
        _split_to_files(lines.withColumn("file_name", F.concat(F.lit(f"copy{i}/"), "file_name")), one, 1)
        os.rename(os.path.join(one, "part0.parquet"), os.path.join(src, f"copy{i}.parquet"))
    both = spark.read.schema(S.XML_LINES).parquet(src)
    out = os.path.join(base, "out")
    jobs.run_osm_ingest(spark, src, out, os.path.join(base, "ck"), max_files_per_trigger=1).awaitTermination()
    cols = jobs.STREAM_ELEMENT_COLUMNS
    got = jobs.read_stream_ingested(spark, out).where("status = 'accepted'").select(*cols)
    want = ingest.ingest_osm_xml(spark, "", lines=both).select(*cols)
    assert _bag(got) == _bag(want)
    rej = jobs.streaming_rejected_osm_records(spark, out)
    assert _bag(rej) == _bag(ingest.rejected_osm_records(spark, "", lines=both))


def test_compacted_snapshots_give_the_same_answer(spark):
    folder = sf_dir("odd")
    t = read_trips(spark, os.path.join(folder, "bike_trips.parquet"))
    nodes = read_nodes(spark, os.path.join(folder, "osm_nodes.parquet"))
    base = tempfile.mkdtemp(prefix="stream-compact-")
    for name, table, run, read, compact, want in (
            ("trips", t, jobs.run_trips_per_station, jobs.read_counts, jobs.compact_counts,
             trips.trips_per_station(spark, folder)),
            ("nodes", nodes, jobs.run_current_nodes, jobs.read_current_nodes, jobs.compact_current_nodes,
             current_versions(nodes, "node_id").select(*[f.name for f in S.NODES.fields]))):
        staged, src = os.path.join(base, name, "staged"), os.path.join(base, name, "in")
        out, ck = os.path.join(base, name, "out"), os.path.join(base, name, "ck")
        results = os.path.join(out, "counts" if name == "trips" else "changes")
        _split_to_files(table, staged, 3)
        os.makedirs(src)
        os.rename(os.path.join(staged, "part0.parquet"), os.path.join(src, "part0.parquet"))
        os.rename(os.path.join(staged, "part1.parquet"), os.path.join(src, "part1.parquet"))
        run(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
        snap1 = os.path.join(base, name, "snap1")
        assert compact(spark, results, snap1) == 1
        os.rename(os.path.join(staged, "part2.parquet"), os.path.join(src, "part2.parquet"))
        run(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
        assert _bag(read(spark, results, snapshot=snap1)) == _bag(want), name
        snap2 = os.path.join(base, name, "snap2")
        assert compact(spark, results, snap2, snapshot=snap1) == 2
        assert _bag(read(spark, results, snapshot=snap2)) == _bag(want), name
        assert _bag(read(spark, results)) == _bag(want), name


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_station_balance(spark, data):
    assert_same(jobs.streaming_station_balance(spark, sf_dir(data)), duck_for(sf_dir(data)), trips_sql.STATION_BALANCE_SQL)


def _made_trips(spark, path, rows):
    """One file of made-up trips: (start, end, from station, to station)."""
    made = spark.createDataFrame(rows, "s string, e string, a bigint, b bigint").select(
        F.to_timestamp("s").alias("started_at"), F.to_timestamp("e").alias("ended_at"),
        F.col("a").alias("start_station_id"), F.col("b").alias("end_station_id"))
    made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in S.TRIPS.fields]).coalesce(1).write.mode("append").parquet(path)


def test_station_balance_with_late_and_replayed_trips(spark, tmp_path):
    src, out, ck = (str(tmp_path / d) for d in ("in", "out", "ck"))
    stations = spark.createDataFrame([(1, 1), (2, 9)], "station_id bigint, capacity int")

    def run():
        jobs.run_station_balance(spark, src, stations, out, ck).awaitTermination()
        found = {(r.station_id, r.hour.day, r.hour.hour): tuple(r)[2:] for r in jobs.read_balance(spark, out).collect()}
        return found, sorted((r.station_id, r.hour.hour, r.day_balance, r.batch_id) for r in jobs.read_alerts(spark, out).collect())

    first = [("2024-05-01 08:10:00", "2024-05-01 09:00:00", 1, 2), ("2024-05-01 10:10:00", "2024-05-01 10:20:00", 1, 7)]
    _made_trips(spark, src, first)
    balance, alerts = run()
    assert balance == {(1, 1, 8): (1, 0, -1, False), (1, 1, 10): (1, 0, -2, True), (2, 1, 9): (0, 1, 1, False), (7, 1, 10): (0, 1, 1, None)}
    assert alerts == [(1, 10, -2, 0)]
    # copies of both, and an earlier bike that arrives late and takes the alert back
    _made_trips(spark, src, [*first, ("2024-04-30 23:50:00", "2024-05-01 00:00:00", 2, 1)])
    balance, alerts = run()
    assert balance[1, 1, 0] == (0, 1, 1, False) and balance[1, 1, 10] == (1, 0, -1, False) and balance[2, 30, 23] == (1, 0, -1, False)
    assert len(balance) == 6 and alerts == [(1, 10, -2, 0)]
    # as if the query had stopped before it could record its last batch as done
    before = (balance, alerts)
    for name in os.listdir(os.path.join(ck, "commits")):
        if name.strip(".crc") == "1":
            os.remove(os.path.join(ck, "commits", name))
    assert run() == before


def test_station_balance_with_bounded_state(spark, tmp_path):
    src, out, ck = (str(tmp_path / d) for d in ("in", "out", "ck"))
    stations = spark.createDataFrame([(1, 1)], "station_id bigint, capacity int")
    trip = ("2024-05-09 08:10:00", "2024-05-09 09:00:00", 1, 1)
    for rows in ([trip], [trip, ("2024-05-01 08:10:00", "2024-05-01 09:00:00", 1, 1), ("2024-05-08 12:00:00", "2024-05-08 12:30:00", 1, 1)]):
        _made_trips(spark, src, rows)
        jobs.run_station_balance(spark, src, stations, out, ck, copies_within="2 days").awaitTermination()
    assert {(r.hour.day, r.hour.hour, r.n_out) for r in jobs.read_balance(spark, out).collect()} == {(9, 8, 1), (9, 9, 0), (8, 12, 1)}
