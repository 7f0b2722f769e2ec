"""Streaming jobs.  Each ``run_*`` function starts a query and returns it; each
job of ``(spark, folder)`` runs its query until every available file is processed
(``availableNow``) and returns the result table as a batch DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from waymark import schema as S
from waymark.operators.current import current_versions
from waymark.operators.joins import bounded
from waymark.operators.places import values_in_extract
from waymark.operators.ranking import top_k
from waymark.operators.trips import is_invalid
from waymark.operators.xml import BLOCK_LINES, ingest_lines
from waymark.session import is_file, path_exists, work_path
from waymark.sources.tables import Extract, read_extract, read_stations, stations_path, trips_path, xml_lines_path

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path``.  ``path`` may also name a
    single file, which is then watched through a glob in its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` (an empty frame before the first batch)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def _read_since(spark: SparkSession, root: str, schema: T.StructType, snapshot: str | None) -> DataFrame:
    """The batch folders under ``root``, or, given a snapshot written by ``_compact``,
    that snapshot plus only the batches newer than the last one it covers."""
    batches = _read_batches(spark, root, schema)
    if snapshot is None:
        return batches
    snap = spark.read.schema(schema).parquet(snapshot)
    covered = snap.agg(F.max(BATCH)).first()[0]
    if covered is None:
        return batches.unionByName(snap)
    return snap.unionByName(batches.where(F.col(BATCH) > F.lit(covered)))


def _compact(spark: SparkSession, root: str, schema: T.StructType, merge, out: str,
             snapshot: str | None) -> int | None:
    """Write ``merge`` of every batch so far (starting from an earlier snapshot, if
    given) to the new folder ``out``, tagged with the last batch it covers.

    Batch folders are left in place; readers given the snapshot skip the batches it
    covers.  The covered batch is fixed before the merge is read, so batches that
    land meanwhile are simply left for the next compaction."""
    rows = _read_since(spark, root, schema, snapshot)
    covered = rows.agg(F.max(BATCH)).first()[0]
    upto = rows.where(F.col(BATCH) <= F.lit(covered)) if covered is not None else rows.limit(0)
    merged = merge(upto.drop(BATCH)).withColumn(BATCH, F.lit(covered).cast("bigint"))
    merged.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(out)
    return covered


def _write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, f"{BATCH}={batch_id}"))


def _start(stream_df: DataFrame, handler, checkpoint: str, output_mode: str, once: bool) -> StreamingQuery:
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- trip counts

COUNTS = T.StructType([T.StructField("place", T.StringType()), T.StructField("n_trips", T.LongType()),
                       T.StructField(BATCH, T.LongType())])


def running_counts(trips: DataFrame) -> DataFrame:
    """Streaming trip count per start-station name (no watermark: late rows count)."""
    return trips.groupBy(F.col("start_station_name").alias("place")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"))


def _newest_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("place").agg(F.max("n_trips").alias("n_trips"))


def read_counts(spark: SparkSession, counts_dir: str, snapshot: str | None = None) -> DataFrame:
    """The current count per place: counts only grow, so the largest written is the
    newest.  ``snapshot`` names a compaction of the earlier batches."""
    return _newest_counts(_read_since(spark, counts_dir, COUNTS, snapshot))


def compact_counts(spark: SparkSession, counts_dir: str, out: str, snapshot: str | None = None) -> int | None:
    """Write the current counts of all batches so far to ``out``; returns the last batch covered."""
    return _compact(spark, counts_dir, COUNTS, _newest_counts, out, snapshot)


def run_trips_per_station(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    counts_dir = os.path.join(out, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, counts_dir, batch_id)

    trips = read_stream(spark, source, S.TRIPS, max_files_per_trigger)
    return _start(running_counts(trips), handle, checkpoint, "update", once)


def streaming_trips_per_station(spark: SparkSession, folder: str, out: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trip count per start-station name: place, n_trips."""
    out = out or work_path(spark, "stream_trip_counts")
    checkpoint = checkpoint or os.path.join(out, "_checkpoint")
    run_trips_per_station(spark, trips_path(folder), out, checkpoint, max_files_per_trigger).awaitTermination()
    return read_counts(spark, os.path.join(out, "counts"))


PROBED = T.StructType([T.StructField("name", T.StringType()), T.StructField("matched", T.BooleanType()),
                       T.StructField(BATCH, T.LongType())])


TOP = T.StructType([T.StructField("place", T.StringType()), T.StructField("n_trips", T.LongType()),
                    T.StructField(BATCH, T.LongType())])


def run_top_start_places(spark: SparkSession, source: str, extract: Extract, out: str, checkpoint: str,
                         n: int = 10, max_files_per_trigger: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Keep ``out/top`` equal to the ``n`` busiest start names that are tag values of
    the (fixed) extract.

    Each batch appends its updated counts and probes only names never probed before
    against the extract.  Counts only grow, so a place outside the previous top can
    enter it only if this batch raised its count: the new top is the top of the
    previous top and this batch's updated, matched places, and a batch costs what it
    brings, not the history of the stream.  Every batch writes its top to a folder of
    its own, computed from the top of the batch before, so a replayed batch gives
    the same table again."""
    counts_dir, probed_dir, top_dir = (os.path.join(out, d) for d in ("counts", "probed", "top"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, counts_dir, batch_id)
        # read the batch back instead of evaluating the stateful plan a second time
        written = spark.read.schema(COUNTS).parquet(os.path.join(counts_dir, f"{BATCH}={batch_id}"))
        names = written.where(F.col("place").isNotNull()).select(F.col("place").alias("name")).distinct()
        # a replayed batch must not see the names that it has already written
        earlier = _read_batches(spark, probed_dir, PROBED).where(F.col(BATCH) < F.lit(batch_id))
        names = names.join(earlier, "name", "left_anti")
        hits = values_in_extract(extract, names).withColumn("hit", F.lit(True))
        probed = (names.join(hits, "name", "left")
                  .select("name", F.coalesce("hit", F.lit(False)).alias("matched")))
        _write_batch(probed, probed_dir, batch_id)
        matched = _read_batches(spark, probed_dir, PROBED).where("matched").select(F.col("name").alias("place"))
        updated = written.join(matched, "place", "left_semi").select("place", "n_trips")
        tops = _read_batches(spark, top_dir, TOP).where(F.col(BATCH) < F.lit(batch_id))
        before = tops.agg(F.max(BATCH)).first()[0]
        if before is not None:
            updated = updated.unionByName(tops.where(F.col(BATCH) == F.lit(before)).select("place", "n_trips"))
        top = top_k(_newest_counts(updated), "n_trips", n, ["place"])
        _write_batch(top, top_dir, batch_id)

    trips = read_stream(spark, source, S.TRIPS, max_files_per_trigger)
    return _start(running_counts(trips), handle, checkpoint, "update", once)


def read_top(spark: SparkSession, out: str) -> DataFrame:
    """The top table of the newest batch: place, n_trips, busiest first."""
    tops = _read_batches(spark, os.path.join(out, "top"), TOP)
    newest = tops.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return tops.select("place", "n_trips")
    return (tops.where(F.col(BATCH) == F.lit(newest)).select("place", "n_trips")
            .orderBy(F.col("n_trips").desc(), "place"))


def streaming_top_start_places(spark: SparkSession, folder: str, n: int = 10, out: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``n`` busiest start stations named after a map tag value: place, n_trips."""
    out = out or work_path(spark, "stream_top_places")
    checkpoint = checkpoint or os.path.join(out, "_checkpoint")
    extract = read_extract(spark, folder)
    run_top_start_places(spark, trips_path(folder), extract, out, checkpoint, n,
                         max_files_per_trigger).awaitTermination()
    return read_top(spark, out)


# ---------------------------------------------------------------- station balance

BALANCE = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("hour", T.TimestampType()),
                        T.StructField("n_out", T.LongType()), T.StructField("n_in", T.LongType()),
                        T.StructField("day_balance", T.LongType()), T.StructField("alert", T.BooleanType())])
ALERTS = T.StructType([f for f in BALANCE.fields if f.name in ("station_id", "hour", "day_balance")])


def running_days(trips: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Streaming counts per station and UTC day: station_id, ``day`` (since 1970), ``outs`` and ``ins`` with one count for
    each hour.

    Copies of a trip row count once, and no row is too late.  For that every trip stays in the state.  On an endless
    stream, ``copies_within`` (such as ``"30 days"``) bounds it: rows that started this long before the newest are then
    dropped as late, and copies need only be remembered for as long."""
    valid = trips.where(~F.coalesce(is_invalid(), F.lit(False)))
    if copies_within:
        once = valid.withWatermark("started_at", copies_within).dropDuplicatesWithinWatermark(S.TRIP_COLUMNS)
    else:
        once = valid.dropDuplicates(S.TRIP_COLUMNS)
    moves = once.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.unix_seconds("started_at").alias("at"), F.lit(True).alias("out")),
        F.struct(F.col("end_station_id").alias("station_id"), F.unix_seconds("ended_at").alias("at"), F.lit(False).alias("out")),
    )).alias("m")).select("m.*").where("station_id is not null and at is not null")
    hour = F.pmod(F.floor(F.col("at") / 3600), F.lit(24))

    def per_hour(which: Column) -> Column:
        return F.array(*[F.count_if(which & (hour == h)) for h in range(24)])

    return moves.groupBy("station_id", F.floor(F.col("at") / 86_400).alias("day")).agg(
        per_hour(F.col("out")).alias("outs"), per_hour(~F.col("out")).alias("ins"))


def day_balances(days: DataFrame, capacities: DataFrame) -> DataFrame:
    """The hours with a movement of whole station days, with the balance since midnight (see ``run_station_balance``)."""
    def sums(counts: str) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(24)), lambda n: F.aggregate(F.slice(counts, 1, n), F.lit(0).cast("bigint"), lambda a, x: a + x))

    hours = days.select("station_id", "day", F.posexplode(F.arrays_zip("outs", "ins", sums("outs").alias("all_out"), sums("ins").alias("all_in"))).alias("h", "c"))
    balance = F.col("c.all_in") - F.col("c.all_out")
    return (hours.where("c.outs + c.ins > 0").join(capacities, "station_id", "left")
            .select("station_id", F.timestamp_seconds(F.col("day") * 86_400 + F.col("h") * 3600).alias("hour"), F.col("c.outs").alias("n_out"),
                    F.col("c.ins").alias("n_in"), balance.alias("day_balance"), (F.abs(balance) > F.col("capacity")).alias("alert")))


def run_station_balance(spark: SparkSession, source: str, stations: DataFrame, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True,
                        copies_within: str | None = None) -> StreamingQuery:
    """Keep bikes taken and brought per station and hour below ``out/balance``, and write alerts to ``out/alerts``.

    An alert says that more bikes came or went since midnight than the station holds, so that some must have been
    moved.  It is written by the batch in which it first arises and stays there even if late trips take it back; the
    ``alert`` column of the balance is always up to date.

    The state holds whole station days, so a batch puts out every hour of the days that it changes and needs no earlier
    results.  Each batch writes folders of its own, computed from the state and earlier batches only, so a replayed
    batch writes the same rows again."""
    capacities, few = bounded(stations.groupBy("station_id").agg(F.max("capacity").alias("capacity")))
    capacities = F.broadcast(capacities) if few else capacities
    balance_dir, alerts_dir = os.path.join(out, "balance"), os.path.join(out, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(day_balances(batch, capacities), balance_dir, batch_id)
        written = spark.read.schema(BALANCE).parquet(os.path.join(balance_dir, f"{BATCH}={batch_id}"))
        earlier = _read_batches(spark, alerts_dir, _with_batch(ALERTS)).where(F.col(BATCH) < F.lit(batch_id))
        alerts = written.where("alert").select(*ALERTS.fieldNames())
        _write_batch(alerts.join(earlier.select("station_id", "hour"), ["station_id", "hour"], "left_anti"), alerts_dir, batch_id)

    trips = read_stream(spark, source, S.TRIPS, max_files_per_trigger)
    return _start(running_days(trips, copies_within), handle, checkpoint, "update", once)


def _newest_balance(rows: DataFrame) -> DataFrame:
    rest = [f for f in BALANCE.fieldNames() if f not in ("station_id", "hour")]
    newest = rows.groupBy("station_id", "hour").agg(F.max(F.struct(BATCH, *rest)).alias("newest"))
    return newest.select("station_id", "hour", *[f"newest.{c}" for c in rest])


def read_balance(spark: SparkSession, out: str) -> DataFrame:
    """The newest balance of every station and hour: station_id, hour, n_out, n_in, day_balance, alert."""
    return _newest_balance(_read_batches(spark, os.path.join(out, "balance"), _with_batch(BALANCE)))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert once, with the balance and batch at which it arose: station_id, hour, day_balance, batch_id."""
    return _read_batches(spark, os.path.join(out, "alerts"), _with_batch(ALERTS))


def streaming_station_balance(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Bikes taken from and brought to each station per hour, with the balance since midnight and an alert (null for
    unlisted stations) once it exceeds the station's capacity."""
    out = out or work_path(spark, "stream_balance")
    checkpoint = checkpoint or os.path.join(out, "_checkpoint")
    run_station_balance(spark, trips_path(folder), read_stations(spark, stations_path(folder)), out, checkpoint,
                        max_files_per_trigger).awaitTermination()
    return read_balance(spark, out)


# ---------------------------------------------------------------- current nodes

def _newest_nodes(rows: DataFrame) -> DataFrame:
    return current_versions(rows, "node_id").select(*[f.name for f in S.NODES.fields])


def read_current_nodes(spark: SparkSession, changes_dir: str, snapshot: str | None = None) -> DataFrame:
    """Merge every written batch of node versions: one current row per node_id.
    ``snapshot`` names a compaction of the earlier batches."""
    return _newest_nodes(_read_since(spark, changes_dir, _with_batch(S.NODES), snapshot).drop(BATCH))


def compact_current_nodes(spark: SparkSession, changes_dir: str, out: str,
                          snapshot: str | None = None) -> int | None:
    """Write the current nodes of all batches so far to ``out``; returns the last batch covered."""
    return _compact(spark, changes_dir, _with_batch(S.NODES), _newest_nodes, out, snapshot)


def run_current_nodes(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Upsert arriving node versions: each batch is merged to one newest row per node
    and appended as its own batch folder; readers merge the folders."""
    changes_dir = os.path.join(out, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(current_versions(batch, "node_id"), changes_dir, batch_id)

    nodes = read_stream(spark, source, S.NODES, max_files_per_trigger)
    return _start(nodes, handle, checkpoint, "append", once)


def streaming_current_nodes(spark: SparkSession, folder: str, out: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The current-nodes table kept up to date from a stream of node versions."""
    out = out or work_path(spark, "stream_current_nodes")
    checkpoint = checkpoint or os.path.join(out, "_checkpoint")
    run_current_nodes(spark, os.path.join(folder, "osm_nodes.parquet"), out, checkpoint,
                      max_files_per_trigger).awaitTermination()
    return read_current_nodes(spark, os.path.join(out, "changes"))


# ---------------------------------------------------------------- XML ingest

STREAM_ELEMENT_COLUMNS = ["file_name", "element_type", "id", "version", "tags", "node_refs", "members"]


def run_osm_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, once: bool = True,
                   block_lines: int = BLOCK_LINES) -> StreamingQuery:
    """Parse arriving line files (each holding whole XML files) into element tables
    partitioned by outcome and kind, one batch folder per micro-batch."""
    elements_dir = os.path.join(out, "elements")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_lines(batch, block_lines).withColumn(
            "status", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
        _write_batch(parsed.drop("accepted"), elements_dir, batch_id, ["status", "element_type"])

    lines = read_stream(spark, source, S.XML_LINES, max_files_per_trigger)
    return _start(lines, handle, checkpoint, "append", once)


def read_stream_ingested(spark: SparkSession, out: str) -> DataFrame:
    from waymark.plans.ingest import INGESTED

    return _read_batches(spark, os.path.join(out, "elements"), _with_batch(INGESTED))


def streaming_osm_ingest(spark: SparkSession, folder: str, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted elements of the XML line files streamed from ``folder``."""
    out = out or work_path(spark, "stream_ingest")
    checkpoint = checkpoint or os.path.join(out, "_checkpoint")
    run_osm_ingest(spark, xml_lines_path(folder), out, checkpoint, max_files_per_trigger).awaitTermination()
    return read_stream_ingested(spark, out).where(F.col("status") == "accepted").select(*STREAM_ELEMENT_COLUMNS)


def streaming_rejected_osm_records(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine of a streaming ingest: file_name, line_no, element_type."""
    return (read_stream_ingested(spark, out).where(F.col("status") == "rejected")
            .select("file_name", "line_no", "element_type"))
