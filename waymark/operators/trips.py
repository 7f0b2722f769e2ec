"""Trip tallies and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schema as S
from waymark.operators.joins import join_checked


def trips_per_station(trips: DataFrame) -> DataFrame:
    """place, n_trips per start-station name as written (nulls form one group)."""
    return trips.groupBy(F.col("start_station_name").alias("place")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"))


def trips_per_station_and_description(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("start_station_name").alias("place"),
                         F.col("start_station_description").alias("description")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"))


def station_flows(trips: DataFrame) -> DataFrame:
    """place, n_starts, n_ends, net_flow (starts minus ends) per station name as
    written; a null name is a station of its own.  Each trip yields a start row and an
    end row that are summed in one aggregation (map-side combined), so no join of two
    per-station tables is needed."""
    starts = trips.select(F.col("start_station_name").alias("place"),
                          F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = trips.select(F.col("end_station_name").alias("place"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    sums = starts.unionByName(ends).groupBy("place").agg(
        F.sum("s").cast("bigint").alias("n_starts"), F.sum("e").cast("bigint").alias("n_ends"))
    return sums.withColumn("net_flow", F.col("n_starts") - F.col("n_ends"))


def route_counts(trips: DataFrame) -> DataFrame:
    """start_place, end_place, n_trips per (start name, end name) pair, nulls as values."""
    return trips.groupBy(F.col("start_station_name").alias("start_place"),
                         F.col("end_station_name").alias("end_place")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"))


def route_durations(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """start_place, end_place, n_trips, p50_duration, p90_duration per (start name, end
    name) pair.  The quantiles are ``percentile_approx`` estimates (rank error about
    1/accuracy of the pair's trips): its sketch merges map-side, so a route taken by a
    third of all trips never gathers its durations in one task, as an exact
    percentile would.  Null durations are ignored."""
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (trips.groupBy(F.col("start_station_name").alias("start_place"),
                          F.col("end_station_name").alias("end_place"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"), q.alias("_q"))
            .select("start_place", "end_place", "n_trips",
                     F.col("_q")[0].alias("p50_duration"), F.col("_q")[1].alias("p90_duration")))


def distinct_start_stations(trips: DataFrame) -> DataFrame:
    """Distinct (place, description) pairs; nulls are values of their own."""
    return trips.select(F.col("start_station_name").alias("place"),
                        F.col("start_station_description").alias("description")).distinct()


def description_variants(trips: DataFrame) -> DataFrame:
    """Names with two or more distinct non-null descriptions: place, n_descriptions.
    Pairs are made distinct first, so the per-name count is a plain count."""
    pairs = (trips.where(F.col("start_station_name").isNotNull() & F.col("start_station_description").isNotNull())
             .select(F.col("start_station_name").alias("place"), "start_station_description").distinct())
    return (pairs.groupBy("place").agg(F.count(F.lit(1)).cast("bigint").alias("n_descriptions"))
            .where(F.col("n_descriptions") >= 2))


def name_mismatches(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """(station_id, trip_name, list_name, n_trips) for trip names that are null, differ
    from the station list, or belong to an unknown station id."""
    pairs = trips.groupBy(F.col("start_station_id").alias("station_id"),
                          F.col("start_station_name").alias("trip_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    listed = stations.select("station_id", F.col("name").alias("list_name"))
    joined = join_checked(pairs, listed, "station_id", "left")
    bad = (F.col("list_name").isNull() | F.col("trip_name").isNull()
           | (F.col("trip_name") != F.col("list_name")))
    return joined.where(bad).select("station_id", "trip_name", "list_name", "n_trips")


def dedupe(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (all columns, nulls equal).  Copies collapse in
    the map-side partial aggregate, so a row repeated a million times is cheap."""
    return trips.select(*S.TRIP_COLUMNS).distinct()


def is_invalid():
    return F.col("ended_at") < F.col("started_at")


def write_checked(trips: DataFrame, path: str) -> None:
    """Write valid trips to ``path/trips`` and trips ending before they start to
    ``path/quarantine``.  One scan, split by a flag column into two partitions."""
    flagged = trips.select(*S.TRIP_COLUMNS, F.coalesce(is_invalid(), F.lit(False)).alias("_bad"))
    (flagged.withColumn("part", F.when(F.col("_bad"), F.lit("quarantine")).otherwise(F.lit("trips")))
     .drop("_bad").write.partitionBy("part").parquet(path + "/_split"))
    # with a schema, as an empty table leaves no file to take one from
    split = trips.sparkSession.read.schema(T.StructType([*S.TRIPS.fields, T.StructField("part", T.StringType())])).parquet(path + "/_split")
    split.where(F.col("part") == "trips").drop("part").write.parquet(path + "/trips")
    split.where(F.col("part") == "quarantine").drop("part").write.parquet(path + "/quarantine")
