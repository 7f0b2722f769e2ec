"""Bikes that stations need: from the trips of a day, and forecast for a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.operators import trips as TR
from waymark.operators.joins import bounded, join_checked
from waymark.session import work_path
from waymark.sources.tables import read_stations, read_trips, stations_path, trips_path

HOUR = 3_600_000_000  # microseconds


def utc_hour(at: Column) -> Column:
    """Hours since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(at) / F.lit(HOUR)).cast("bigint")


def station_bike_needs(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                       stations: DataFrame | None = None) -> DataFrame:
    """Bikes and free docks that a station needs at midnight to serve the day's riders: station_id, day (UTC),
    n_starts, n_ends, bikes_needed, docks_needed, fits (both within its capacity; null for unknown stations).

    Events of one instant are summed first.  Running sums are taken within an hour, and hours are then put
    in line, so a busy station's day is spread over 24 groups."""
    trips = trips if trips is not None else read_trips(spark, trips_path(folder))
    stations = stations if stations is not None else read_stations(spark, stations_path(folder))
    valid = TR.dedupe(trips).where(F.col("ended_at") >= F.col("started_at"))
    event = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(0).alias("s"), F.lit(1).alias("e"))))
    instants = (valid.select(event.alias("x")).select("x.*").groupBy("station_id", "at")
                .agg(F.sum("s").alias("s"), F.sum("e").alias("e")).withColumn("hour", utc_hour(F.col("at"))))

    out = F.sum(F.col("s") - F.col("e")).over(Window.partitionBy("station_id", "hour").orderBy("at"))
    hours = (instants.withColumn("out", out).groupBy("station_id", "hour")
             .agg(F.sum("s").alias("s"), F.sum("e").alias("e"), F.max("out").alias("most"), F.min("out").alias("least"))
             .withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))))
    before = F.sum(F.col("s") - F.col("e")).over(Window.partitionBy("station_id", "day").orderBy("hour")) - (F.col("s") - F.col("e"))
    days = (hours.withColumn("before", before).groupBy("station_id", "day")
            .agg(F.sum("s").alias("n_starts"), F.sum("e").alias("n_ends"),
                 F.greatest(F.lit(0), F.max(F.col("before") + F.col("most"))).cast("bigint").alias("bikes_needed"),
                 F.greatest(F.lit(0), -F.min(F.col("before") + F.col("least"))).cast("bigint").alias("docks_needed")))
    sizes = stations.groupBy("station_id").agg(F.max("capacity").alias("capacity"))
    return (join_checked(days, sizes, "station_id", "left")
            .withColumn("fits", F.col("bikes_needed") + F.col("docks_needed") <= F.col("capacity")).drop("capacity"))


def station_demand_forecast(spark: SparkSession, folder: str, trips: DataFrame | None = None, stations: DataFrame | None = None,
                            weeks: int | None = None, out: str | None = None) -> DataFrame:
    """Trips started per station and hour of the last seven days (UTC), and their forecast from all trips before
    them, or those of ``weeks`` weeks: station_id, hour, n_trips, predicted.

    The city's mean trips at an hour of a working or weekend day are shared among the stations by their part of
    all trips.  Below ``out`` the job writes ``model`` (station_id, weekend, hour_of_day, rate), ``forecast`` and
    ``error`` (squared errors per city hour and per station, beside those of a flat forecast).  Without earlier
    trips the forecast is 0; without any trips the result is empty."""
    trips = trips if trips is not None else read_trips(spark, trips_path(folder))
    stations = stations if stations is not None else read_stations(spark, stations_path(folder))
    path = out or work_path(spark, "forecast")
    counts, _ = bounded(TR.dedupe(trips).where("started_at is not null")
                        .groupBy(F.col("start_station_id").alias("station_id"), utc_hour(F.col("started_at")).alias("h"))
                        .agg(F.count(F.lit(1)).alias("n")))
    ends = counts.agg(F.min("h").alias("first"), F.max("h").alias("last")).first()
    start = ((ends["last"] or 0) // 24 - 6) * 24  # first hour of the test week
    first = (ends["first"] or 0) // 24 * 24
    first = first if weeks is None else max(start - weeks * 168, first)
    listed = stations.select("station_id").distinct()
    weekend = lambda h: F.pmod(F.floor(h / 24) + 3, F.lit(7)) >= 5  # day 0 was a Thursday

    days = [sum(((d + 3) % 7 >= 5) == kind for d in range(first // 24, start // 24)) for kind in (False, True)]
    learned = join_checked(counts.where((F.col("h") >= first) & (F.col("h") < start)), listed, "station_id", "left_semi")
    learned = learned.groupBy("station_id", weekend(F.col("h")).alias("weekend"), (F.col("h") % 24).alias("hour_of_day")).agg(F.sum("n").alias("n"))
    learned, _ = bounded(learned)  # at most 48 rows per station
    total = learned.agg(F.sum("n")).first()[0] or 1
    shares = learned.groupBy("station_id").agg((F.sum("n") / F.lit(total)).alias("share"))
    n_days = F.when(F.col("weekend"), F.lit(max(1, days[1]))).otherwise(F.lit(max(1, days[0])))
    city = learned.groupBy("weekend", "hour_of_day").agg(F.sum("n").alias("n")).select("weekend", "hour_of_day", (F.col("n") / n_days).alias("city"))
    slots = shares.select("station_id", "share", F.explode(F.array(F.lit(False), F.lit(True))).alias("weekend")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("hour_of_day"))
    (join_checked(slots, city, ["weekend", "hour_of_day"])
     .select("station_id", "weekend", "hour_of_day", (F.col("share") * F.col("city")).alias("rate"))
     .write.parquet(f"{path}/model"))
    model = spark.read.parquet(f"{path}/model")

    week = F.sequence(F.lit(start).cast("bigint"), F.lit(start + 167).cast("bigint")) if ends["last"] is not None else F.array().cast("array<bigint>")
    hours = listed.select("station_id", F.explode(week).alias("h")).withColumns(
        {"weekend": weekend(F.col("h")), "hour_of_day": F.col("h") % 24})
    seen = join_checked(hours, counts.where(F.col("h") >= start), ["station_id", "h"], "left")
    (join_checked(seen, model, ["station_id", "weekend", "hour_of_day"], "left")
     .select("station_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_trips"),
             F.coalesce("rate", F.lit(0.0)).alias("predicted"))
     .write.parquet(f"{path}/forecast"))
    forecast = spark.read.parquet(f"{path}/forecast")

    mean = (counts.where(F.col("h") < start).agg(F.sum("n")).first()[0] or 0) / max(1, start - (ends["first"] or 0))
    forecast_error(forecast, mean).write.parquet(f"{path}/error")
    return forecast


def forecast_error(forecast: DataFrame, mean_per_hour: float) -> DataFrame:
    """Squared errors of a forecast, summed over city hours and over stations (``by``), beside those of a flat one:
    ``mean_per_hour`` trips in every hour, and equal shares of all predicted trips for the stations."""
    error = None
    for by in ("hour", "station_id"):
        sums = forecast.groupBy(by).agg(F.sum("n_trips").alias("n"), F.sum("predicted").alias("p"))
        flat = F.lit(float(mean_per_hour)) if by == "hour" else F.avg("p").over(Window.partitionBy())  # a row per station
        part = sums.withColumn("flat", flat).agg(F.sum((F.col("n") - F.col("p")) ** 2).alias("error"),
                                                 F.sum((F.col("n") - F.col("flat")) ** 2).alias("flat_error")).select(F.lit(by).alias("by"), "*")
        error = part if error is None else error.unionByName(part)
    return error


STATION_BIKE_NEEDS_SQL = """
WITH valid AS (SELECT * FROM (SELECT DISTINCT * FROM bike_trips) WHERE ended_at >= started_at),
     events AS (SELECT start_station_id AS station_id, started_at AS moment, 1 AS s, 0 AS e FROM valid
                UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM valid),
     instants AS (SELECT station_id, moment::DATE AS day, moment, sum(s) AS s, sum(e) AS e FROM events GROUP BY ALL),
     running AS (SELECT *, sum(s - e) OVER (PARTITION BY station_id, day ORDER BY moment) AS gone FROM instants),
     days AS (SELECT station_id, day, sum(s)::BIGINT AS n_starts, sum(e)::BIGINT AS n_ends,
                     greatest(0, max(gone))::BIGINT AS bikes_needed, greatest(0, -min(gone))::BIGINT AS docks_needed
              FROM running GROUP BY ALL),
     sizes AS (SELECT station_id, max(capacity) AS capacity FROM bike_stations GROUP BY ALL)
SELECT days.*, bikes_needed + docks_needed <= capacity AS fits FROM days LEFT JOIN sizes USING (station_id)
"""
