"""Analyses of bike-share trips, alone and matched to the map extract.

Every function takes ``(spark, folder, ...)`` and reads ``bike_trips`` (and, where it
matches places, the element tables, or ``bike_stations``) from ``folder``.  Trips are
always aggregated per station name *before* any join with the map: the join side
is then one row per distinct name, not one per trip, and a station that starts a
third of all trips is a single row by the time it reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import schema as S
from waymark.functions.names import with_name_key
from waymark.operators import trips as TR
from waymark.operators.places import normalized_values_in_extract, value_matches_by_key, values_in_extract
from waymark.operators.ranking import top_k
from waymark.session import work_path
from waymark.sources.tables import Extract, read_extract, read_stations, read_trips, stations_path, trips_path


def _trips(spark: SparkSession, folder: str, trips: DataFrame | None) -> DataFrame:
    return trips if trips is not None else read_trips(spark, trips_path(folder))


def _ex(spark: SparkSession, folder: str, extract: Extract | None) -> Extract:
    return extract if extract is not None else read_extract(spark, folder)


def _matched_counts(spark, folder, key, trips, extract) -> DataFrame:
    counts = TR.trips_per_station(_trips(spark, folder, trips)).where(F.col("place").isNotNull())
    names = values_in_extract(_ex(spark, folder, extract), counts.select(F.col("place").alias("name")), key)
    return counts.join(names.select(F.col("name").alias("place")), "place", "left_semi")


def top_start_places(spark: SparkSession, folder: str, n: int = 10, trips: DataFrame | None = None,
                     extract: Extract | None = None) -> DataFrame:
    """The ``n`` busiest start stations named like a tag value of the extract: place, n_trips."""
    return top_k(_matched_counts(spark, folder, None, trips, extract), "n_trips", n, ["place"])


def top_start_streets(spark: SparkSession, folder: str, n: int = 10, trips: DataFrame | None = None,
                      extract: Extract | None = None) -> DataFrame:
    """As ``top_start_places``, matching ``addr:street`` values only."""
    return top_k(_matched_counts(spark, folder, "addr:street", trips, extract), "n_trips", n, ["place"])


def _stations_matching(spark, folder, key, trips, extract) -> DataFrame:
    pairs = TR.distinct_start_stations(_trips(spark, folder, trips)).where(F.col("place").isNotNull())
    names = values_in_extract(_ex(spark, folder, extract), pairs.select(F.col("place").alias("name")), key)
    return pairs.join(names.select(F.col("name").alias("place")), "place", "left_semi")


def stations_in_extract(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                        extract: Extract | None = None) -> DataFrame:
    """Distinct (place, description) of trips whose start name is a tag value of the extract."""
    return _stations_matching(spark, folder, None, trips, extract)


def stations_on_streets(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                        extract: Extract | None = None) -> DataFrame:
    """As ``stations_in_extract``, matching ``addr:street`` values only."""
    return _stations_matching(spark, folder, "addr:street", trips, extract)


def matched_station_names(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                          extract: Extract | None = None) -> DataFrame:
    """Distinct start-station names equal to some tag value of the extract: place."""
    names = TR.trips_per_station(_trips(spark, folder, trips)).select(F.col("place").alias("name"))
    return values_in_extract(_ex(spark, folder, extract), names).select(F.col("name").alias("place"))


def stations_not_in_extract(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                            extract: Extract | None = None) -> DataFrame:
    """Non-null start-station names matching no tag value, with their trip counts."""
    counts = TR.trips_per_station(_trips(spark, folder, trips)).where(F.col("place").isNotNull())
    names = values_in_extract(_ex(spark, folder, extract), counts.select(F.col("place").alias("name")))
    return counts.join(names.select(F.col("name").alias("place")), "place", "left_anti")


def station_tag_matches_by_key(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                               extract: Extract | None = None) -> DataFrame:
    """For each start-station name equal to a tag value of the extract, the tag keys
    (name, addr:street, ...) it matches under and the number of current elements
    carrying it there: place, k, n_elements."""
    names = TR.trips_per_station(_trips(spark, folder, trips)).select(F.col("place").alias("name"))
    return value_matches_by_key(_ex(spark, folder, extract), names).select(
        F.col("name").alias("place"), "k", "n_elements")


def normalized_station_matches(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                               extract: Extract | None = None) -> DataFrame:
    """Distinct (place, description) whose name matches a tag value ignoring case,
    surrounding white space and Unicode composition."""
    pairs = TR.distinct_start_stations(_trips(spark, folder, trips)).where(F.col("place").isNotNull())
    names = normalized_values_in_extract(
        _ex(spark, folder, extract), pairs.select(F.col("place").alias("name")), with_name_key)
    return pairs.join(names.select(F.col("name").alias("place")), "place", "left_semi")


def trips_per_station(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips per start-station name as written (null names form one row): place, n_trips."""
    return TR.trips_per_station(_trips(spark, folder, trips))


def trips_per_station_and_description(spark: SparkSession, folder: str,
                                      trips: DataFrame | None = None) -> DataFrame:
    """Trips per (name, description) pair: place, description, n_trips."""
    return TR.trips_per_station_and_description(_trips(spark, folder, trips))


def station_flows(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips started and ended per station name, and their difference (bikes gained
    or lost): place, n_starts, n_ends, net_flow."""
    return TR.station_flows(_trips(spark, folder, trips))


def top_trip_routes(spark: SparkSession, folder: str, n: int = 10, trips: DataFrame | None = None) -> DataFrame:
    """The ``n`` most frequent (start name, end name) pairs: start_place, end_place, n_trips."""
    return top_k(TR.route_counts(_trips(spark, folder, trips)), "n_trips", n, ["start_place", "end_place"])


def route_durations(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                    accuracy: int = 10_000) -> DataFrame:
    """Trips and estimated median and 90th-percentile duration per (start name, end
    name) pair: start_place, end_place, n_trips, p50_duration, p90_duration."""
    return TR.route_durations(_trips(spark, folder, trips), accuracy)


def distinct_start_stations(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Distinct (place, description) pairs of all trips, nulls as values."""
    return TR.distinct_start_stations(_trips(spark, folder, trips))


def station_description_variants(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Start stations whose trips carry two or more distinct descriptions."""
    return TR.description_variants(_trips(spark, folder, trips))


def station_name_mismatches(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                            stations: DataFrame | None = None) -> DataFrame:
    """Trip start names that differ from the station list's name for the same id."""
    st = stations if stations is not None else read_stations(spark, stations_path(folder))
    return TR.name_mismatches(_trips(spark, folder, trips), st)


def dedupe_bike_trips(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                      out: str | None = None) -> DataFrame:
    """Write the trips with exact repeated rows removed and return that table."""
    path = out or work_path(spark, "trips_dedup")
    TR.dedupe(_trips(spark, folder, trips)).write.parquet(path)
    return spark.read.schema(S.TRIPS).parquet(path)


def invalid_bike_trips(spark: SparkSession, folder: str, trips: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """Split trips into valid rows (the trips table) and rows that end before they
    start (the quarantine table); return the quarantined rows."""
    path = out or work_path(spark, "trips_checked")
    TR.write_checked(_trips(spark, folder, trips), path)
    return spark.read.schema(S.TRIPS).parquet(f"{path}/quarantine")


def load_bike_trips(spark: SparkSession, csv_path: str, out: str | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Load exported trip CSV files (a header naming the columns, any order) into the
    typed trips table, write it, and return it."""
    from waymark.sources.trips_csv import read_trips_csv

    path = out or work_path(spark, "trips_typed")
    read_trips_csv(spark, csv_path, multi_line=multi_line).write.parquet(path)
    return spark.read.schema(S.TRIPS).parquet(path)
