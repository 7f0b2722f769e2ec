"""Bike-trip analyses against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck_for, sf_dir
from waymark.plans import trips, trips_sql

CASES = [
    ("top_start_places", trips.top_start_places, trips_sql.TOP_START_PLACES_SQL, True),
    ("top_start_streets", trips.top_start_streets, trips_sql.TOP_START_STREETS_SQL, True),
    ("stations_in_extract", trips.stations_in_extract, trips_sql.STATIONS_IN_EXTRACT_SQL, False),
    ("stations_on_streets", trips.stations_on_streets, trips_sql.STATIONS_ON_STREETS_SQL, False),
    ("matched_station_names", trips.matched_station_names, trips_sql.MATCHED_STATION_NAMES_SQL, False),
    ("stations_not_in_extract", trips.stations_not_in_extract, trips_sql.STATIONS_NOT_IN_EXTRACT_SQL, False),
    ("station_tag_matches_by_key", trips.station_tag_matches_by_key,
     trips_sql.STATION_TAG_MATCHES_BY_KEY_SQL, False),
    ("normalized_station_matches", trips.normalized_station_matches,
     trips_sql.NORMALIZED_STATION_MATCHES_SQL, False),
    ("trips_per_station", trips.trips_per_station, trips_sql.TRIPS_PER_STATION_SQL, False),
    ("trips_per_station_and_description", trips.trips_per_station_and_description,
     trips_sql.TRIPS_PER_STATION_AND_DESCRIPTION_SQL, False),
    ("distinct_start_stations", trips.distinct_start_stations, trips_sql.DISTINCT_START_STATIONS_SQL, False),
    ("station_description_variants", trips.station_description_variants,
     trips_sql.STATION_DESCRIPTION_VARIANTS_SQL, False),
    ("station_name_mismatches", trips.station_name_mismatches, trips_sql.STATION_NAME_MISMATCHES_SQL, False),
    ("station_flows", trips.station_flows, trips_sql.STATION_FLOWS_SQL, False),
    ("top_trip_routes", trips.top_trip_routes, trips_sql.TOP_TRIP_ROUTES_SQL, True),
    ("dedupe_bike_trips", trips.dedupe_bike_trips, trips_sql.DEDUPE_BIKE_TRIPS_SQL, False),
    ("invalid_bike_trips", trips.invalid_bike_trips, trips_sql.INVALID_BIKE_TRIPS_SQL, False),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data, name, fn, sql, ordered):
    folder = sf_dir(data)
    assert_same(fn(spark, folder), duck_for(folder), sql, ordered=ordered)
