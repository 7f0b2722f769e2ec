"""Reference SQL (DuckDB dialect) for the bike-trip analyses, over the raw tables
``bike_trips``, ``bike_stations`` and the three element tables."""

from waymark.plans.osm_sql import CURRENT


def _with(body: str) -> str:
    return "WITH " + CURRENT.strip() + "\n" + body.strip()


TOP_START_PLACES_SQL = _with("""
SELECT start_station_name AS place, count(*)::BIGINT AS n_trips FROM bike_trips
WHERE start_station_name IN (SELECT t.v FROM cur_tags)
GROUP BY start_station_name ORDER BY n_trips DESC, place LIMIT 10
""")

TOP_START_STREETS_SQL = _with("""
SELECT start_station_name AS place, count(*)::BIGINT AS n_trips FROM bike_trips
WHERE start_station_name IN (SELECT t.v FROM cur_tags WHERE t.k = 'addr:street')
GROUP BY start_station_name ORDER BY n_trips DESC, place LIMIT 10
""")

STATIONS_IN_EXTRACT_SQL = _with("""
SELECT DISTINCT start_station_name AS place, start_station_description AS description FROM bike_trips
WHERE start_station_name IN (SELECT t.v FROM cur_tags)
""")

STATIONS_ON_STREETS_SQL = _with("""
SELECT DISTINCT start_station_name AS place, start_station_description AS description FROM bike_trips
WHERE start_station_name IN (SELECT t.v FROM cur_tags WHERE t.k = 'addr:street')
""")

MATCHED_STATION_NAMES_SQL = _with("""
SELECT DISTINCT start_station_name AS place FROM bike_trips
WHERE start_station_name IN (SELECT t.v FROM cur_tags)
""")

STATIONS_NOT_IN_EXTRACT_SQL = _with("""
SELECT start_station_name AS place, count(*)::BIGINT AS n_trips FROM bike_trips b
WHERE start_station_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cur_tags c WHERE c.t.v = b.start_station_name)
GROUP BY start_station_name
""")

NORMALIZED_STATION_MATCHES_SQL = _with("""
SELECT DISTINCT start_station_name AS place, start_station_description AS description FROM bike_trips
WHERE lower(trim(nfc_normalize(start_station_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
      IN (SELECT lower(trim(nfc_normalize(t.v), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
          FROM cur_tags)
""")

TRIPS_PER_STATION_SQL = """
SELECT start_station_name AS place, count(*)::BIGINT AS n_trips FROM bike_trips GROUP BY start_station_name
"""

TRIPS_PER_STATION_AND_DESCRIPTION_SQL = """
SELECT start_station_name AS place, start_station_description AS description, count(*)::BIGINT AS n_trips
FROM bike_trips GROUP BY start_station_name, start_station_description
"""

DISTINCT_START_STATIONS_SQL = """
SELECT DISTINCT start_station_name AS place, start_station_description AS description FROM bike_trips
"""

STATION_DESCRIPTION_VARIANTS_SQL = """
SELECT start_station_name AS place, count(DISTINCT start_station_description)::BIGINT AS n_descriptions
FROM bike_trips WHERE start_station_name IS NOT NULL
GROUP BY start_station_name HAVING count(DISTINCT start_station_description) >= 2
"""

STATION_NAME_MISMATCHES_SQL = """
SELECT t.start_station_id AS station_id, t.start_station_name AS trip_name, s.name AS list_name,
       count(*)::BIGINT AS n_trips
FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.start_station_id
WHERE s.station_id IS NULL OR t.start_station_name IS NULL OR t.start_station_name <> s.name
GROUP BY t.start_station_id, t.start_station_name, s.name
"""

_TRIP_COLS = """started_at, ended_at, duration, start_station_id, start_station_name, start_station_description,
start_station_latitude, start_station_longitude, end_station_id, end_station_name, end_station_description,
end_station_latitude, end_station_longitude"""

DEDUPE_BIKE_TRIPS_SQL = f"SELECT DISTINCT {_TRIP_COLS} FROM bike_trips"

INVALID_BIKE_TRIPS_SQL = f"SELECT {_TRIP_COLS} FROM bike_trips WHERE ended_at < started_at"

LOAD_BIKE_TRIPS_SQL = f"SELECT {_TRIP_COLS} FROM bike_trips"

STATION_TAG_MATCHES_BY_KEY_SQL = _with("""
SELECT n.name AS place, c.t.k AS k, count(DISTINCT c.element_type || ':' || c.id::VARCHAR)::BIGINT AS n_elements
FROM cur_tags c JOIN (SELECT DISTINCT start_station_name AS name FROM bike_trips
                      WHERE start_station_name IS NOT NULL) n ON c.t.v = n.name
GROUP BY n.name, c.t.k
""")

STATION_FLOWS_SQL = """
SELECT place, sum(s)::BIGINT AS n_starts, sum(e)::BIGINT AS n_ends, (sum(s) - sum(e))::BIGINT AS net_flow
FROM (SELECT start_station_name AS place, 1 AS s, 0 AS e FROM bike_trips
      UNION ALL SELECT end_station_name, 0, 1 FROM bike_trips) f
GROUP BY place
"""

TOP_TRIP_ROUTES_SQL = """
SELECT start_station_name AS start_place, end_station_name AS end_place, count(*)::BIGINT AS n_trips
FROM bike_trips GROUP BY start_station_name, end_station_name
ORDER BY n_trips DESC, start_place ASC NULLS LAST, end_place ASC NULLS LAST LIMIT 10
"""

STATION_BALANCE_SQL = """
WITH valid AS (SELECT * FROM (SELECT DISTINCT * FROM bike_trips) WHERE ended_at >= started_at),
     moves AS (SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, 1 AS o, 0 AS i FROM valid
               UNION ALL SELECT end_station_id, date_trunc('hour', ended_at), 0, 1 FROM valid),
     hours AS (SELECT station_id, hour, sum(o)::BIGINT AS n_out, sum(i)::BIGINT AS n_in FROM moves GROUP BY ALL),
     days AS (SELECT *, (sum(n_in - n_out) OVER (PARTITION BY station_id, hour::DATE ORDER BY hour))::BIGINT AS day_balance
              FROM hours)
SELECT station_id, hour, n_out, n_in, day_balance, abs(day_balance) > capacity AS alert
FROM days LEFT JOIN bike_stations USING (station_id)
"""
