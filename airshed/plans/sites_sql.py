"""Check SQL (DuckDB dialect) for the station, monitor and weather jobs.

The spatial statements compare every station with every monitor (a brute
force that suits small check tables) and apply the same haversine formula.
"""

from __future__ import annotations

R = 6371008.8


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"({2 * R!r} * asin(sqrt(least(greatest({a}, 0.0), 1.0))))"


STATION_POSITIONS_CTE = """
positions AS (
  SELECT station_id, arg_min(latitude, (date, latitude, longitude)) AS latitude,
         arg_min(longitude, (date, latitude, longitude)) AS longitude
  FROM weather_days WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station_id
)"""

CANDIDATES_CTE = """
candidates AS (
  SELECT location_id, latitude, longitude FROM monitor_sites
  WHERE NOT is_mobile AND is_monitor AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

MONITOR_DETAILS_CTE = """
details AS (
  SELECT location_id,
         coalesce(name, '') AS monitor_name, coalesce(locality, '') AS monitor_city,
         coalesce(country, '') AS monitor_country,
         latitude AS monitor_latitude, longitude AS monitor_longitude,
         coalesce(list_aggr(list_transform(
             CASE WHEN json_valid(sensors_json) THEN
               json_transform(sensors_json, '{"results": [{"parameter": {"name": "VARCHAR"}}]}').results END,
             lambda r: r.parameter.name), 'string_agg', ', '), '') AS monitor_parameters
  FROM monitor_sites
)"""

MONITOR_DETAILS_SQL = "WITH " + MONITOR_DETAILS_CTE + "\nSELECT * FROM details"


def _pairs(stations_cte: str, radius: float, limit: int) -> str:
    return f"""
pairs AS (
  SELECT * FROM (
    SELECT s.station_id, c.location_id, {haversine_sql('s.latitude', 's.longitude', 'c.latitude', 'c.longitude')} AS distance_m
    FROM {stations_cte} s, candidates c
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
  ) d WHERE distance_m <= {radius!r}
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, location_id) <= {limit}
)"""


STATION_MONITOR_BRIDGE_SQL = (
    "WITH " + STATION_POSITIONS_CTE + "," + CANDIDATES_CTE + "," + MONITOR_DETAILS_CTE + "," + _pairs("positions", 8050.0, 10)
    + """
SELECT p.station_id, p.location_id, d.monitor_name, d.monitor_city, d.monitor_country,
       d.monitor_latitude, d.monitor_longitude, d.monitor_parameters, p.distance_m
FROM pairs p JOIN details d USING (location_id)"""
)

STATION_MONITOR_PAIRS_SQL = (
    "WITH " + CANDIDATES_CTE + "," + _pairs("station_registry", 16100.0, 10)
    + """
SELECT station_id, location_id, distance_m,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, location_id) AS INTEGER) AS rank
FROM pairs"""
)

CITY_NEAREST_STATION_SQL = (
    "WITH " + STATION_POSITIONS_CTE
    + f""",
d AS (
  SELECT c.id AS city_id, p.station_id, {haversine_sql('c.latitude', 'c.longitude', 'p.latitude', 'p.longitude')} AS distance_m
  FROM cities c, positions p WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
),
best AS (
  SELECT city_id, arg_min(station_id, (distance_m, station_id)) AS station_id, min(distance_m) AS distance_m
  FROM d WHERE distance_m <= 16100.0 GROUP BY city_id
)
SELECT c.id AS city_id, c.name AS city_name, b.station_id, b.distance_m
FROM cities c LEFT JOIN best b ON b.city_id = c.id"""
)

SENSOR_LIST_SQL = """
WITH p AS (
  SELECT location_id,
         CASE WHEN json_valid(sensors_json) THEN json_transform(sensors_json,
           '{"results": [{"id": "BIGINT", "name": "VARCHAR", "parameter": {"name": "VARCHAR", "units": "VARCHAR"}}]}').results END AS results
  FROM monitor_sites
)
SELECT location_id, s.id AS sensor_id, s.name AS sensor_name, s.parameter.name AS parameter, s.parameter.units AS units
FROM (SELECT location_id, unnest(results) AS s FROM p)"""

STATION_REGISTRY_UPSERT_SQL = """
WITH new_rows AS (
  SELECT station_id,
         arg_min(struct_pack(date, latitude, longitude, elevation, name),
                 (date, (latitude IS NULL)::INT + (longitude IS NULL)::INT + (elevation IS NULL)::INT + (name IS NULL)::INT,
                  latitude, longitude, elevation, name)) AS r
  FROM weather_days WHERE station_id NOT IN (SELECT station_id FROM station_registry)
  GROUP BY station_id
)
SELECT station_id, date, latitude, longitude, elevation, name FROM station_registry
UNION ALL
SELECT station_id, r.date, r.latitude, r.longitude, r.elevation, r.name FROM new_rows"""

SITE_UNION_SQL = """
SELECT station_id AS site_id, 'station' AS source, name, latitude, longitude, elevation, NULL::BOOLEAN AS is_mobile
FROM station_registry
UNION ALL
SELECT CAST(location_id AS VARCHAR), 'monitor', name, latitude, longitude, NULL::DOUBLE, is_mobile FROM monitor_sites"""

WEATHER_COLUMNS_SQL = (
    "station_id, date, latitude, longitude, elevation, name, temp, dewp, slp, stp, visib, wdsp, mxspd, gust, "
    "temp_max, temp_min, prcp, sndp, frshtt"
)

WEATHER_CLEAN_SQL = """
SELECT DISTINCT station_id, date, latitude, longitude, elevation, name,
  CASE WHEN temp = 9999.9 THEN NULL ELSE temp END AS temp,
  CASE WHEN dewp = 9999.9 THEN NULL ELSE dewp END AS dewp,
  CASE WHEN slp = 9999.9 THEN NULL ELSE slp END AS slp,
  CASE WHEN stp = 9999.9 THEN NULL ELSE stp END AS stp,
  CASE WHEN visib = 999.9 THEN NULL ELSE visib END AS visib,
  CASE WHEN wdsp = 999.9 THEN NULL ELSE wdsp END AS wdsp,
  CASE WHEN mxspd = 999.9 THEN NULL ELSE mxspd END AS mxspd,
  CASE WHEN gust = 999.9 THEN NULL ELSE gust END AS gust,
  CASE WHEN temp_max = 9999.9 THEN NULL ELSE temp_max END AS temp_max,
  CASE WHEN temp_min = 9999.9 THEN NULL ELSE temp_min END AS temp_min,
  CASE WHEN prcp = 99.99 THEN NULL ELSE prcp END AS prcp,
  CASE WHEN sndp = 999.9 THEN NULL ELSE sndp END AS sndp,
  frshtt
FROM weather_days"""

WEATHER_SCAN_SQL = f"""
SELECT {WEATHER_COLUMNS_SQL} FROM weather_days
WHERE station_id LIKE '%99999' AND date BETWEEN DATE '2023-06-01' AND DATE '2024-05-31'"""

STATION_LIST_SQL = """
SELECT station_id, count(DISTINCT date) AS n_days FROM weather_days WHERE year(date) IN (2024) GROUP BY station_id"""

_NON_KEY = [c.strip() for c in WEATHER_COLUMNS_SQL.split(",")][1:]
_DOUBLES = {"latitude", "longitude", "elevation", "temp", "dewp", "slp", "stp", "visib", "wdsp", "mxspd", "gust",
            "temp_max", "temp_min", "prcp", "sndp"}


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in _DOUBLES else f"({c} IS NOT NULL)"


NULL_COLUMN_DROP_SQL = "\nUNION ALL\n".join(
    f"SELECT station_id, '{c}' AS column_name, count(*) FILTER (WHERE {_present(c)}) AS n_values, "
    f"count(*) FILTER (WHERE {_present(c)}) = 0 AS dropped FROM weather_days GROUP BY station_id"
    for c in _NON_KEY
)

WEATHER_NULL_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {_present(c)}) AS n_null, "
    f"100.0 * count(*) FILTER (WHERE NOT {_present(c)}) / count(*) AS pct_null FROM weather_days"
    for c in ["station_id"] + _NON_KEY
) + "\n) WHERE n_null > 0"

WEATHER_ROLLING_MEANS_SQL = """
SELECT station_id, date, temp, wdsp,
  avg(temp) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS temp_mean_7d,
  avg(wdsp) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wdsp_mean_7d
FROM weather_days"""

WEATHER_RESAMPLE_SQL = """
WITH got AS (
  SELECT station_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_rows,
         avg(temp) AS temp, max(temp_max) AS temp_max, min(temp_min) AS temp_min, sum(prcp) AS prcp
  FROM weather_days GROUP BY ALL
),
span AS (SELECT station_id, min(week_start) AS a, max(week_start) AS b FROM got GROUP BY station_id),
weeks AS (
  SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span
)
SELECT w.station_id, w.week_start, coalesce(g.n_rows, 0) AS n_rows, g.temp, g.temp_max, g.temp_min,
       coalesce(g.prcp, 0.0) AS prcp
FROM weeks w LEFT JOIN got g USING (station_id, week_start)"""

HEURISTIC_FORECAST_SQL = """
SELECT station_id, date,
  least(greatest(75.0 + (coalesce(temp, 25.0) - 20.0) - coalesce(wdsp, 5.0) / 2.0
        + 15.0 * sin(2 * pi() * (dayofyear(date) - 172) / 365.0), 0.0), 500.0) AS forecast
FROM weather_days"""

CITY_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY name COLLATE "binary", id COLLATE "binary") AS INTEGER) AS position,
         id, name, location_id, latitude, longitude
  FROM cities
) WHERE position BETWEEN 11 AND 20"""

