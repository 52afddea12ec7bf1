"""Check SQL (DuckDB dialect) for the reading-row and reading-file jobs."""

from __future__ import annotations

from airshed.plans.air_quality_sql import PARSED_READINGS_CTE

READING_COLUMNS = "location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, file_name, landed_at"
FILE_DAY = "try_strptime(regexp_extract(file_name, 'location-\\d+-(\\d{8})\\.csv(\\.gz)?$', 1), '%Y%m%d')::DATE"

READINGS_SCAN_SQL = f"""
SELECT {READING_COLUMNS}, {FILE_DAY} AS file_day FROM aq_readings
WHERE location_id = 7331 AND {FILE_DAY} BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"""

READINGS_FILTER_SQL = f"SELECT {READING_COLUMNS} FROM aq_readings WHERE parameter IN ('pm25', 'o3') AND units = 'ppm'"

READINGS_CONFORM_SQL = "SELECT location_id, datetime, parameter, value, location, lat, lon, NULL::VARCHAR AS timezone FROM aq_readings"

READINGS_DEDUPE_SQL = """
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, file_name,
       min(landed_at) AS landed_at, count(*) AS copies
FROM aq_readings GROUP BY ALL"""

PARAMETER_INVENTORY_SQL = "SELECT parameter, count(*) AS n_rows, count(DISTINCT location_id) AS n_locations FROM aq_readings GROUP BY parameter"

LOCATION_ATTRIBUTES_SQL = "WITH " + PARSED_READINGS_CTE + """
SELECT location_id,
  first(location ORDER BY utc_time, sensors_id, parameter, value NULLS FIRST) FILTER (WHERE location IS NOT NULL) AS location,
  first(lat ORDER BY utc_time, sensors_id, parameter, value NULLS FIRST) FILTER (WHERE lat IS NOT NULL) AS lat,
  first(lon ORDER BY utc_time, sensors_id, parameter, value NULLS FIRST) FILTER (WHERE lon IS NOT NULL) AS lon,
  count(*) AS n_rows
FROM parsed GROUP BY location_id"""

LATEST_CTE = """
latest AS (
  SELECT location_id, sensors_id, parameter, utc_time, value FROM parsed
  WHERE utc_time >= TIMESTAMP '2024-12-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY location_id, sensors_id
                             ORDER BY utc_time DESC, value DESC NULLS LAST, parameter ASC) = 1
)"""

LATEST_READINGS_SQL = "WITH " + PARSED_READINGS_CTE + "," + LATEST_CTE + "\nSELECT * FROM latest"

LATEST_READING_PAGE_SQL = "WITH " + PARSED_READINGS_CTE + "," + LATEST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY utc_time DESC, sensors_id) AS INTEGER) AS position,
       sensors_id, parameter, utc_time, value
FROM latest WHERE location_id = 7331
QUALIFY position <= 100"""

READING_ORDER_SQL = PARSED_READINGS_CTE.replace("WHERE utc_time IS NOT NULL", "WHERE location_id = 7331")
READING_ORDER_SQL = "WITH " + READING_ORDER_SQL + """
SELECT row_number() OVER (ORDER BY utc_time ASC NULLS LAST, sensors_id NULLS FIRST, parameter NULLS FIRST,
                          value NULLS FIRST, landed_at NULLS FIRST, datetime NULLS FIRST) AS position,
       sensors_id, datetime, parameter, value, landed_at
FROM parsed"""

READINGS_RESAMPLE_SQL = "WITH " + PARSED_READINGS_CTE + """,
got AS (
  SELECT location_id, parameter, date_trunc('hour', utc_time) AS bucket_start,
         count(CASE WHEN NOT isnan(value) THEN value END) AS n,
         sum(CASE WHEN NOT isnan(value) THEN value END) AS value_sum,
         avg(CASE WHEN NOT isnan(value) THEN value END) AS value_mean
  FROM parsed GROUP BY ALL
),
span AS (SELECT location_id, parameter, min(bucket_start) AS a, max(bucket_start) AS b FROM got GROUP BY ALL),
hours AS (SELECT location_id, parameter, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS bucket_start FROM span)
SELECT h.location_id, h.parameter, h.bucket_start, coalesce(g.n, 0) AS n, coalesce(g.value_sum, 0.0) AS value_sum, g.value_mean
FROM hours h LEFT JOIN got g USING (location_id, parameter, bucket_start)"""


def _hours_cte(params: str) -> str:
    return f"""
ph AS (
  SELECT location_id, lower(parameter) AS parameter, date_trunc('hour', utc_time) AS hour_start,
         avg(CASE WHEN NOT isnan(value) AND value >= 0 THEN value END) AS value
  FROM parsed WHERE lower(parameter) IN ({params}) GROUP BY ALL
),
span AS (SELECT location_id, parameter, min(hour_start) AS a, max(hour_start) AS b FROM ph GROUP BY ALL),
grid AS (
  SELECT location_id, parameter, a, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_start FROM span
),
hours AS (
  SELECT g.location_id, g.parameter, g.hour_start, p.value,
         CAST((epoch(g.hour_start) - epoch(g.a)) / 3600 AS BIGINT) AS slot
  FROM grid g LEFT JOIN ph p USING (location_id, parameter, hour_start)
)"""


NOWCAST_PM_SQL = "WITH " + PARSED_READINGS_CTE + "," + _hours_cte("'pm25', 'pm10'") + """,
framed AS (
  SELECT *, list({'s': slot, 'c': value}) OVER w12 AS slots, count(value) OVER w3 AS recent
  FROM hours
  WINDOW w12 AS (PARTITION BY location_id, parameter ORDER BY slot ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY location_id, parameter ORDER BY slot ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
vals AS (
  SELECT *, list_filter(slots, lambda x: x.c IS NOT NULL) AS v FROM framed
),
weighted AS (
  SELECT *, CASE WHEN list_max(list_transform(v, lambda x: x.c)) <= 0 THEN 1.0
                 ELSE greatest(0.5, 1.0 - (list_max(list_transform(v, lambda x: x.c)) - list_min(list_transform(v, lambda x: x.c)))
                                      / list_max(list_transform(v, lambda x: x.c))) END AS w
  FROM vals
)
SELECT location_id, parameter, hour_start,
  CASE WHEN slot >= 11 AND recent >= 2 THEN
    list_sum(list_transform(v, lambda x: pow(w, x.s - (slot - 11)) * x.c)) / list_sum(list_transform(v, lambda x: pow(w, x.s - (slot - 11))))
  END AS nowcast
FROM weighted"""

_NEWEST_FIRST = """CASE WHEN slot >= 11 AND recent >= 2 THEN
    list_sum(list_transform(v, lambda x: pow(w, slot - x.s) * x.c)) / list_sum(list_transform(v, lambda x: pow(w, slot - x.s)))
  END AS nowcast_epa"""

NOWCAST_PM_EPA_SQL = NOWCAST_PM_SQL.replace("END AS nowcast", f"END AS nowcast_oldest_first, {_NEWEST_FIRST}")

NOWCAST_OZONE_SQL = "WITH " + PARSED_READINGS_CTE + "," + _hours_cte("'o3'") + """,
m AS (
  SELECT *, CASE WHEN count(value) OVER w8 = 8 THEN avg(value) OVER w8 END AS m8 FROM hours
  WINDOW w8 AS (PARTITION BY location_id, parameter ORDER BY slot ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
)
SELECT location_id, hour_start,
  CASE WHEN slot >= 23 THEN max(m8) OVER (PARTITION BY location_id, parameter ORDER BY slot
                                          ROWS BETWEEN 16 PRECEDING AND CURRENT ROW) END AS nowcast
FROM m"""

LATE_FILE_REPORT_SQL = f"""
WITH files AS (
  SELECT location_id, file_name, min(landed_at) AS first_landed, {FILE_DAY} AS file_day
  FROM aq_readings GROUP BY location_id, file_name
),
f AS (
  SELECT *, (epoch_us(first_landed) - epoch_us(CAST(file_day + INTERVAL 1 DAY AS TIMESTAMP))) / 3.6e9 AS lateness_h
  FROM files WHERE file_day IS NOT NULL
)
SELECT location_id, CAST(year(file_day) AS INTEGER) AS year, CAST(month(file_day) AS INTEGER) AS month,
       count(*) AS n_files, count(*) FILTER (WHERE lateness_h > 48) AS n_late, max(lateness_h) AS max_lateness_h
FROM f GROUP BY ALL"""

MONTH_COMPLETENESS_SQL = f"""
WITH held AS (
  SELECT DISTINCT location_id, {FILE_DAY} AS day FROM aq_readings
),
days AS (
  SELECT l.location_id, CAST(d.generate_series AS DATE) AS day
  FROM (SELECT DISTINCT location_id FROM aq_readings) l,
       generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d
),
marked AS (
  SELECT d.location_id, d.day, h.day IS NOT NULL AS is_held
  FROM days d LEFT JOIN held h ON h.location_id = d.location_id AND h.day = d.day
)
SELECT location_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE NOT is_held) AS INTEGER) AS n_missing,
       coalesce(list_sort(list(CAST(day(day) AS INTEGER)) FILTER (WHERE NOT is_held)), []) AS missing_days,
       min(day) FILTER (WHERE NOT is_held) AS first_missing,
       max(day) FILTER (WHERE NOT is_held) AS last_missing
FROM marked GROUP BY ALL"""

PATH_REGEX = r"^locationid=(\d+)/year=(\d{4})/month=(\d{2})/location-(\d+)-(\d{8})\.csv\.gz$"

VALID_LISTING_CTE = f"""
valid AS (
  SELECT DISTINCT path, CAST(l1 AS BIGINT) AS location_id, day, CAST(year(day) AS INTEGER) AS year FROM (
    SELECT path, regexp_extract(path, '{PATH_REGEX}', 1) AS l1, regexp_extract(path, '{PATH_REGEX}', 4) AS l2,
           regexp_extract(path, '{PATH_REGEX}', 2) AS y, regexp_extract(path, '{PATH_REGEX}', 3) AS m,
           try_strptime(regexp_extract(path, '{PATH_REGEX}', 5), '%Y%m%d')::DATE AS day
    FROM archive_listing WHERE regexp_full_match(path, '{PATH_REGEX}')
  ) t
  WHERE l1 = l2 AND day IS NOT NULL AND CAST(y AS INTEGER) = year(day) AND CAST(m AS INTEGER) = month(day)
)"""

ARCHIVE_INGEST_SQL = "WITH " + VALID_LISTING_CTE + """,
held AS (SELECT DISTINCT file_name AS path FROM aq_readings)
SELECT v.location_id, v.year, count(*) AS listed, count(h.path) AS held, count(*) - count(h.path) AS new
FROM valid v LEFT JOIN held h USING (path) GROUP BY ALL"""

MISSING_FILE_PLAN_SQL = "WITH " + VALID_LISTING_CTE + f""",
held AS (SELECT DISTINCT location_id, {FILE_DAY} AS day FROM aq_readings),
wanted AS (
  SELECT l.location_id, CAST(d.generate_series AS DATE) AS day
  FROM (SELECT DISTINCT location_id FROM aq_readings) l,
       generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d
)
SELECT DISTINCT w.location_id, w.day, v.path
FROM wanted w JOIN valid v ON v.location_id = w.location_id AND v.day = w.day
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.location_id = w.location_id AND h.day = w.day)"""
