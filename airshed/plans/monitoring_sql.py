"""Check SQL (DuckDB dialect) for the monitoring jobs, over the stored tables."""

from __future__ import annotations

from airshed import schemas
from airshed.functions.aqi import EPA_2018_BANDS
from airshed.plans import air_quality_sql as aq
from airshed.plans.air_quality import SMOKE_PEAK_BANDS
from airshed.plans.merged_sql import MERGED_DEDUPE_SQL
from airshed.plans.sites_sql import haversine_sql

READINGS_QUALITY_REPORT_SQL = "WITH " + aq.PARSED_READINGS_CTE.replace("WHERE utc_time IS NOT NULL", "") + """,
originals AS (
  SELECT * EXCLUDE (landed_at), count(*) AS copies FROM parsed GROUP BY ALL
),
checked AS (
  SELECT *, utc_time IS NULL AS bad_time, value IS NULL OR isnan(value) AS no_value, coalesce(value < 0 AND NOT isnan(value), false) AS negative,
    CASE WHEN lower(parameter) IN ('pm25', 'pm10') THEN units IS DISTINCT FROM 'µg/m³'
         WHEN lower(parameter) IN ('o3', 'co') THEN units IS DISTINCT FROM 'ppm'
         WHEN lower(parameter) IN ('so2', 'no2') THEN units IS DISTINCT FROM 'ppb' ELSE false END AS wrong_unit,
    NOT EXISTS (SELECT 1 FROM monitor_sites m WHERE m.location_id = originals.location_id) AS unknown_monitor
  FROM originals
)
SELECT location_id, lower(parameter) AS parameter, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies - 1) AS BIGINT) AS n_copies,
  count(*) FILTER (bad_time) AS n_bad_time, count(*) FILTER (no_value) AS n_no_value, count(*) FILTER (negative) AS n_negative,
  count(*) FILTER (wrong_unit) AS n_wrong_unit, count(*) FILTER (unknown_monitor) AS n_unknown_monitor,
  count(*) FILTER (NOT (bad_time OR no_value OR negative OR wrong_unit OR unknown_monitor)) AS n_ok
FROM checked GROUP BY 1, 2"""


def _summary(period: str) -> str:
    return f"""
SELECT location_id, lower(parameter) AS parameter, '{period}' AS period, CAST(date_trunc('{period}', date) AS DATE) AS period_start,
  count(*) AS n, avg(value) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS max,
  min(utc_time) AS first_time, max(utc_time) AS last_time,
  count(DISTINCT date_trunc('hour', utc_time)) / (24.0 * date_diff('day', date_trunc('{period}', date), date_trunc('{period}', date) + INTERVAL 1 {period})) AS coverage
FROM usable GROUP BY location_id, lower(parameter), date_trunc('{period}', date)"""


READING_SUMMARIES_SQL = (
    "WITH " + aq.PARSED_READINGS_CTE + ",\nusable AS (SELECT * FROM parsed WHERE value >= 0 AND isfinite(value))"
    + "\nUNION ALL".join(_summary(p) for p in ("day", "month", "year"))
)

MONITOR_AGREEMENT_SQL = "WITH " + aq.PARSED_READINGS_CTE + f""",
hourly AS (
  SELECT location_id, lower(parameter) AS parameter, date_trunc('hour', utc_time) AS hour_start, avg(value) AS value
  FROM parsed WHERE value >= 0 AND NOT isnan(value) AND lower(parameter) IN ('pm25', 'pm10', 'o3', 'co', 'so2', 'no2') GROUP BY ALL
),
fixed AS (SELECT * FROM monitor_sites WHERE NOT is_mobile AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.location_id AS location_a, b.location_id AS location_b, {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_m
  FROM fixed a JOIN fixed b ON a.location_id < b.location_id
)
SELECT location_a, location_b, a.parameter, any_value(distance_m) AS distance_m, count(*) AS n_hours, avg(a.value - b.value) AS mean_difference,
  avg(abs(a.value - b.value)) AS mean_abs_difference,
  CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9 THEN corr(a.value, b.value) END AS correlation
FROM pairs JOIN hourly a ON a.location_id = location_a JOIN hourly b ON b.location_id = location_b AND b.parameter = a.parameter AND b.hour_start = a.hour_start
WHERE distance_m <= 8050 GROUP BY location_a, location_b, a.parameter"""

_FIRST_LANDING = "FROM (SELECT * FROM aq_readings QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name)) AS first_landing"
_FINAL = aq.DAILY_AQI_SQL.replace("FROM aq_readings", _FIRST_LANDING)
_FIRST = _FINAL.replace("WHERE utc_time IS NOT NULL", "WHERE utc_time IS NOT NULL AND landed_at <= CAST(utc_time AS DATE) + INTERVAL 3 DAY")

AQI_REVISIONS_SQL = f"""
SELECT l.location_id, l.date, f.aqi AS first_aqi, f.level AS first_level, l.aqi AS final_aqi, l.level AS final_level,
  CASE WHEN f.location_id IS NULL THEN 'missing' WHEN f.aqi IS NOT DISTINCT FROM l.aqi THEN 'same' ELSE 'revised' END AS status
FROM ({_FINAL}) l LEFT JOIN ({_FIRST}) f ON f.location_id = l.location_id AND f.date = l.date"""

_PEAK_FEATURE = ", max(CASE WHEN lower(parameter) = 'pm25' THEN m1 END) AS pm25_1h FROM means GROUP BY"
_CUT_PM25 = "CAST(trunc(CAST(pm25_24h AS DECIMAL(38,6)) * 10) AS DOUBLE) / 10"

SMOKE_AWARE_AQI_SQL = (
    aq.BASE.replace("FROM means GROUP BY", _PEAK_FEATURE)
    + "," + aq.scored_cte(EPA_2018_BANDS).replace("printf('%.1f', pm25_24h)::DOUBLE", _CUT_PM25)
    + f""",
peaks AS (SELECT *, {aq.band_case('trunc(pm25_1h)', SMOKE_PEAK_BANDS)} AS pm25_1h_aqi FROM scored)
SELECT location_id, date, pm25_aqi, pm25_1h_aqi, greatest(aqi, pm25_1h_aqi) AS aqi,
  CASE WHEN pm25_1h_aqi > coalesce(aqi, -1) THEN 'PM2.5_1h' ELSE main_pollutant END AS main_pollutant
FROM peaks"""
)

CITY_DAILY_BULLETIN_SQL = f"""
SELECT c.id AS city_id, c.name AS city_name, d.date, d.aqi, s.level, s.advice, coalesce(m.landmark, 'famous landmark') AS landmark,
  'photo of ' || coalesce(m.landmark, 'famous landmark') || ' in ' || c.name || ', '
    || CASE WHEN d.aqi <= 100 THEN 'clear sky' WHEN d.aqi <= 150 THEN 'slight haze' WHEN d.aqi <= 200 THEN 'hazy' ELSE 'smoggy' END
    || ', cityscape, no text' AS prompt
FROM ({aq.DAILY_AQI_SQL}) d JOIN cities c ON CAST(d.location_id AS VARCHAR) = c.location_id
LEFT JOIN city_landmarks m ON m.city = c.name
LEFT JOIN advice_levels s ON s.aqi_from = (SELECT max(aqi_from) FROM advice_levels WHERE aqi_from <= d.aqi)
WHERE d.aqi IS NOT NULL"""


POLLUTION_EPISODES_SQL = f"""
WITH RECURSIVE fixed AS (SELECT * FROM monitor_sites WHERE NOT is_mobile AND latitude IS NOT NULL AND longitude IS NOT NULL),
nodes AS (
  SELECT row_number() OVER (ORDER BY d.date, d.location_id) AS id, d.location_id, d.date, d.aqi, f.latitude, f.longitude
  FROM ({aq.DAILY_AQI_SQL}) d JOIN fixed f ON f.location_id = d.location_id WHERE d.aqi > 100
),
links AS (
  SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b ON b.date BETWEEN a.date - INTERVAL 1 DAY AND a.date + INTERVAL 1 DAY
  WHERE a.location_id = b.location_id OR {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 16100
),
reached AS (SELECT id AS root, id FROM nodes UNION SELECT r.root, l.b FROM reached r JOIN links l ON l.a = r.id),
placed AS (SELECT n.*, r.episode FROM nodes n JOIN (SELECT id, min(root) AS episode FROM reached GROUP BY id) r USING (id))
SELECT first(location_id ORDER BY aqi DESC, date, location_id) AS peak_location_id, first(date ORDER BY aqi DESC, date, location_id) AS peak_date,
  max(aqi) AS peak_aqi, min(date) AS start_date, max(date) AS end_date, count(DISTINCT location_id) AS n_monitors, count(*) AS n_monitor_days
FROM placed GROUP BY episode"""

USER_AIR_WARNINGS_SQL = f"""
WITH bad AS (
  SELECT c.name AS city, d.date, max(d.aqi) AS aqi, arg_max(d.level, d.aqi) AS level
  FROM ({aq.DAILY_AQI_SQL}) d JOIN cities c ON c.location_id = CAST(d.location_id AS VARCHAR) WHERE d.aqi > 100 GROUP BY ALL
),
lists AS (SELECT * FROM profile_updates WHERE city IS NULL AND pref_key = 'cities'),
newest AS (
  SELECT l.user_id, b.date, arg_max(l.pref_value, (l.updated_at, l.update_id)) AS value
  FROM lists l JOIN (SELECT DISTINCT date FROM bad) b ON l.updated_at < b.date GROUP BY ALL
),
items AS (
  SELECT user_id, date, unnest(CASE json_type(value) WHEN 'ARRAY' THEN CAST(value AS JSON[]) WHEN 'VARCHAR' THEN [CAST(value AS JSON)] ELSE [] END) AS item
  FROM newest WHERE json_valid(value)
),
wanted AS (SELECT DISTINCT user_id, date, item ->> '$' AS city FROM items WHERE json_type(item) = 'VARCHAR')
SELECT user_id, date, list({{'city': city, 'aqi': aqi, 'level': level}} ORDER BY aqi DESC, city) AS warnings
FROM wanted JOIN bad USING (city, date) GROUP BY user_id, date"""

_INPUTS = [*schemas.WEATHER_VALUE_COLUMNS, "frshtt", *schemas.DAILY_FEATURES]
_LONG = " UNION ALL ".join(f"SELECT '{c}' AS feature, date, TRY_CAST({c} AS DOUBLE) AS v FROM deduplicated" for c in _INPUTS)

INPUT_DRIFT_REPORT_SQL = f"""
WITH deduplicated AS MATERIALIZED ({MERGED_DEDUPE_SQL}),
cells AS MATERIALIZED (SELECT feature, CAST(date AS DATE) AS date, CASE WHEN NOT isnan(v) THEN v END AS v FROM ({_LONG})),
months AS (SELECT DISTINCT feature, date_trunc('month', date) AS month FROM cells WHERE year(date) = 2024),
both_sides AS (
  SELECT m.feature, m.month, c.v, year(c.date) = 2023 AS old
  FROM months m JOIN cells c ON c.feature = m.feature AND (year(c.date) = 2023 OR date_trunc('month', c.date) = m.month)
),
shares AS (
  SELECT feature, month, count(v) FILTER (old) OVER (PARTITION BY feature, month ORDER BY v) / nullif(count(v) FILTER (old) OVER (PARTITION BY feature, month), 0)
    - count(v) FILTER (NOT old) OVER (PARTITION BY feature, month ORDER BY v) / nullif(count(v) FILTER (NOT old) OVER (PARTITION BY feature, month), 0) AS gap
  FROM both_sides WHERE v IS NOT NULL
)
SELECT feature, CAST(month AS DATE) AS month, count(v) FILTER (old) AS n_baseline, count(v) FILTER (NOT old) AS n,
  count(*) FILTER (NOT old AND v IS NULL) / count(*) FILTER (NOT old) AS null_share,
  (SELECT max(abs(gap)) FROM shares s WHERE s.feature = b.feature AND s.month = b.month) AS distance
FROM both_sides b GROUP BY feature, month"""
