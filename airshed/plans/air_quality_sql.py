"""Check SQL (DuckDB dialect) for the reading jobs, used as independent
checks of the Spark plans.  Table names are those of the stored tables.

The statements restate each job's rules directly: regular expressions for
the time text, a cross product with the 24 hours for the grid, window frames
for the trailing means, ``printf`` for decimal rounding of the exact binary
value and ``round_even`` for the index.
"""

from __future__ import annotations

from airshed.functions.aqi import EPA_2018_BANDS, EPA_2024_PM25_BANDS, FEATURE_BANDS, standard_with

UTC_REGEX = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

PARSED_READINGS_CTE = f"""
parsed AS (
  SELECT *, CAST(utc_time AS DATE) AS date, CAST(hour(utc_time) AS INTEGER) AS hour
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(datetime, '{UTC_REGEX}') THEN
        try_cast(concat(regexp_extract(datetime, '{UTC_REGEX}', 1), 'T',
                        regexp_extract(datetime, '{UTC_REGEX}', 2),
                        CASE WHEN regexp_extract(datetime, '{UTC_REGEX}', 3) = '' THEN ':00'
                             ELSE regexp_extract(datetime, '{UTC_REGEX}', 3) END,
                        regexp_extract(datetime, '{UTC_REGEX}', 4),
                        regexp_extract(datetime, '{UTC_REGEX}', 5)) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
      END AS utc_time
    FROM aq_readings
  ) t
  WHERE utc_time IS NOT NULL
)"""


def _grid_cte(mask_negative: bool) -> str:
    value = "CASE WHEN isnan(value) THEN NULL ELSE value END"
    if mask_negative:
        value = "CASE WHEN isnan(value) OR value < 0 THEN NULL ELSE value END"
    return f"""
groups AS (
  SELECT location_id, parameter, date, count(*) AS n, list(DISTINCT hour) AS hours,
         first(location ORDER BY utc_time, sensors_id, location) FILTER (WHERE location IS NOT NULL) AS group_location
  FROM parsed GROUP BY location_id, parameter, date
),
grid AS (
  SELECT p.location_id, p.parameter, p.date, p.hour, p.utc_time, p.sensors_id,
         {value} AS value, g.group_location AS location
  FROM parsed p JOIN groups g USING (location_id, parameter, date)
  WHERE g.n > 1
  UNION ALL
  SELECT g.location_id, g.parameter, g.date, CAST(h.range AS INTEGER) AS hour, NULL::TIMESTAMP AS utc_time,
         NULL::BIGINT AS sensors_id, NULL::DOUBLE AS value, g.group_location AS location
  FROM groups g, range(0, 24) h
  WHERE g.n > 1 AND NOT list_contains(g.hours, CAST(h.range AS INTEGER))
)"""


def _trailing(n: int, m: int, order: str) -> str:
    frame = f"PARTITION BY location_id, parameter, date ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    return (
        f"CASE WHEN count(value) OVER ({frame}) >= {m} THEN "
        f"CAST(sum(CAST(value AS DECIMAL(38,9))) OVER ({frame}) AS DOUBLE) / count(value) OVER ({frame}) END"
    )


FEATURE_ORDER_SQL = "hour, utc_time NULLS FIRST, sensors_id NULLS FIRST, value NULLS FIRST"
ROLLING_ORDER_SQL = "hour, utc_time NULLS FIRST, value NULLS FIRST"

FEATURES_CTE = f"""
means AS (
  SELECT location_id, parameter, date,
         {_trailing(24, 12, FEATURE_ORDER_SQL)} AS m24,
         {_trailing(8, 4, FEATURE_ORDER_SQL)} AS m8,
         {_trailing(1, 1, FEATURE_ORDER_SQL)} AS m1
  FROM grid
),
features AS (
  SELECT location_id, date,
    max(CASE WHEN lower(parameter) = 'pm25' THEN m24 END) AS pm25_24h,
    max(CASE WHEN lower(parameter) = 'pm10' THEN m24 END) AS pm10_24h,
    max(CASE WHEN lower(parameter) = 'so2' THEN m24 END) AS so2_24h,
    max(CASE WHEN lower(parameter) = 'o3' THEN m8 END) AS o3_8h,
    max(CASE WHEN lower(parameter) = 'co' THEN m8 END) AS co_8h,
    max(CASE WHEN lower(parameter) = 'o3' THEN m1 END) AS o3_1h,
    max(CASE WHEN lower(parameter) = 'so2' THEN m1 END) AS so2_1h,
    max(CASE WHEN lower(parameter) = 'no2' THEN m1 END) AS no2_1h
  FROM means GROUP BY location_id, date
)"""

_QUANTISE = {
    "pm25_24h": "printf('%.1f', pm25_24h)::DOUBLE",
    "co_8h": "printf('%.1f', co_8h)::DOUBLE",
    "o3_8h": "printf('%.3f', o3_8h)::DOUBLE",
    "o3_1h": "printf('%.3f', o3_1h)::DOUBLE",
    "pm10_24h": "trunc(pm10_24h)",
    "so2_1h": "trunc(so2_1h)",
    "so2_24h": "trunc(so2_24h)",
    "no2_1h": "trunc(no2_1h)",
}


def band_case(c: str, bands) -> str:
    parts = []
    for lo, hi, ilo, ihi in bands:
        parts.append(
            f"WHEN {c} >= CAST({lo!r} AS DOUBLE) AND {c} <= CAST({hi!r} AS DOUBLE) "
            f"THEN CAST({ihi - ilo} AS DOUBLE) / (CAST({hi!r} AS DOUBLE) - CAST({lo!r} AS DOUBLE)) "
            f"* ({c} - CAST({lo!r} AS DOUBLE)) + CAST({ilo} AS DOUBLE)"
        )
    return f"CAST(round_even(CASE {' '.join(parts)} END, 0) AS INTEGER)"


def scored_cte(bands: dict | None = None) -> str:
    bands = bands or EPA_2018_BANDS
    quantised = ",\n    ".join(f"{expr} AS q_{col}" for col, expr in _QUANTISE.items())
    indices = ",\n    ".join(f"{band_case('q_' + col, bands[b])} AS i_{col}" for col, b in FEATURE_BANDS.items())
    return f"""
quantised AS (
  SELECT *, {quantised} FROM features
),
indexed AS (
  SELECT *, {indices} FROM quantised
),
choices AS (
  SELECT *,
    CASE WHEN o3_1h >= 0.125 THEN i_o3_1h END AS i1,
    (i_so2_1h IS NOT NULL AND so2_1h >= 305 AND i_so2_24h IS NOT NULL AND i_so2_24h > i_so2_1h) AS use_so2_24h
  FROM indexed
),
subs AS (
  SELECT *,
    CASE WHEN i1 IS NOT NULL AND (i_o3_8h IS NULL OR i1 > i_o3_8h) THEN i1 ELSE i_o3_8h END AS o3_aqi,
    CASE WHEN i1 IS NOT NULL AND (i_o3_8h IS NULL OR i1 > i_o3_8h) THEN 'O3_1h'
         WHEN i_o3_8h IS NOT NULL THEN 'O3_8h' END AS o3_name,
    CASE WHEN use_so2_24h THEN i_so2_24h ELSE i_so2_1h END AS so2_aqi,
    CASE WHEN use_so2_24h THEN 'SO2_24h' WHEN i_so2_1h IS NOT NULL THEN 'SO2_1h' END AS so2_name,
    i_pm25_24h AS pm25_aqi, i_pm10_24h AS pm10_aqi, i_co_8h AS co_aqi, i_no2_1h AS no2_aqi
  FROM choices
),
aqi_candidates AS (
  SELECT location_id, date, o3_aqi AS a, 0 AS prio, o3_name AS name FROM subs
  UNION ALL SELECT location_id, date, so2_aqi, 1, so2_name FROM subs
  UNION ALL SELECT location_id, date, pm25_aqi, 2, 'PM2.5_24h' FROM subs
  UNION ALL SELECT location_id, date, pm10_aqi, 3, 'PM10_24h' FROM subs
  UNION ALL SELECT location_id, date, co_aqi, 4, 'CO_8h' FROM subs
  UNION ALL SELECT location_id, date, no2_aqi, 5, 'NO2_1h' FROM subs
),
best AS (
  SELECT location_id, date, arg_min(a, (-a, prio)) AS aqi, arg_min(name, (-a, prio)) AS main_pollutant
  FROM aqi_candidates WHERE a IS NOT NULL GROUP BY location_id, date
),
scored AS (
  SELECT s.*, b.aqi, b.main_pollutant FROM subs s LEFT JOIN best b USING (location_id, date)
)"""


def _level(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} <= 50 THEN 'Good' WHEN {col} <= 100 THEN 'Moderate' "
        f"WHEN {col} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {col} <= 200 THEN 'Unhealthy' "
        f"WHEN {col} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"
    )


BASE = "WITH " + PARSED_READINGS_CTE + "," + _grid_cte(True) + "," + FEATURES_CTE

DAILY_FEATURES_SQL = BASE + "\nSELECT * FROM features"

POLLUTANT_SUB_INDICES_SQL = (
    BASE + "," + scored_cte()
    + "\nSELECT location_id, date, o3_aqi, so2_aqi, pm25_aqi, pm10_aqi, co_aqi, no2_aqi, aqi, main_pollutant FROM scored"
)

DAILY_AQI_SQL = BASE + "," + scored_cte() + f"\nSELECT location_id, date, aqi, main_pollutant, {_level('aqi')} AS level FROM scored"

CUSTOM_STANDARD_AQI_SQL = (
    BASE + "," + scored_cte(standard_with(**{"PM2.5_24h": EPA_2024_PM25_BANDS}))
    + "\nSELECT location_id, date, pm25_aqi, aqi, main_pollutant FROM scored"
)

MONTHLY_LEVEL_COUNTS_SQL = (
    BASE + "," + scored_cte()
    + f"\nSELECT location_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, {_level('aqi')} AS level,"
    " count(*) AS n_days FROM scored GROUP BY ALL"
)

HOURLY_GRID_FILL_SQL = (
    "WITH " + PARSED_READINGS_CTE + "," + _grid_cte(False)
    + "\nSELECT location_id, parameter, date, hour, utc_time, value, location FROM grid"
)

ROLLING_HOURLY_MEANS_SQL = (
    "WITH " + PARSED_READINGS_CTE + "," + _grid_cte(False)
    + f""",
masked AS (SELECT location_id, parameter, date, hour, utc_time, CASE WHEN value >= 0 THEN value END AS value FROM grid)
SELECT location_id, parameter, date,
  CAST(row_number() OVER (PARTITION BY location_id, parameter, date ORDER BY {ROLLING_ORDER_SQL}) AS INTEGER) AS seq,
  hour, value,
  {_trailing(1, 1, ROLLING_ORDER_SQL)} AS mean_1,
  {_trailing(8, 4, ROLLING_ORDER_SQL)} AS mean_8,
  {_trailing(24, 12, ROLLING_ORDER_SQL)} AS mean_24
FROM masked"""
)

READING_TIME_UTC_SQL = (
    "WITH " + PARSED_READINGS_CTE
    + "\nSELECT location_id, sensors_id, parameter, value, datetime, utc_time, date, hour FROM parsed"
)

FILL_STATISTICS_SQL = (
    "WITH " + PARSED_READINGS_CTE + "," + _grid_cte(False)
    + """,
b AS (SELECT location_id, count(*) AS rows_before FROM parsed GROUP BY location_id),
a AS (SELECT location_id, count(*) AS rows_after FROM grid GROUP BY location_id)
SELECT b.location_id, b.rows_before, coalesce(a.rows_after, 0) AS rows_after,
       coalesce(a.rows_after, 0) - b.rows_before AS added
FROM b LEFT JOIN a USING (location_id)"""
)

LOCATION_DATE_GRID_SQL = (
    BASE
    + """
SELECT l.location_id, d.date, f.location_id IS NOT NULL AS has_data,
       f.pm25_24h, f.pm10_24h, f.so2_24h, f.o3_8h, f.co_8h, f.o3_1h, f.so2_1h, f.no2_1h
FROM (SELECT DISTINCT location_id FROM features) l
CROSS JOIN (SELECT DISTINCT date FROM features) d
LEFT JOIN features f ON f.location_id = l.location_id AND f.date = d.date"""
)

LOCAL_REGEX = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

LOCAL_TIMES_CTE = f"""
lt AS (
  SELECT location_id, sensors_id, replace(datetime, ' ', 'T') AS original_datetime FROM aq_readings
),
local_times AS (
  SELECT location_id, sensors_id, original_datetime,
    CASE WHEN regexp_full_match(original_datetime, '{LOCAL_REGEX}') THEN
      try_cast(regexp_extract(original_datetime, '{LOCAL_REGEX}', 1) || ' ' || regexp_extract(original_datetime, '{LOCAL_REGEX}', 2)
               || CASE WHEN regexp_extract(original_datetime, '{LOCAL_REGEX}', 3) = '' THEN ':00'
                       ELSE regexp_extract(original_datetime, '{LOCAL_REGEX}', 3) END AS TIMESTAMP)
    END AS local_time
  FROM lt
)"""

READING_TIME_LOCAL_SQL = "WITH " + LOCAL_TIMES_CTE + """
SELECT location_id, sensors_id, original_datetime, local_time, strftime(local_time, '%Y-%m-%dT%H:%M:%S') AS datetime_str
FROM local_times"""

READING_CALENDAR_SQL = "WITH " + LOCAL_TIMES_CTE + """
SELECT location_id, original_datetime, CAST(local_time AS DATE) AS date, CAST(hour(local_time) AS INTEGER) AS hour,
       CAST(day(local_time) AS INTEGER) AS day, CAST(month(local_time) AS INTEGER) AS month,
       CAST(year(local_time) AS INTEGER) AS year, CAST(isodow(local_time) - 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(local_time) AS INTEGER) AS dayofyear,
       CASE WHEN isodow(local_time) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM local_times"""

AQI_TREND_SQL = (
    BASE + "," + scored_cte()
    + """,
pos AS (
  SELECT location_id, CAST(aqi AS DOUBLE) AS y,
         CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) - 1 AS DOUBLE) AS x
  FROM scored
)
SELECT location_id, count(y) AS n_values, coalesce(regr_slope(y, CASE WHEN y IS NOT NULL THEN x END), 0.0) AS slope
FROM pos GROUP BY location_id"""
)
