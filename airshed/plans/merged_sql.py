"""Check SQL (DuckDB dialect) for the merged table and station series jobs."""

from __future__ import annotations

from airshed.plans import air_quality_sql as aq
from airshed.plans import sites_sql as st

WEATHER_COLS = st.WEATHER_COLUMNS_SQL
FEATURE_COLS = "pm25_24h, pm10_24h, so2_24h, o3_8h, co_8h, o3_1h, so2_1h, no2_1h"
SUB_COLS = "o3_aqi, so2_aqi, pm25_aqi, pm10_aqi, co_aqi, no2_aqi"

MERGED_CTE = (
    aq.BASE + "," + aq.scored_cte() + "," + st.STATION_POSITIONS_CTE + "," + st.CANDIDATES_CTE + "," + st._pairs("positions", 8050.0, 10)
    + f""",
merged AS (
  SELECT {', '.join('w.' + c.strip() for c in WEATHER_COLS.split(','))}, p.location_id,
         {', '.join('s.' + c.strip() for c in FEATURE_COLS.split(','))}, s.aqi, s.main_pollutant,
         {', '.join('s.' + c.strip() for c in SUB_COLS.split(','))}
  FROM weather_days w JOIN pairs p ON p.station_id = w.station_id
  JOIN scored s ON s.location_id = p.location_id AND s.date = w.date
)"""
)

WEATHER_AQ_MERGE_SQL = MERGED_CTE + "\nSELECT * FROM merged"

_ALL = [c.strip() for c in (WEATHER_COLS + ", location_id, " + FEATURE_COLS + ", aqi, main_pollutant, " + SUB_COLS).split(",")]
_STRINGS = {"station_id", "name", "frshtt", "main_pollutant"}
_INTS = {"aqi", "o3_aqi", "so2_aqi", "pm25_aqi", "pm10_aqi", "co_aqi", "no2_aqi", "location_id"}


def _default(c: str) -> str:
    if c in _STRINGS:
        return "''"
    if c == "date":
        return "DATE '1970-01-01'"
    if c in _INTS:
        return "0"
    return "0.0"


_REST = [c for c in _ALL if c not in ("station_id", "date", "location_id")]
_NULLS = " + ".join(f"({c} IS NULL)::INT" for c in _ALL)
_RANK = "[" + ", ".join([f"({_NULLS})::DOUBLE", "location_id::DOUBLE"]) + "]"
_TIE = ", ".join(f"({c} IS NOT NULL)::INT, coalesce({c}, {_default(c)})" for c in _REST)
DEDUPED_COLS = [c.strip() for c in (WEATHER_COLS + ", location_id, " + FEATURE_COLS + ", aqi, main_pollutant").split(",")]

DEDUPE_CTE = MERGED_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY ({_NULLS}), location_id, {_TIE}) AS _rk FROM merged
),
deduped AS (
  SELECT station_id, date,
    {', '.join(f"arg_min({c}, _rk) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in DEDUPED_COLS if c not in ('station_id', 'date'))}
  FROM ranked GROUP BY station_id, date
)"""

MERGED_DEDUPE_SQL = DEDUPE_CTE + f"\nSELECT {', '.join(DEDUPED_COLS)} FROM deduped"

STATION_HISTORY_WINDOW_SQL = MERGED_CTE + """
SELECT station_id, date, location_id, temp, wdsp, pm25_24h, aqi FROM merged
WHERE date BETWEEN DATE '2024-06-30' - INTERVAL 13 DAY AND DATE '2024-06-30'"""

PANEL_SERIES_SQL = MERGED_CTE + """
SELECT station_id AS item_id, date AS timestamp, CAST(aqi AS DOUBLE) AS target, latitude, longitude, elevation,
       temp, dewp, slp, stp, visib, wdsp, mxspd, gust, temp_max, temp_min, prcp, sndp,
       CASE WHEN regexp_full_match(frshtt, '\\d+') THEN try_cast(frshtt AS DOUBLE) END AS frshtt,
       pm25_24h, pm10_24h, so2_24h, o3_8h, co_8h, o3_1h, so2_1h, no2_1h
FROM merged"""

HOLDOUT_SPLIT_SQL = DEDUPE_CTE + """
SELECT station_id AS item_id, date AS timestamp,
       date < max(date) OVER (PARTITION BY station_id) AS in_train, TRUE AS in_eval
FROM deduped WHERE aqi IS NOT NULL"""

BACKTEST_WINDOWS_SQL = MERGED_CTE + """,
s AS (
  SELECT DISTINCT station_id, date FROM merged WHERE aqi IS NOT NULL
),
r AS (
  SELECT station_id, date, row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM s
)
SELECT a.station_id, CAST(3 - a.rn AS INTEGER) AS fold, b.date AS train_end, a.date AS valid_date
FROM r a JOIN r b ON a.station_id = b.station_id AND b.rn = a.rn + 1
WHERE a.rn <= 2 AND a.n >= 3"""

FORECAST_ORIGIN_SQL = DEDUPE_CTE + """,
last AS (SELECT station_id, max(date) AS last_date FROM deduped WHERE aqi IS NOT NULL GROUP BY station_id)
SELECT min(last_date) AS origin_date, min(last_date) + INTERVAL 1 DAY AS forecast_date, count(*) AS n_items FROM last"""

LAGGED_COVARIATES_SQL = DEDUPE_CTE + """
SELECT station_id, date,
  lag(temp) OVER w AS temp_prev_row, lag(wdsp) OVER w AS wdsp_prev_row, lag(pm25_24h) OVER w AS pm25_24h_prev_row,
  CASE WHEN lag(date) OVER w = date - INTERVAL 1 DAY THEN lag(temp) OVER w END AS temp_prev_day,
  CASE WHEN lag(date) OVER w = date - INTERVAL 1 DAY THEN lag(wdsp) OVER w END AS wdsp_prev_day,
  CASE WHEN lag(date) OVER w = date - INTERVAL 1 DAY THEN lag(pm25_24h) OVER w END AS pm25_24h_prev_day
FROM deduped WINDOW w AS (PARTITION BY station_id ORDER BY date)"""

CONTEXT_WINDOW_SQL = DEDUPE_CTE + """,
inside AS (SELECT * FROM deduped WHERE date >= DATE '2024-06-17' AND date <= DATE '2024-06-30'),
days14 AS (
  SELECT k.station_id, CAST(d.generate_series AS DATE) AS date
  FROM (SELECT DISTINCT station_id FROM inside) k, generate_series(DATE '2024-06-17', DATE '2024-06-30', INTERVAL 1 DAY) d
),
statics AS (
  SELECT station_id,
    arg_min(latitude, date) FILTER (WHERE latitude IS NOT NULL) AS latitude,
    arg_min(longitude, date) FILTER (WHERE longitude IS NOT NULL) AS longitude,
    arg_min(elevation, date) FILTER (WHERE elevation IS NOT NULL) AS elevation
  FROM inside GROUP BY station_id
)
SELECT g.station_id, g.date, s.latitude, s.longitude, s.elevation, i.temp, i.wdsp, i.pm25_24h, i.aqi
FROM days14 g LEFT JOIN inside i USING (station_id, date) LEFT JOIN statics s USING (station_id)"""

SERIES_GAP_FILL_SQL = CONTEXT_WINDOW_SQL.replace(
    "SELECT g.station_id, g.date, s.latitude, s.longitude, s.elevation, i.temp, i.wdsp, i.pm25_24h, i.aqi\n"
    "FROM days14 g LEFT JOIN inside i USING (station_id, date) LEFT JOIN statics s USING (station_id)",
    """, cw AS (
  SELECT g.station_id, g.date, i.temp, i.wdsp, i.pm25_24h, CAST(i.aqi AS DOUBLE) AS aqi
  FROM days14 g LEFT JOIN inside i USING (station_id, date)
)
SELECT station_id, date,
  coalesce(last_value(temp IGNORE NULLS) OVER f, first_value(temp IGNORE NULLS) OVER b) AS temp,
  coalesce(last_value(wdsp IGNORE NULLS) OVER f, first_value(wdsp IGNORE NULLS) OVER b) AS wdsp,
  coalesce(last_value(pm25_24h IGNORE NULLS) OVER f, first_value(pm25_24h IGNORE NULLS) OVER b) AS pm25_24h,
  coalesce(last_value(aqi IGNORE NULLS) OVER f, first_value(aqi IGNORE NULLS) OVER b) AS aqi
FROM cw
WINDOW f AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       b AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)""",
)

FUTURE_COVARIATES_SQL = DEDUPE_CTE + """,
last AS (
  SELECT station_id, arg_max(struct_pack(temp, wdsp, pm25_24h, latitude, longitude), date) AS r
  FROM deduped WHERE date < DATE '2024-07-01' GROUP BY station_id
)
SELECT station_id AS item_id, CAST(d.generate_series AS DATE) AS timestamp, NULL::DOUBLE AS target,
       r.temp, r.wdsp, r.pm25_24h, r.latitude, r.longitude
FROM last, generate_series(DATE '2024-07-01', DATE '2024-07-03', INTERVAL 1 DAY) d"""

BASELINE_SCORES_CTE = DEDUPE_CTE + """,
truth AS (SELECT station_id, date, CAST(aqi AS DOUBLE) AS target, temp, wdsp FROM deduped WHERE aqi IS NOT NULL),
preds AS (
  SELECT 'persistence' AS model, t.target, p.target AS prediction
  FROM truth t JOIN truth p ON p.station_id = t.station_id AND p.date = t.date - INTERVAL 1 DAY
  UNION ALL
  SELECT 'heuristic', target,
    least(greatest(75.0 + (coalesce(temp, 25.0) - 20.0) - coalesce(wdsp, 5.0) / 2.0
          + 15.0 * sin(2 * pi() * (dayofyear(date) - 172) / 365.0), 0.0), 500.0)
  FROM truth
),
scores AS (
  SELECT model, count(*) AS n, sqrt(avg((prediction - target) * (prediction - target))) AS rmse,
         avg(abs(prediction - target)) AS mae, avg((prediction - target) * (prediction - target)) AS mse
  FROM preds GROUP BY model
)"""

BASELINE_FORECAST_SCORES_SQL = BASELINE_SCORES_CTE + "\nSELECT model, n, rmse, mae, mse FROM scores"

MODEL_LEADERBOARD_SQL = BASELINE_SCORES_CTE + """,
board AS (SELECT 'aqi' AS target, model, rmse, CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank FROM scores)
SELECT target, model, rmse, rank, rank = 1 AS is_best, (SELECT model FROM board WHERE rank = 1) AS best_model FROM board"""

FORECAST_INPUT_FRAME_SQL = CONTEXT_WINDOW_SQL.replace(
    "SELECT g.station_id, g.date, s.latitude, s.longitude, s.elevation, i.temp, i.wdsp, i.pm25_24h, i.aqi\n"
    "FROM days14 g LEFT JOIN inside i USING (station_id, date) LEFT JOIN statics s USING (station_id)",
    """, hist AS (
  SELECT g.station_id AS item_id, g.date AS timestamp, CAST(i.aqi AS DOUBLE) AS target, i.temp, i.wdsp, i.pm25_24h,
         FALSE AS is_future
  FROM days14 g LEFT JOIN inside i USING (station_id, date)
),
last AS (
  SELECT station_id, arg_max(struct_pack(temp, wdsp, pm25_24h), date) AS r
  FROM deduped WHERE date < DATE '2024-07-01' GROUP BY station_id
)
SELECT * FROM hist
UNION ALL
SELECT l.station_id, CAST(d.generate_series AS DATE), NULL::DOUBLE, l.r.temp, l.r.wdsp, l.r.pm25_24h, TRUE
FROM last l, generate_series(DATE '2024-07-01', DATE '2024-07-03', INTERVAL 1 DAY) d
WHERE l.station_id IN (SELECT item_id FROM hist)""",
)
