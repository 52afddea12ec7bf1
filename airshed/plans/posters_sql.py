"""Check SQL (DuckDB dialect) for the request, label and prompt jobs."""

from __future__ import annotations


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _level(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c} <= 50 THEN 'Good' WHEN {c} <= 100 THEN 'Moderate' "
        f"WHEN {c} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {c} <= 200 THEN 'Unhealthy' "
        f"WHEN {c} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"
    )


FORECAST_REQUEST_CHECK_SQL = f"""
WITH r AS (
  SELECT *, trim(date) AS d, {_strip('city_id')} AS k FROM forecast_requests
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(d, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(d, '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(d, '\\d{{8}}') THEN try_strptime(d, '%Y%m%d')::DATE END AS date_parsed
  FROM r
)
SELECT p.request_id, p.date_parsed,
       CASE WHEN p.date_parsed IS NULL THEN 'bad_date' WHEN c.id IS NULL THEN 'unknown_city' ELSE 'ok' END AS status,
       c.name AS city_name, c.latitude, c.longitude
FROM p LEFT JOIN cities c ON c.id = p.k"""

POLLUTANT_ESTIMATES_SQL = """
WITH r AS (
  SELECT request_id, CASE WHEN aqi IS NULL OR isnan(aqi) THEN NULL ELSE CAST(round_even(aqi, 0) AS INTEGER) END AS aqi_int
  FROM poster_requests
)
SELECT request_id, aqi_int,
  printf('%.1f', aqi_int * CAST(0.4 AS DOUBLE))::DOUBLE AS pm25, printf('%.1f', aqi_int * CAST(0.8 AS DOUBLE))::DOUBLE AS pm10,
  printf('%.1f', aqi_int * CAST(0.3 AS DOUBLE))::DOUBLE AS o3, printf('%.1f', aqi_int * CAST(0.2 AS DOUBLE))::DOUBLE AS no2,
  printf('%.1f', aqi_int * CAST(0.1 AS DOUBLE))::DOUBLE AS so2, printf('%.1f', aqi_int * CAST(0.01 AS DOUBLE))::DOUBLE AS co
FROM r"""

HEALTH_ADVISORY_SQL = f"""
SELECT request_id, {_level('aqi')} AS level,
  CASE WHEN aqi IS NULL OR isnan(aqi) THEN NULL WHEN aqi <= 50 THEN '0,153,102' WHEN aqi <= 100 THEN '255,222,51'
       WHEN aqi <= 150 THEN '255,153,51' WHEN aqi <= 200 THEN '204,0,51' WHEN aqi <= 300 THEN '102,0,153' ELSE '126,0,35' END AS rgb,
  CASE WHEN aqi IS NULL OR isnan(aqi) THEN NULL WHEN aqi <= 50 THEN 'success' WHEN aqi <= 100 THEN 'info'
       WHEN aqi <= 150 THEN 'warning' ELSE 'error' END AS alert
FROM poster_requests"""

AQI_CATEGORY_LABELS_SQL = """
SELECT request_id, aqi,
  CASE WHEN aqi IS NULL OR isnan(aqi) THEN NULL
       WHEN aqi BETWEEN 0 AND 50 THEN '优' WHEN aqi BETWEEN 51 AND 100 THEN '良'
       WHEN aqi BETWEEN 101 AND 150 THEN '轻度污染' WHEN aqi BETWEEN 151 AND 200 THEN '中度污染'
       WHEN aqi BETWEEN 201 AND 300 THEN '重度污染' WHEN aqi BETWEEN 301 AND 500 THEN '危险' ELSE '超标' END AS label,
  CASE WHEN aqi IS NULL OR isnan(aqi) THEN NULL
       WHEN aqi BETWEEN 0 AND 50 THEN 1 WHEN aqi BETWEEN 51 AND 100 THEN 2 WHEN aqi BETWEEN 101 AND 150 THEN 3
       WHEN aqi BETWEEN 151 AND 200 THEN 4 WHEN aqi BETWEEN 201 AND 300 THEN 5 WHEN aqi BETWEEN 301 AND 500 THEN 6 END AS level_no
FROM poster_requests"""

SEASON_MOOD_SQL = """
SELECT request_id,
  CASE WHEN aqi IS NULL OR isnan(aqi) THEN NULL ELSE
    CASE WHEN month(requested_at) IN (3, 4, 5) THEN '春日' WHEN month(requested_at) IN (6, 7, 8) THEN '夏日'
         WHEN month(requested_at) IN (9, 10, 11) THEN '秋日' ELSE '冬日' END
    || '·' ||
    CASE WHEN aqi <= 50 THEN '呼吸自由日' WHEN aqi <= 100 THEN '散步时光' WHEN aqi <= 150 THEN '口罩出行日'
         WHEN aqi <= 200 THEN '注意呼吸健康' WHEN aqi <= 300 THEN '健康守护日' ELSE '避免外出' END
  END AS label
FROM poster_requests"""

SCENE_PROMPTS_SQL = f"""
WITH r AS (
  SELECT request_id, {_strip('city')} AS c, {_level('aqi')} AS level FROM poster_requests
  WHERE aqi IS NOT NULL AND NOT isnan(aqi)
)
SELECT request_id,
  'photo of famous landmark in ' || c || ', ' ||
    CASE WHEN level IN ('Good', 'Moderate') THEN 'clear sky' WHEN level = 'Unhealthy for Sensitive Groups' THEN 'slight haze'
         WHEN level = 'Unhealthy' THEN 'hazy' ELSE 'smoggy' END || ', cityscape, no text' AS prompt,
  CASE WHEN level IN ('Good', 'Moderate') THEN 'smog, haze, pollution, ' WHEN level = 'Unhealthy for Sensitive Groups' THEN 'heavy pollution, '
       WHEN level = 'Unhealthy' THEN '' ELSE 'clear sky, ' END || 'no landmarks, text, words, letters, numbers, watermark' AS negative_prompt
FROM r WHERE c IS NOT NULL AND c <> ''"""

PROFILE_HISTORY_SQL = """
SELECT user_id, count(*) AS n_entries, min(requested_at) AS first_at, max(requested_at) AS last_at,
       list({'at': requested_at, 'type': 'poster', 'city': city, 'request_id': request_id} ORDER BY requested_at, request_id) AS history
FROM poster_requests WHERE user_id IS NOT NULL GROUP BY user_id"""

PROFILE_SNAPSHOT_CTE = """
winners AS (
  SELECT user_id, pref_key, arg_max(pref_value, (updated_at, update_id)) AS pref_value
  FROM profile_updates WHERE city IS NULL GROUP BY user_id, pref_key
),
general AS (
  SELECT user_id, map_from_entries(list({'key': pref_key, 'value': pref_value})) AS preferences
  FROM winners GROUP BY user_id
),
snapshot AS (
  SELECT u.user_id, coalesce(g.preferences, MAP {}::MAP(VARCHAR, VARCHAR)) AS preferences, u.n_updates
  FROM (SELECT user_id, count(*) AS n_updates FROM profile_updates GROUP BY user_id) u
  LEFT JOIN general g USING (user_id)
)"""

PROFILE_SNAPSHOT_SQL = "WITH " + PROFILE_SNAPSHOT_CTE + "\nSELECT user_id, preferences, n_updates FROM snapshot"

POSTER_REQUEST_PROFILES_SQL = "WITH " + PROFILE_SNAPSHOT_CTE + """
SELECT r.request_id, r.user_id, s.user_id IS NOT NULL AS has_profile,
       coalesce(s.preferences, MAP {}::MAP(VARCHAR, VARCHAR)) AS preferences
FROM poster_requests r LEFT JOIN snapshot s ON s.user_id = r.user_id"""

CITY_PREFERENCES_SQL = "WITH " + PROFILE_SNAPSHOT_CTE + """,
city_winners AS (
  SELECT user_id, city, pref_key, arg_max(pref_value, (updated_at, update_id)) AS pref_value
  FROM profile_updates WHERE city IS NOT NULL GROUP BY user_id, city, pref_key
),
city_maps AS (
  SELECT user_id, city, map_from_entries(list({'key': pref_key, 'value': pref_value})) AS city_map
  FROM city_winners GROUP BY user_id, city
)
SELECT c.user_id, c.city,
  map_concat(
    map_from_entries(list_filter(map_entries(coalesce(s.preferences, MAP {}::MAP(VARCHAR, VARCHAR))),
                                 lambda e: e.key <> 'cities' AND NOT list_contains(map_keys(c.city_map), e.key))),
    c.city_map) AS effective
FROM city_maps c LEFT JOIN snapshot s USING (user_id)"""

THEME_SUGGESTIONS_SQL = CITY_PREFERENCES_SQL.replace(
    ")\nSELECT c.user_id, c.city,\n  map_concat(", "),\neffective AS (\nSELECT c.user_id, c.city,\n  map_concat(", 1
) + f"""
),
req AS (
  SELECT r.request_id, r.user_id, r.theme, r.requested_at, {_strip('r.city')} AS city_clean FROM poster_requests r
),
j AS (
  SELECT q.*, s.user_id IS NOT NULL AS has_profile, coalesce(e.effective, s.preferences) AS prefs
  FROM req q LEFT JOIN effective e ON e.user_id = q.user_id AND e.city = q.city_clean
  LEFT JOIN snapshot s ON s.user_id = q.user_id
),
raw AS (
  SELECT *, CASE WHEN has_profile THEN map_extract(prefs, 'preferred_themes')[1] END AS rt FROM j
),
decoded AS (
  SELECT *,
    CASE WHEN json_valid(rt) AND json_type(rt) = 'ARRAY' THEN from_json(rt, '["VARCHAR"]') END AS lst,
    CASE WHEN json_valid(rt) AND json_type(rt) = 'VARCHAR' THEN rt->>'$' END AS txt
  FROM raw
)
SELECT request_id,
  coalesce(
    CASE WHEN theme IS NOT NULL AND theme <> '' THEN theme END,
    CASE WHEN len(lst) > 0 THEN lst[(day(requested_at) % len(lst)) + 1] END,
    txt,
    CASE WHEN month(requested_at) IN (3, 4, 5) THEN CASE WHEN has_profile THEN 'Spring Bloom' ELSE 'Spring Day' END
         WHEN month(requested_at) IN (6, 7, 8) THEN 'Summer Day'
         WHEN month(requested_at) IN (9, 10, 11) THEN 'Autumn Colors' ELSE 'Winter Scene' END
  ) AS theme
FROM decoded"""

_THEMED = THEME_SUGGESTIONS_SQL.replace(
    "SELECT r.request_id, r.user_id, r.theme, r.requested_at,", "SELECT r.request_id, r.user_id, r.theme, r.requested_at, r.aqi,", 1
).replace("\nSELECT request_id,\n  coalesce(", ",\nthemed AS (\nSELECT request_id, aqi, city_clean, prefs,\n  coalesce(", 1)

BASE_PROMPTS_SQL = _THEMED + f"""
),
leveled AS (
  SELECT *, {_level('aqi')} AS level FROM themed
  WHERE city_clean IS NOT NULL AND city_clean <> '' AND aqi IS NOT NULL AND NOT isnan(aqi)
)
SELECT request_id,
  printf('Poster of %s, theme %s, air quality index %.1f (%s).', city_clean, theme, aqi, level) || ' ' ||
  CASE level WHEN 'Good' THEN 'Clear bright sky.' WHEN 'Moderate' THEN 'Faint haze, soft light.'
             WHEN 'Unhealthy for Sensitive Groups' THEN 'Grey-blue haze.' WHEN 'Unhealthy' THEN 'Grey smog, muted colours.'
             WHEN 'Very Unhealthy' THEN 'Thick brown smog, dim light.' ELSE 'Dark heavy smog.' END AS prompt
FROM leveled"""


def _decoded(key: str) -> str:
    v = f"map_extract(prefs, '{key}')[1]"
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN NOT json_valid({v}) THEN {v} "
        f"WHEN json_type({v}) = 'ARRAY' THEN coalesce(list_aggr(from_json({v}, '[\"VARCHAR\"]'), 'string_agg', ', '), '') "
        f"WHEN json_type({v}) = 'VARCHAR' THEN {v}->>'$' ELSE {v} END"
    )


_SENTENCES = [
    ("preferred_art_style", "The image should be in ", " style."),
    ("preferred_colors", "Use a color palette featuring ", "."),
    ("preferred_time_of_day", "The scene should depict ", "."),
    ("preferred_weather", "Include ", " weather elements if appropriate for the AQI."),
    ("preferred_landmarks", "Include recognizable landmarks such as ", " if appropriate."),
]


def _sentence(key: str, head: str, tail: str) -> str:
    text = f"'{head}' || ({_decoded(key)}) || '{tail}'"
    cond = f"map_extract(prefs, '{key}')[1] IS NOT NULL"
    if key == "preferred_weather":
        cond += " AND NOT contains(lower(base), 'rainy')"
    return f"CASE WHEN {cond} THEN {text} END"


_PROMPTED = BASE_PROMPTS_SQL.replace(
    "SELECT request_id,\n  printf('Poster of", "SELECT request_id, prefs,\n  printf('Poster of", 1
).replace("END AS prompt\nFROM leveled", "END AS base\nFROM leveled", 1)

PERSONALISED_PROMPTS_SQL = "WITH bp AS (\n" + _PROMPTED + f"""
),
lines AS (
  SELECT request_id, base, concat_ws(' ', {', '.join(_sentence(*x) for x in _SENTENCES)}) AS line FROM bp
)
SELECT request_id, CASE WHEN line = '' THEN base ELSE base || chr(10) || line END AS prompt FROM lines"""

_OK = f"({_strip('r.city')} IS NOT NULL AND {_strip('r.city')} <> '' AND r.aqi IS NOT NULL AND NOT isnan(r.aqi))"

POSTER_PROMPT_BATCH_SQL = f"""
WITH pp AS (
{PERSONALISED_PROMPTS_SQL}
),
th AS (
{THEME_SUGGESTIONS_SQL}
)
SELECT r.request_id, CASE WHEN {_OK} THEN 'ok' ELSE 'invalid' END AS status, {_strip('r.city')} AS city_clean,
       CASE WHEN {_OK} THEN th.theme END AS theme, CASE WHEN {_OK} THEN {_level('r.aqi')} END AS level, pp.prompt
FROM poster_requests r LEFT JOIN th ON th.request_id = r.request_id LEFT JOIN pp ON pp.request_id = r.request_id"""
