"""Quality rules, summaries, agreement of monitors, revisions and bulletins: against DuckDB, and their laws on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import adjusted, agreement, bulletin, hourly, quality, revisions, summaries, user_warnings
from airshed.plans import air_quality, monitoring, monitoring_sql

PAIRS = {
    "readings_quality_report": (monitoring.readings_quality_report, monitoring_sql.READINGS_QUALITY_REPORT_SQL),
    "reading_summaries": (monitoring.reading_summaries, monitoring_sql.READING_SUMMARIES_SQL),
    "monitor_agreement": (monitoring.monitor_agreement, monitoring_sql.MONITOR_AGREEMENT_SQL),
    "aqi_revisions": (monitoring.aqi_revisions, monitoring_sql.AQI_REVISIONS_SQL),
    "city_daily_bulletin": (monitoring.city_daily_bulletin, monitoring_sql.CITY_DAILY_BULLETIN_SQL),
    "input_drift_report": (monitoring.input_drift_report, monitoring_sql.INPUT_DRIFT_REPORT_SQL),
    "pollution_episodes": (monitoring.pollution_episodes, monitoring_sql.POLLUTION_EPISODES_SQL),
    "user_air_warnings": (monitoring.user_air_warnings, monitoring_sql.USER_AIR_WARNINGS_SQL),
    "smoke_aware_aqi": (air_quality.smoke_aware_aqi, monitoring_sql.SMOKE_AWARE_AQI_SQL),
}


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_equals_duckdb(spark, request, name, folder):
    job, sql = PAIRS[name]
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def readings(spark, rows):
    """Made-up readings: (monitor, time, parameter, unit, value, file, landed)."""
    full = [(m, 1, "here", t, 1.0, 2.0, p, u, v, f, landed) for m, t, p, u, v, f, landed in rows]
    names = ["location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value", "file_name", "landed_at"]
    kinds = {f.name: f.dataType.simpleString() for f in schemas.READINGS.fields}
    return spark.createDataFrame(full, ", ".join(f"{n} {kinds[n]}" for n in names)).select(*schemas.READINGS.names)


EARLY, LATE = dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1)


def test_a_reading_is_set_aside_once_with_all_its_reasons(spark):
    rows = readings(spark, [
        (1, "2024-01-01T01:00:00Z", "PM25", "µg/m³", 3.0, "a", EARLY), (1, "2024-01-01T01:00:00Z", "PM25", "µg/m³", 3.0, "a", LATE),
        (9, "Na", "o3", "ppb", -1.0, "b", EARLY), (1, None, "bc", "?", float("nan"), "c", EARLY), (1, None, "bc", "?", float("nan"), "c", LATE),
    ])
    monitors = spark.createDataFrame([(1,)], "location_id long")
    got = {r.file_name: (r.copies, r.landed_at, r.reasons) for r in quality.judged(rows, monitors).collect()}
    assert got == {
        "a": (2, EARLY, []), "b": (1, EARLY, ["bad_time", "negative", "wrong_unit", "unknown_monitor"]), "c": (2, EARLY, ["bad_time", "no_value"]),
    }


def test_written_tables_hold_each_original_once(spark, odd_dir, scratch):
    rows = monitoring.sort_out_readings(spark, odd_dir, f"{scratch}/readings")
    accepted, aside = rows.filter("accepted"), rows.filter("NOT accepted")
    assert accepted.filter("size(reasons) > 0").count() == 0 and aside.filter("size(reasons) = 0").count() == 0
    columns = [c for c in schemas.READINGS.names if c != "landed_at"]
    original = spark.read.schema(schemas.READINGS).parquet(f"{odd_dir}/aq_readings.parquet")
    assert rows.count() == rows.select(columns).distinct().count() == original.select(columns).distinct().count()


def test_spread_of_large_values_keeps_its_digits(spark):
    rows = [(1, f"2024-01-01T{h:02d}:00:00Z", "co", "ppm", 1e9 + h % 2, "f", EARLY) for h in range(24)]
    day = summaries.summaries(readings(spark, rows)).filter("period = 'day'").first()
    assert (day.n, day.median, day.coverage) == (24, 1e9 + 0.5, 1.0) and abs(day.sd - (6 / 23) ** 0.5) < 1e-9


def test_flat_series_have_no_correlation(spark):
    rows = [(m, f"2024-01-01T{h:02d}:00:00Z", "o3", "ppm", 5.0 if m == 1 else float(h), "f", EARLY) for m in (1, 2, 3) for h in range(5)]
    sites = spark.createDataFrame([(1, 0.0, 179.999, False), (2, 0.0, -179.999, False), (3, 0.0, 180.0, True)], "location_id long, latitude double, longitude double, is_mobile boolean")
    got = agreement.compared(readings(spark, rows), sites).collect()
    assert [(r.location_a, r.location_b, r.n_hours, r.mean_difference, r.correlation) for r in got] == [(1, 2, 5, 3.0, None)]


def test_late_files_revise_only_their_day(spark):
    def day(d, value, landed):
        return [(1, f"2024-01-0{d}T{h:02d}:30:00Z", "pm25", "µg/m³", value, f"{d}-{landed}", landed) for h in range(24)]

    rows = day(1, 10.0, EARLY) + day(2, 10.0, EARLY) + day(2, 200.0, LATE) + day(3, 10.0, LATE)
    got = {r.date.day: (r.first_aqi, r.final_aqi, r.status) for r in revisions.revisions(readings(spark, rows)).collect()}
    assert got[1] == (42, 42, "same") and got[2][0] == 42 and got[2][2] == "revised" and got[3] == (None, 42, "missing")


def test_days_without_late_files_are_scored_once(spark, monkeypatch):
    rows = [(1, f"2024-01-0{d}T{h:02d}:30:00Z", "pm25", "µg/m³", 10.0, f"{d}-{h}", LATE if (d, h) == (2, 5) else EARLY) for d in (1, 2) for h in range(6)]
    scored, fill = [], hourly.fill_missing_hours
    monkeypatch.setattr(hourly, "fill_missing_hours", lambda parsed, **more: scored.append(parsed.count()) or fill(parsed, **more))
    assert revisions.revisions(readings(spark, rows)).count() == 2
    assert scored == [6 + 5 + 6]


def test_levels_follow_the_clients_scale(spark):
    scale = spark.createDataFrame([(100, "bad", "stay in"), (10, "fine", None)], "aqi_from long, level string, advice string")
    rows = spark.createDataFrame([(5,), (10,), (99,), (100,), (900,)], "aqi int")
    assert [r.level for r in bulletin.with_levels(rows, scale).orderBy("aqi").collect()] == [None, "fine", "fine", "bad", "bad"]
    assert bulletin.with_levels(rows, scale.limit(0)).filter(F.col("level").isNull()).count() == 5


def test_weather_adjusted_change_recovers_the_planted_effect(spark):
    """Made-up years: warmer and 12 points better once that is taken out; one monitor has the same weather every day of a year."""
    rng = np.random.default_rng(1)
    days = [dt.date(y, 1, 1) + dt.timedelta(i) for y in (2023, 2024) for i in range(0, 360, 9)]
    weather, scored = [], []
    for d in days:
        later, season = d.year == 2024, np.sin(2 * np.pi * (d.timetuple().tm_yday - 172) / 365)
        temp, wdsp = float(50 + 10 * later + rng.normal(0, 8)), float(abs(rng.normal(8, 3)))
        weather += [("near", d, temp, wdsp)] * 2 + [("far", d, 9999.9, 1.0), ("flat", d, 60.0 + later, 5.0)]
        value = float(100 + 2 * temp - 3 * wdsp + 7 * season - 12 * later)
        scored += [(1, d, value, value), (2, d, value, None), (3, d, value, None), (4, d, value, None)]
    days_table = spark.createDataFrame(weather, "station_id string, date date, temp double, wdsp double")
    bridge = spark.createDataFrame([("near", 1, 5.0), ("far", 1, 9.0), ("far", 2, 1.0), ("flat", 3, 1.0)], "station_id string, location_id long, distance_m double")
    scores = spark.createDataFrame(scored, "location_id long, date date, aqi double, o3_aqi double")
    got = {(r.location_id, r.index_name): r for r in adjusted.adjusted_change(scores, days_table, bridge, ["aqi", "o3_aqi"], (2023, 2024)).collect()}
    assert set(got) == {(1, "aqi"), (1, "o3_aqi"), (3, "aqi")}
    assert got[1, "aqi"].adjusted_change == pytest.approx(-12, abs=1e-6) and got[1, "aqi"].raw_change > -5
    assert (got[1, "aqi"].n_2023, got[1, "aqi"].n_2024) == (40, 40)
    assert got[3, "aqi"].adjusted_change is None


def test_summaries_move_counts_once_for_all_periods(spark, odd_dir):
    plan = monitoring.reading_summaries(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one merges repeated readings, one serves every period


def test_user_warnings_find_unhealthy_days_once(spark, scratch):
    spark.sql("SELECT 7L AS location_id, DATE'2024-03-02' AS date, 160 AS aqi, 'Unhealthy' AS level").write.parquet(f"{scratch}/scored")
    daily = spark.read.parquet(f"{scratch}/scored")
    cities = spark.sql("SELECT 'Rivertown' AS name, '7' AS location_id")
    updates = spark.sql("""SELECT 1L AS update_id, 'u1' AS user_id, CAST(NULL AS string) AS city, 'cities' AS pref_key,
        '["Rivertown"]' AS pref_value, TIMESTAMP'2024-03-01 08:00:00' AS updated_at""")  # made up for the test
    found = user_warnings.user_warnings(updates, cities, daily)
    assert not [f for f in found.inputFiles() if "/scored/" in f]
    assert [(r.user_id, str(r.date), [tuple(w) for w in r.warnings]) for r in found.collect()] == [("u1", "2024-03-02", [("Rivertown", 160, "Unhealthy")])]
