"""Small exact cases for the scoring rules, time parsing, grid, windows and series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import aqi as aqi_fn
from airshed.functions import levels, timeparse
from airshed.operators import features, hourly, merge, readings, series, spatial

FEATURE_SCHEMA = "location_id bigint, date date, " + ", ".join(f"{c} double" for c in schemas.DAILY_FEATURES)


def score(spark, **feats):
    row = [1, dt.date(2024, 1, 1)] + [feats.get(c) for c in schemas.DAILY_FEATURES]
    df = spark.createDataFrame([tuple(row)], FEATURE_SCHEMA)
    return aqi_fn.score_features(df).first()


def test_demo_concentrations(spark):
    r = score(spark, pm25_24h=35.9, pm10_24h=155.0, o3_8h=0.078, o3_1h=0.162, co_8h=8.4, so2_1h=140.0, no2_1h=56.0)
    assert (r.pm25_aqi, r.pm10_aqi, r.o3_aqi, r.co_aqi, r.so2_aqi, r.no2_aqi) == (102, 101, 147, 90, 130, 53)
    assert (r.aqi, r.main_pollutant) == (147, "O3_1h")


@pytest.mark.parametrize("value,expected", [(12.05, 51), (35.45, 101), (55.45, 151), (500.4, 500), (500.5, None)])
def test_pm25_rounding_and_top_band(spark, value, expected):
    assert score(spark, pm25_24h=value).pm25_aqi == expected


def test_integer_cut(spark):
    assert score(spark, pm10_24h=54.9).pm10_aqi == 50


def test_pollutant_above_range_is_ignored(spark):
    r = score(spark, pm25_24h=600.0, no2_1h=53.0)
    assert (r.aqi, r.main_pollutant) == (50, "NO2_1h")


@pytest.mark.parametrize("o3_1h,expected", [(0.1249, None), (0.125, 101)])
def test_ozone_one_hour_gate(spark, o3_1h, expected):
    assert score(spark, o3_1h=o3_1h).o3_aqi == expected


@pytest.mark.parametrize("one,day,expected", [(400.0, 500.0, 266), (400.0, None, 232), (None, 500.0, None), (1100.0, 500.0, None)])
def test_so2_choice(spark, one, day, expected):
    assert score(spark, so2_1h=one, so2_24h=day).so2_aqi == expected


def test_tie_goes_to_so2(spark):
    r = score(spark, pm25_24h=12.0, so2_1h=35.0)
    assert (r.aqi, r.main_pollutant) == (50, "SO2_1h")


def test_no_sub_index_gives_nulls(spark):
    r = score(spark)
    assert (r.aqi, r.main_pollutant) == (None, None)


def test_label_scales(spark):
    df = spark.createDataFrame([(50.5,), (501.0,), (-1.0,), (None,)], "aqi double")
    got = df.select(levels.category_label(F.col("aqi")).alias("c"), levels.health_level(F.col("aqi")).alias("h")).collect()
    assert [r.c for r in got] == ["超标", "超标", "超标", None]
    assert [r.h for r in got] == ["Moderate", "Hazardous", "Good", None]


def hours(spark, values, parameter="pm25"):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, parameter, start + dt.timedelta(hours=i), v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "location_id bigint, parameter string, hour_start timestamp, value double, slot long")


DEMO = [10.5, 12.8, 14.2, 15.6, 17.0, 18.5, 19.2, 18.7, 17.9, 16.5, 15.2, 14.8]


def test_nowcast_demo(spark):
    got = readings.nowcast_pm(hours(spark, DEMO)).orderBy("hour_start").collect()
    assert got[-1].nowcast == pytest.approx(12.597761, abs=1e-6)
    assert all(r.nowcast is None for r in got[:-1])
    newest = readings.nowcast_pm(hours(spark, DEMO), weighting="newest").orderBy("hour_start").collect()
    assert newest[-1].nowcast == pytest.approx(15.671881, abs=1e-6)


def test_nowcast_needs_recent_values(spark):
    vals = DEMO[:10] + [None, None]
    assert readings.nowcast_pm(hours(spark, vals)).orderBy("hour_start").collect()[-1].nowcast is None
    assert readings.nowcast_pm(hours(spark, [0.0] * 12)).orderBy("hour_start").collect()[-1].nowcast == 0.0


def test_ozone_nowcast(spark):
    vals = [float(i) for i in range(1, 25)]
    got = readings.nowcast_ozone(hours(spark, vals, "o3")).orderBy("hour_start").collect()
    assert got[-1].nowcast == pytest.approx(20.5)
    gaps = [None if i in (8, 16, 24) else float(i) for i in range(1, 25)]
    assert readings.nowcast_ozone(hours(spark, gaps, "o3")).orderBy("hour_start").collect()[-1].nowcast is None


def test_time_parsing(spark):
    df = spark.createDataFrame([("2024-01-01T23:00:00-08:00",), ("Na",), ("2024-01-01 10:00Z",), (None,)], "datetime string")
    got = df.select(
        timeparse.utc_instant("datetime").alias("u"), timeparse.local_wall_clock("datetime").alias("l")
    ).collect()
    assert got[0].u == dt.datetime(2024, 1, 2, 7, 0)
    assert got[0].l == dt.datetime(2024, 1, 1, 23, 0)
    assert got[1].u is None and got[1].l is None
    assert got[2].u == dt.datetime(2024, 1, 1, 10, 0)


def reading_rows(spark, rows):
    schema = "location_id bigint, sensors_id bigint, location string, datetime string, parameter string, value double"
    return spark.createDataFrame(rows, schema)


def grid_of(spark, rows):
    parsed = hourly.parse_utc(reading_rows(spark, rows))
    return hourly.fill_missing_hours(parsed)


def test_grid_sizes(spark):
    one = [(1, 1, "a", "2024-01-01T05:00:00Z", "pm25", 1.0)]
    two = [(1, 1, "a", "2024-01-01T05:00:00Z", "pm25", 1.0), (1, 1, "a", "2024-01-01T06:00:00Z", "pm25", 2.0)]
    same = [(1, 1, "a", "2024-01-01T05:00:00Z", "pm25", 1.0), (1, 2, "a", "2024-01-01T05:30:00Z", "pm25", 2.0)]
    assert grid_of(spark, one).count() == 0
    assert grid_of(spark, two).count() == 24
    assert grid_of(spark, same).count() == 25


def daily(spark, parameter, values):
    rows = [(1, 1, "a", f"2024-01-01T{h:02d}:00:00Z", parameter, v) for h, v in values]
    return features.daily_features(reading_rows(spark, rows)).first()


def test_daily_feature_is_highest_running_mean(spark):
    vals = [(h, 100.0 if h < 12 else 0.0) for h in range(24)]
    assert daily(spark, "pm25", vals).pm25_24h == 100.0


def test_daily_feature_needs_twelve_values(spark):
    vals = [(h, 10.0) for h in range(11)] + [(11, -5.0)]
    assert daily(spark, "PM25", vals).pm25_24h is None


def test_window_can_peak_on_an_empty_hour(spark):
    vals = [(0, 0.0), (1, 8.0), (2, 8.0), (3, 8.0), (4, 8.0)]
    assert daily(spark, "co", vals).co_8h == 8.0


def test_hourly_buckets(spark):
    rows = [(1, 1, "a", "2024-01-01T01:10:00Z", "pm25", 1.0), (1, 1, "a", "2024-01-01T01:20:00Z", "pm25", 2.0),
            (1, 1, "a", "2024-01-01T03:00:00Z", "pm25", 3.0)]
    out = readings.hourly_buckets(hourly.parse_utc(reading_rows(spark, rows))).orderBy("bucket_start").collect()
    assert [r.value_sum for r in out] == [3.0, 0.0, 3.0]
    assert [r.value_mean for r in out] == [1.5, None, 3.0]


def test_dedupe_mixes_rows(spark):
    cols = ["station_id", "date", "location_id", "a", "b", "c"]
    df = spark.createDataFrame(
        [("s", dt.date(2024, 1, 1), 1, 1.0, None, 3.0), ("s", dt.date(2024, 1, 1), 2, 9.0, 5.0, None)],
        "station_id string, date date, location_id bigint, a double, b double, c double",
    )
    r = merge.dedupe_most_complete(df, columns=cols).first()
    assert (r.a, r.b, r.c) == (1.0, 5.0, 3.0)


def test_trend(spark):
    df = spark.createDataFrame([("x", 1, 1.0), ("x", 2, 3.0), ("x", 3, 5.0), ("y", 1, 4.0)], "k string, t int, v double")
    got = {r.k: r.slope for r in series.trend_slope(df, "k", "t", "v").collect()}
    assert got == {"x": pytest.approx(2.0), "y": 0.0}


def test_previous_row_and_day(spark):
    df = spark.createDataFrame([("s", dt.date(2024, 1, 1), 10.0), ("s", dt.date(2024, 1, 3), 20.0)], "station_id string, date date, temp double")
    got = series.previous_values(df, ["temp"]).orderBy("date").collect()
    assert [r.temp_prev_row for r in got] == [None, 10.0]
    assert [r.temp_prev_day for r in got] == [None, None]


def test_fill_forward_then_backward(spark):
    vals = [None, 2.0, None, 5.0, None]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "k string, t int, v double")
    got = series.fill_forward_backward(df, ["v"], "k", "t").orderBy("t").collect()
    assert [r.v for r in got] == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_context_window_days(spark):
    df = spark.createDataFrame([("s", dt.date(2025, 6, 20), 1.0, 2.0, 3.0, 7.0)],
                               "station_id string, date date, latitude double, longitude double, elevation double, temp double")
    got = series.context_window(df, "2025-07-02", 14).orderBy("date").collect()
    assert len(got) == 14
    assert got[0].date == dt.date(2025, 6, 18) and got[-1].date == dt.date(2025, 7, 1)
    assert all(r.latitude == 1.0 for r in got)


def test_radius_join_across_date_line_and_pole(spark):
    st = spark.createDataFrame([("a", 0.0, 179.99), ("b", 89.99, 0.0), ("c", None, 10.0)], "station_id string, latitude double, longitude double")
    mon = spark.createDataFrame([(1, 0.0, -179.99), (2, 89.99, 180.0), (3, 0.0, 10.0)], "location_id bigint, latitude double, longitude double")
    got = {(r.station_id, r.location_id): r.distance_m for r in spatial.radius_join(st, mon, "station_id", "location_id", 8050.0).collect()}
    assert set(got) == {("a", 1), ("b", 2)}
    assert got[("a", 1)] == pytest.approx(2224, abs=2)
    assert got[("b", 2)] == pytest.approx(2224, abs=2)
