"""Forecasts of every day: they never see the day itself or later ones."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import rolling
from airshed.plans import forecasting


@pytest.mark.parametrize("n", [1, 2, 3, 8, 60, 400])
def test_later_values_change_no_forecast(n):
    rng = np.random.default_rng(n)
    y = rng.uniform(0, 300, n)
    found = rolling.next_day_forecasts(y)
    assert np.isnan(found[0]) and np.isfinite(found[1:]).all()
    for day in {1, n // 2, n - 1} - {0}:
        other = y.copy()
        other[day:] = rng.uniform(0, 300, n - day)
        assert np.array_equal(rolling.next_day_forecasts(other)[1 : day + 1], found[1 : day + 1])


def test_an_autoregression_is_recovered():
    rng = np.random.default_rng(0)
    y = [50.0, 50.0]
    for _ in range(700):
        y.append(20 + 0.9 * y[-1] - 0.3 * y[-2] + rng.normal(0, 2))
    error = rolling.next_day_forecasts(np.array(y))[300:] - np.array(y)[300:]
    assert np.sqrt((error**2).mean()) < 2.2


@pytest.fixture(scope="module")
def days(spark, sf0001):
    """Made-up days of six stations with two years' seasons, in the columns of the merged table."""
    rows = spark.range(6).select(F.format_string("%011d", "id").alias("station_id"), F.explode(F.sequence(F.lit(0), F.lit(59))).alias("_d"))
    number = lambda salt: (F.pmod(F.xxhash64("station_id", "_d", F.lit(salt)), F.lit(1000)) / 10).cast("double")
    rows = rows.withColumn("date", F.date_add(F.lit(datetime.date(2024, 1, 1)), F.col("_d")))
    values = [c for c in schemas.WEATHER_VALUE_COLUMNS + schemas.DAILY_FEATURES + ["latitude", "longitude", "elevation"]]
    rows = rows.withColumns({c: number(i) for i, c in enumerate(values)} | {"frshtt": F.lit("000000")})
    indices = {c: number(100 + i).cast("int") for i, c in enumerate(["aqi", *schemas.SUB_INDEX_COLUMNS])}
    return rows.withColumns(indices).withColumn("so2_aqi", F.lit(None).cast("int")).drop("_d")


def test_residuals_of_a_day_ignore_all_later_values(spark, days, monkeypatch):
    def found(table):
        monkeypatch.setattr(forecasting, "station_days", lambda *_: table)
        return {(r.station_id, r.date, r.model): r for r in forecasting.forecast_residuals(spark, "").collect()}

    first, cut = found(days), datetime.date(2024, 2, 1)
    assert len(first) == 6 * 59 * 3 and all(np.isfinite(r.forecast) for r in first.values())
    later = F.col("date") >= F.lit(cut)
    changed = {f.name: F.when(later, F.col(f.name) * 3 + 7).otherwise(F.col(f.name)).cast(f.dataType) for f in days.schema if f.name not in ("station_id", "date", "frshtt")}
    other = found(days.withColumns(changed))
    assert all(other[k].forecast == pytest.approx(r.forecast, abs=1e-9) for k, r in first.items() if r.date <= cut)
    assert any(other[k].forecast != r.forecast for k, r in first.items() if r.date > cut)


def test_each_index_is_trained_and_published(spark, days, monkeypatch, scratch):
    monkeypatch.setattr(forecasting, "station_days", lambda *_: days)
    spark.conf.set("airshed.model.dir", scratch)
    try:
        board = forecasting.pollutant_forecast_training(spark, "made up", ["pm25_aqi", "so2_aqi"]).collect()
        assert {(r.target, r.model, r.n) for r in board} == {("pm25_aqi", m, 6) for m in ("tabular", "arima", "ensemble")}
        assert all(r.mse == pytest.approx(r.rmse**2) and r.mae <= r.rmse and r.is_best == (r["rank"] == 1) for r in board)
        assert forecasting.newest_bundle(spark, "made up", scratch, "pm25_aqi")["target"] == "pm25_aqi"
    finally:
        spark.conf.unset("airshed.model.dir")
