"""Forecasting on a planted signal: models recover it, beat repeating yesterday
and never read values dated on or after the day they forecast."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators import forecast, series
from airshed.plans import forecasting

N_STATIONS = 12
N_DAYS = 200


def planted(spark, shift_after=None):
    """Made-up station series: offset + weekly wave + strong effect of yesterday's wind."""
    base = spark.range(N_STATIONS * N_DAYS).select(
        (F.col("id") % N_STATIONS).alias("s"), (F.col("id") / N_STATIONS).cast("int").alias("d")
    )
    wind = (F.sin(F.col("d") * 0.7 + F.col("s")) * 5 + 8)
    df = base.select(
        F.format_string("%011d", "s").alias("item_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")).alias("timestamp"),
        F.col("s").cast("double").alias("latitude"),
        (F.col("s") * 2.0).alias("longitude"),
        F.lit(100.0).alias("elevation"),
        wind.alias("wdsp_today"),
        F.rand(3).alias("noise"),
        F.col("d"),
    )
    w = series.lag_by_day(df.withColumn("wdsp", F.col("wdsp_today")), ["wdsp"])
    target = 40 + F.col("latitude") * 2 + 10 * F.sin(F.col("d") * 2 * math.pi / 7) + 6 * F.col("wdsp") + F.col("noise")
    out = w.withColumn("target", target).filter(F.col("wdsp").isNotNull())
    if shift_after is not None:
        out = out.withColumn("target", F.when(F.col("timestamp") >= F.lit(shift_after), F.col("target") + 500).otherwise(F.col("target")))
    for c in series.DYNAMIC_FEATURES:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.withColumn("temp", F.rand(9) * 10)


FEATS = series.MODEL_FEATURES


def _holdout(spark, shift_after=None):
    frame = forecast.mark_holdout(planted(spark, shift_after)).cache()
    return frame.filter(~F.col("is_holdout")), frame.filter(F.col("is_holdout")), frame


def test_tabular_beats_persistence_and_ignores_empty_features(spark):
    _train, hold, frame = _holdout(spark)
    models = forecast.fit_tabular(frame, FEATS)
    weights = models.orderBy(F.desc("timestamp")).first().weights
    assert weights[forecast.CALENDAR_TERMS + FEATS.index("gust")] == 0 != weights[forecast.CALENDAR_TERMS + FEATS.index("wdsp")]
    s = forecast.scores(forecast.predict_tabular(models, hold, FEATS).withColumn("model", F.lit("tabular")), hold).first()
    prev = frame.select("item_id", F.date_add("timestamp", 1).alias("timestamp"), F.col("target").alias("prediction"))
    p = forecast.scores(prev.withColumn("model", F.lit("persistence")), hold).first()
    assert s.n == N_STATIONS
    assert s.rmse < p.rmse
    assert math.isclose(s.mse, s.rmse ** 2, rel_tol=1e-9) and s.mae <= s.rmse + 1e-12


def _staggered(spark, changed_from=None):
    """The planted series, each station ending three days after the one before it."""
    last = F.date_add(F.lit("2024-03-01").cast("date"), (F.col("latitude") * 3).cast("int"))
    rows = planted(spark, changed_from).filter(F.col("timestamp") <= last)
    return forecast.mark_holdout(rows)


def test_no_forecast_reads_values_of_its_day_or_later(spark):
    before = forecasting.train(_staggered(spark))["predictions"].collect()
    assert sum(r.model == "tabular" for r in before) == N_STATIONS
    assert len(before) == 3 * N_STATIONS
    day = sorted(r.timestamp for r in before)[len(before) // 2]
    after = {(r.model, r.item_id): r for r in forecasting.train(_staggered(spark, day))["predictions"].collect()}
    moved = 0
    for r in before:
        other = after[r.model, r.item_id]
        if r.timestamp <= day:
            assert other.prediction == pytest.approx(r.prediction, abs=1e-9)
        else:
            moved += abs(other.prediction - r.prediction) > 1
    assert moved  # the change does reach later forecasts


def test_regression_equals_a_direct_fit_on_the_days_before(spark):
    """With next to no penalty, the summed products give the ordinary least-squares line."""
    rows = [("a", d, float(x), 3.0 * x + 2 * (d % 3)) for d, x in enumerate([4, 8, 1, 9, 3, 7, 2, 6, 5, 11, 0, 13])]
    df = spark.createDataFrame(rows, "item_id string, d int, x double, target double")
    df = df.select("*", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d") * 7).alias("timestamp"))  # one weekday
    g = np.zeros((forecast.CALENDAR_TERMS + 3,) * 2)
    for _, _, x, y in rows:
        u = np.zeros(len(g))
        u[[0, -3, -2, -1]] = 1, x, 1, y
        g += np.outer(u, u)
    w = forecast.solve_ridge(g, 1e-9)
    slope, start = np.polyfit([r[2] for r in rows], [r[3] for r in rows], 1)
    assert w[-2] == pytest.approx(slope) and w[0] + w[-1] == pytest.approx(start)
    got = forecast.fit_tabular(df, ["x"]).orderBy("timestamp").collect()
    assert [r.n_rows for r in got] == list(range(1, len(rows) + 1))


def test_published_bundle_is_served_again(spark, tmp_path):
    frame = _staggered(spark)
    root = str(tmp_path)
    assert forecasting.newest_bundle(spark, "here", root) is None
    result = forecasting.train(frame)
    forecasting.publish(spark, result, "here", root)
    assert forecasting.newest_bundle(spark, "elsewhere", root) is None
    bundle = forecasting.newest_bundle(spark, "here", root)
    assert bundle["best"] == result["scores"].filter("is_best").first().model
    hold = frame.filter("is_holdout")
    again = {r.item_id: r.prediction for r in forecast.predict_tabular(bundle["tabular"], hold, bundle["features"]).collect()}
    assert again == {r.item_id: r.prediction for r in result["predictions"].filter("model = 'tabular'").collect()}

    rows = hold.withColumn("recent_targets", F.array().cast("array<double>"))
    early = rows.withColumn("timestamp", F.lit("2023-01-01").cast("date"))
    for best in ("tabular", "arima", "ensemble"):
        served = forecasting.score_serving(bundle | {"best": best}, rows).collect()
        assert {r.item_id: r.mean for r in served} == again and {r.status for r in served} == {"ok"}
        assert {(r.mean, r.status) for r in forecasting.score_serving(bundle | {"best": best}, early).collect()} == {(None, "no_history")}


def test_missing_lags_give_no_forecast(spark):
    fits = spark.createDataFrame([([1.0, 2.0],), ([2.0],), ([],)], "recent array<double>").selectExpr("*", "5D AS intercept", "array(0.5D, 0.25D) AS coefs")
    assert [r[0] for r in fits.select(forecast.ar_forecast("recent")).collect()] == [6.25, None, None]


def test_ar_recovers_coefficient():
    rng = np.random.default_rng(5)
    y = np.zeros(3000)
    for t in range(1, len(y)):
        y[t] = 5 + 0.7 * y[t - 1] + rng.normal()
    p, c, phi = forecast._fit_ar(y, 3)
    assert p >= 1
    assert phi[0] == pytest.approx(0.7, abs=0.05)


def test_arima_groups_and_blend(spark):
    train, hold, frame = _holdout(spark)
    coefs, pred = forecast.fit_arima(train, hold)
    assert coefs.count() == N_STATIONS and pred.count() == N_STATIONS
    tab = forecast.predict_tabular(forecast.fit_tabular(frame, FEATS), hold, FEATS)
    sums = forecast.blend_sums(tab, pred, hold)
    blended = forecast.blend(tab, pred, sums).collect()
    assert len(blended) == N_STATIONS and {r.weight for r in blended} == {0.5}  # nothing is known before that day
    later = forecast.blend(*[p.withColumn("timestamp", F.date_add("timestamp", 1)) for p in (tab, pred)], sums).collect()
    assert all(0 <= r.weight <= 1 for r in later)


def test_permutation_keeps_values(spark):
    _train, hold, _ = _holdout(spark)
    p = forecast.permuted(hold, "wdsp", 1)
    assert p.count() == hold.count()
    assert sorted(r.wdsp for r in p.select("wdsp").collect()) == sorted(r.wdsp for r in hold.select("wdsp").collect())
