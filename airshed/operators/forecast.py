"""Next-day AQI forecasting on Spark: features, models, back-tests and scores.

Models
------
- ``tabular``: one ridge regression across all stations on position,
  yesterday's weather and pollutant features and the target day's calendar.
  Nulls are filled with training means; features null throughout get no weight.
- ``arima``: one autoregressive model per station, AR(p) with intercept and
  p chosen by AIC, fitted with NumPy inside ``applyInPandas`` (one station's
  daily series per group, bounded by the calendar span).  Narrower than a full
  ARIMA search: no moving-average or seasonal terms.
- ``ensemble``: a convex blend of the two, with the weight fitted by least
  squares on the stations' validation days (the day before each hold-out).

Leakage
-------
A forecast for day ``T`` only uses rows dated before ``T``, of any station.
A regression needs only sums of products, so these are taken by day and added
up in day order: there is one tabular model for every day, which has seen all
rows up to that day and none after it.  Blend weights are running sums too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators.ordering import with_position
from airshed.operators import series

RIDGE = 10.0
LAGS = 14  # days of history that a forecast may read


def training_frame(deduped: DataFrame, target: str = "aqi") -> DataFrame:
    """Panel rows with a target, dynamic features lagged to the previous calendar day.

    ``deduped`` has one row per (station_id, date).  The lag is taken over all
    its rows, so yesterday's weather counts even when yesterday had no AQI.  A
    row's position is the station's last known one before that day.
    """
    lagged = series.lag_by_day(series.panel(deduped, target=target), series.DYNAMIC_FEATURES)
    before = Window.partitionBy("item_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    lagged = lagged.withColumns({c: F.last(c, ignorenulls=True).over(before) for c in series.STATIC_FEATURES})
    return lagged.filter(F.col("target").isNotNull())


def mark_holdout(frame: DataFrame, horizon: int = 1) -> DataFrame:
    """Add ``is_holdout`` (each item's last ``horizon`` rows), ``is_valid`` (the row
    before the hold-out) and ``n_item`` (rows of the item)."""
    w = Window.partitionBy("item_id").orderBy(F.col("timestamp").desc())
    rn = F.row_number().over(w)
    return (
        frame.withColumn("_rn", rn)
        .withColumn("n_item", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
        .withColumn("is_holdout", F.col("_rn") <= horizon)
        .withColumn("is_valid", F.col("_rn") == horizon + 1)
        .drop("_rn")
    )


def usable_features(rows: DataFrame, candidates: list[str]) -> list[str]:
    """Features with at least one value in ``rows`` (one small aggregate)."""
    counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in candidates]).first().asDict()
    return [c for c in candidates if counts[c] > 0]


# --------------------------------------------------------------- tabular ----

CALENDAR_TERMS = 9  # constant, six weekdays, yearly sine and cosine


def finite(c: Column) -> Column:
    """The value as a double; null where it is missing, NaN or infinite."""
    x = c.cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def regressors(features: list[str]) -> Column:
    """Calendar terms of ``timestamp``, the features with 0 for nulls, then 1 or 0 for known or null."""
    year = F.dayofyear("timestamp") * F.lit(2 * math.pi / 365.25)
    days = [(F.weekday("timestamp") == d).cast("double") for d in range(1, 7)]
    values = [finite(F.col(c)) for c in features]
    return F.array(
        F.lit(1.0), *days, F.sin(year), F.cos(year),
        *[F.coalesce(v, F.lit(0.0)) for v in values], *[v.isNotNull().cast("double") for v in values],
    )


def solve_ridge(g: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of the regressors from the products of (regressors, target) summed over rows.

    Nulls count as the feature's mean over the same rows; features are scaled to unit variance.
    """
    k = (len(g) - 1 - CALENDAR_TERMS) // 2
    value = np.arange(k) + CALENDAR_TERMS
    known = value + k
    mean = g[0, value] / np.maximum(g[0, known], 1)
    fill = np.eye(len(g) - 1, CALENDAR_TERMS + k)
    fill[0, value] = mean
    fill[known, value] = -mean
    n, products, with_target = g[0, 0], fill.T @ g[:-1, :-1] @ fill, fill.T @ g[:-1, -1]
    centre = products[0] / n
    cov = products / n - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(cov), 0))
    used = np.flatnonzero(scale > 1e-5 * np.abs(centre) + 1e-9)
    s = scale[used]
    beta = np.zeros(len(centre))
    target = g[0, -1] / n
    beta[used] = np.linalg.solve(cov[np.ix_(used, used)] / np.outer(s, s) + ridge / n * np.eye(len(used)), (with_target[used] / n - centre[used] * target) / s) / s
    beta[0] = target - centre @ beta
    return fill @ beta


def fit_tabular(rows: DataFrame, features: list[str], ridge: float = RIDGE) -> DataFrame:
    """One model for every day with rows, fitted on all rows up to and on that day.

    Returns ``timestamp`` (the last day seen), ``n_rows``, ``weights`` of the
    regressors and the ``low``est and ``high``est target seen.  A day's rows
    (one per station) are summed in one task each; the sums, one row a day,
    then pass through one task in day order.
    """
    size = CALENDAR_TERMS + 2 * len(features) + 1
    upper = np.triu_indices(size)

    def summed(day: pa.Table) -> pa.Table:
        day = day.sort_by("item_id")  # so that sums repeat to the last bit
        u = np.array(day["u"].to_pylist(), dtype=float)
        low, high = u[:, -1].min(), u[:, -1].max()
        return pa.table({"timestamp": day["timestamp"][:1], "sums": pa.array([(u.T @ u)[upper].tolist()], pa.list_(pa.float64())), "low": [low], "high": [high]})

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, low, high = np.zeros((size, size)), math.inf, -math.inf
        for b in batches:
            out = []
            for day, sums, lo, hi in zip(*b.columns):
                total[upper] += sums.values.to_numpy()
                low, high = min(low, lo.as_py()), max(high, hi.as_py())
                g = np.triu(total) + np.triu(total, 1).T
                out.append((day.as_py(), int(g[0, 0]), solve_ridge(g, ridge).tolist(), low, high))
            if out:
                types = (pa.date32(), pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["timestamp", "n_rows", "weights", "low", "high"])

    u = F.concat(regressors(features), F.array(F.col("target").cast("double"))).alias("u")
    by_day = rows.filter(finite(F.col("target")).isNotNull()).select("item_id", "timestamp", u).groupBy("timestamp")
    sums = by_day.applyInArrow(summed, "timestamp date, sums array<double>, low double, high double")
    return sums.repartition(1).sortWithinPartitions("timestamp").mapInArrow(solved, "timestamp date, n_rows long, weights array<double>, low double, high double")


def known_before(days: DataFrame, facts: DataFrame, **values: Column) -> DataFrame:
    """For each ``timestamp`` of ``days``: aggregates over the ``facts`` dated before it.

    ``facts`` has one row a day, so the window holds no more rows than the calendar.
    """
    earlier = Window.orderBy(F.unix_date("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    asked = days.select("timestamp").distinct().withColumn("_asked", F.lit(True))
    told = asked.join(facts, "timestamp", "full").select("timestamp", "_asked", *[v.over(earlier).alias(k) for k, v in values.items()])
    return told.filter("_asked").drop("_asked")


def predict_tabular(models: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    """``item_id, timestamp, prediction`` by the last model that has seen only days before the row's.

    Forecasts stay within the targets seen so far; null where no day came before.
    """
    names = ("weights", "low", "high")
    model = known_before(rows, models, **{c: F.last(c, ignorenulls=True) for c in names})
    total = F.aggregate(F.zip_with("weights", regressors(features), lambda w, x: w * x), F.lit(0.0), lambda a, x: a + x)
    value = F.when(F.col("weights").isNotNull(), F.greatest("low", F.least("high", total)))
    return rows.join(model, "timestamp").select("item_id", "timestamp", value.alias("prediction"))


# ---------------------------------------------------------------- AR(p) ----

AR_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefs", T.ArrayType(T.DoubleType())),
        T.StructField("last_values", T.ArrayType(T.DoubleType())),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("trained_until", T.DateType()),
    ]
)


def _fit_ar(y: np.ndarray, max_p: int = LAGS) -> tuple[int, float, np.ndarray]:
    """Least-squares AR(p) with intercept.  All orders that the series is long
    enough for, up to ``max_p``, are compared by AIC on the same rows; the best
    is then fitted on all rows that it can use."""
    n = len(y)

    def fit(p: int, start: int) -> tuple[np.ndarray, float]:
        x = np.column_stack([np.ones(n - start)] + [y[start - k - 1:n - k - 1] for k in range(p)])
        beta, *_ = np.linalg.lstsq(x, y[start:], rcond=None)
        r = y[start:] - x @ beta
        return beta, len(r) * math.log(max(float(r @ r) / len(r), 1e-12)) + 2 * (p + 1)

    top = max(0, min(max_p, (n - 3) // 3))
    p = min(range(top + 1), key=lambda p: fit(p, top)[1])
    beta, _ = fit(p, p)
    return p, float(beta[0]), beta[1:].astype(float)


def fit_ar_groups(history: DataFrame, max_p: int = LAGS) -> DataFrame:
    """Per item AR(p) fit on ``item_id, timestamp, target`` rows (one station per group).

    Returns the coefficients, the item's last ``max_p`` targets, newest last, and its last day.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp")
        y = pdf["target"].to_numpy(dtype=float)
        p, c, phi = _fit_ar(y, max_p)
        return pd.DataFrame(
            {
                "item_id": [pdf["item_id"].iloc[0]],
                "p": [int(p)],
                "intercept": [c],
                "coefs": [list(map(float, phi))],
                "last_values": [list(map(float, y[-max_p:]))],
                "n_obs": [int(len(y))],
                "trained_until": [pdf["timestamp"].iloc[-1]],
            }
        )

    known = history.filter(finite(F.col("target")).isNotNull())
    return known.select("item_id", "timestamp", "target").groupBy("item_id").applyInPandas(fit, AR_SCHEMA)


def ar_forecast(recent: str = "last_values") -> Column:
    """One-step AR forecast ``c + sum_k phi_k * y_{t-k}`` from an array of recent
    values (newest last); null where a value that the model needs is missing."""
    vals = F.reverse(F.col(recent))
    terms = F.transform(F.col("coefs"), lambda phi, k: phi * F.get(vals, k))
    return F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)


def fit_arima(train_rows: DataFrame, targets: DataFrame, max_p: int = LAGS) -> tuple[DataFrame, DataFrame]:
    """Per-station AR fits on each station's rows before its target day, and the
    one-step forecasts ``item_id, timestamp, prediction`` for the targets."""
    first_target = targets.groupBy("item_id").agg(F.min("timestamp").alias("_t"))
    hist = train_rows.join(first_target, "item_id", "inner").filter(F.col("timestamp") < F.col("_t")).drop("_t")
    coefs = fit_ar_groups(hist, max_p)
    preds = targets.select("item_id", "timestamp").join(coefs, "item_id", "inner").select(
        "item_id", "timestamp", ar_forecast().alias("prediction")
    )
    return coefs, preds


# ---------------------------------------------------------------- scores ----

def scores(pred: DataFrame, truth: DataFrame, model_col: str = "model") -> DataFrame:
    """n, rmse, mae and mse per model, as positive numbers."""
    j = pred.join(truth.select("item_id", "timestamp", "target"), ["item_id", "timestamp"], "inner")
    e = j.withColumn("_e", F.col("prediction") - F.col("target"))
    agg = e.groupBy(model_col).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("_e") * F.col("_e")).alias("mse"), F.avg(F.abs("_e")).alias("mae")
    )
    return agg.select(model_col, "n", F.sqrt("mse").alias("rmse"), "mae", "mse")


def leaderboard(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Rank models by rmse (ties by model name); the rank-1 model is the best."""
    group = group or []
    w = Window.partitionBy(*group).orderBy(F.col("rmse").asc_nulls_last(), F.col("model").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("is_best", F.col("rank") == 1)
    best = ranked.filter("is_best").select(*group, F.col("model").alias("best_model"))
    return ranked.join(best, group, "left") if group else ranked.crossJoin(best)


def blend_sums(pred_a: DataFrame, pred_b: DataFrame, truth: DataFrame) -> DataFrame:
    """By day, the two sums that the least-squares weight of model a in ``w * a + (1 - w) * b`` needs."""
    j = (
        pred_a.withColumnRenamed("prediction", "_a")
        .join(pred_b.withColumnRenamed("prediction", "_b"), ["item_id", "timestamp"])
        .join(truth.select("item_id", "timestamp", "target"), ["item_id", "timestamp"])
    )
    d = F.col("_a") - F.col("_b")
    return j.groupBy("timestamp").agg(F.sum(d * (F.col("target") - F.col("_b"))).alias("dr"), F.sum(d * d).alias("dd"))


def blend(pred_a: DataFrame, pred_b: DataFrame, sums: DataFrame) -> DataFrame:
    """``item_id, timestamp, prediction, weight``: the blend, with the weight of model a
    from the days before each forecast, within 0 to 1, and 0.5 where there are none.
    Where one model has no forecast, the other's counts."""
    both = pred_a.withColumnRenamed("prediction", "_a").join(pred_b.withColumnRenamed("prediction", "_b"), ["item_id", "timestamp"], "full")
    told = known_before(both, sums, dr=F.sum("dr"), dd=F.sum("dd"))
    ratio = F.when(F.col("dd") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("dr") / F.col("dd")))).otherwise(0.5)
    j = both.join(told.select("timestamp", ratio.alias("weight")), "timestamp")
    value = F.coalesce(F.col("weight") * F.col("_a") + (1 - F.col("weight")) * F.col("_b"), "_a", "_b")
    return j.select("item_id", "timestamp", value.alias("prediction"), "weight")


def permuted(rows: DataFrame, feature: str, seed: int, buckets: int = 64) -> DataFrame:
    """``rows`` with one feature's values shuffled across all rows by a fixed seed.

    Rows and values are each numbered in a seeded random order of their own,
    bucket by bucket, so that no task holds all rows; values go to the row with
    their number.
    """

    def numbered(df: DataFrame, salt: int) -> DataFrame:
        draw = F.xxhash64(F.lit(salt), F.col("item_id"), F.col("timestamp"))
        return with_position(df, [F.pmod(draw, F.lit(buckets))], [draw, F.col("item_id"), F.col("timestamp")], "_r")

    left = numbered(rows.drop(feature), seed)
    right = numbered(rows.select("item_id", "timestamp", feature), seed + 1).select("_r", feature)
    return left.join(right, "_r").drop("_r")
