"""One-day-ahead forecasts of every day of a series, each from the days before it.

A model refitted for every day would read the series once per day. Least squares
needs only running sums of products, so one pass over a station's series gives the
coefficients for all its days, and with them a forecast for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators import forecast

ORDERS = (0, 1, 2, 3, 7, 14)  # days that an autoregression may look back
RIDGE = 1.0


def next_day_forecasts(y: np.ndarray, orders: tuple[int, ...] = ORDERS, ridge: float = RIDGE) -> np.ndarray:
    """A forecast of each value of ``y`` from those before it; NaN for the first.

    Autoregressions of all ``orders`` run side by side. Each forecast is that of the order whose
    forecasts so far erred least, of those with at least twice as many days to
    learn from as coefficients, and stays within the values seen so far. Order 0 is the mean so far.
    """
    n = len(y)
    guesses = np.full((len(orders), n), np.nan)
    for row, p in zip(guesses, orders):
        first = p + max(1, 2 * (p + 1) if p else 1)  # with enough days behind it
        if first >= n:
            continue
        centre = np.concatenate([[0.0], np.cumsum(y)[:-1] / np.arange(1, n)])  # mean of the days before
        x = np.column_stack([np.ones(n - p)] + [y[p - k - 1 : n - k - 1] for k in range(p)])
        products = np.cumsum(x[:, :, None] * x[:, None, :], axis=0)[first - p - 1 : -1]
        with_y = np.cumsum(x * y[p:, None], axis=0)[first - p - 1 : -1]
        if not p:
            row[first:] = centre[first:]
            continue
        # shrink towards the mean so far: coefficients towards 0, the constant towards the mean
        weight = ridge * np.eye(p + 1)
        with_y[:, 0] += ridge * centre[first:]
        weights = np.linalg.solve(products + weight, with_y[:, :, None])[:, :, 0]
        row[first:] = (weights * x[first - p :]).sum(1)
    low, high = np.minimum.accumulate(y), np.maximum.accumulate(y)
    guesses[:, 1:] = np.clip(guesses[:, 1:], low[:-1], high[:-1])
    errors = np.where(np.isnan(guesses), np.nan, (guesses - y) ** 2)
    tried = np.cumsum(~np.isnan(errors), axis=1)
    mean_error = np.divide(np.nancumsum(errors, axis=1), tried, out=np.full_like(errors, np.inf), where=tried > 0)
    known = np.column_stack([np.full(len(orders), np.inf), mean_error[:, :-1]])
    known[np.isnan(guesses)] = np.inf
    known[0, np.isinf(known).all(0)] = 0.0  # before any forecast can be judged, the mean
    return guesses[known.argmin(0), np.arange(n)]


def station_forecasts(frame: DataFrame) -> DataFrame:
    """``item_id, timestamp, prediction`` for every row but each item's first; one station's days are one group."""

    def of_station(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("timestamp")
        found = next_day_forecasts(rows["target"].to_numpy().astype(float))
        return pa.table([rows["item_id"], rows["timestamp"], pa.array(found)], names=["item_id", "timestamp", "prediction"]).slice(1)

    known = frame.filter(forecast.finite(F.col("target")).isNotNull()).select("item_id", "timestamp", "target")
    return known.groupBy("item_id").applyInArrow(of_station, "item_id string, timestamp date, prediction double")


def residuals(forecasts: dict[str, DataFrame], frame: DataFrame) -> DataFrame:
    """Every forecast beside the observed value, with each station's mean absolute error by model."""
    rows = None
    for name, found in forecasts.items():
        found = found.select("item_id", "timestamp", F.lit(name).alias("model"), "prediction")
        rows = found if rows is None else rows.unionByName(found)
    error = F.col("prediction") - F.col("target")
    own = Window.partitionBy("item_id", "model")
    return rows.join(frame.select("item_id", "timestamp", "target"), ["item_id", "timestamp"]).select(
        "item_id", "timestamp", "model", "target", "prediction", error.alias("residual"), F.avg(F.abs(error)).over(own).alias("item_mae")
    )
