"""Station daily series for forecasting: panels, lags, context windows, gap
filling, future covariates, hold-outs and back-test folds.

A station's daily series is bounded by the calendar span, so windows
partitioned by station hold at most one row per day in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import schemas

STATIC_FEATURES = ["latitude", "longitude", "elevation"]
DYNAMIC_FEATURES = schemas.WEATHER_VALUE_COLUMNS + ["frshtt"] + schemas.DAILY_FEATURES
MODEL_FEATURES = STATIC_FEATURES + DYNAMIC_FEATURES


def flags_as_number(c: Column) -> Column:
    """The six 0/1 weather flags read as a number; null unless all digits."""
    return F.when(c.rlike(r"^\d+$"), c.try_cast("double"))


def panel(merged: DataFrame, key: str = "station_id", time: str = "date", target: str = "aqi") -> DataFrame:
    """``item_id, timestamp, target`` plus the model features, one row per input row."""
    feats = [flags_as_number(F.col(c)).alias(c) if c == "frshtt" else F.col(c) for c in MODEL_FEATURES]
    return merged.select(
        F.col(key).alias("item_id"), F.col(time).alias("timestamp"), F.col(target).cast("double").alias("target"), *feats
    )


def previous_values(df: DataFrame, cols: list[str], key: str = "station_id", time: str = "date") -> DataFrame:
    """Add ``<c>_prev_row`` (the key's previous row) and ``<c>_prev_day`` (the
    value dated exactly one day earlier, null when that day is absent).
    Requires one row per (key, time)."""
    w = Window.partitionBy(key).orderBy(time)
    prev_time = F.lag(time).over(w)
    is_yesterday = prev_time == F.date_sub(F.col(time), 1)
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_prev_row", F.lag(c).over(w))
        out = out.withColumn(f"{c}_prev_day", F.when(is_yesterday, F.lag(c).over(w)))
    return out


def lag_by_day(df: DataFrame, cols: list[str], key: str = "item_id", time: str = "timestamp") -> DataFrame:
    """Replace each column by its value on the previous calendar day of the same key."""
    w = Window.partitionBy(key).orderBy(time)
    is_yesterday = F.lag(time).over(w) == F.date_sub(F.col(time), 1)
    return df.withColumns({c: F.when(is_yesterday, F.lag(c).over(w)) for c in cols})


def context_window(series: DataFrame, forecast_date: str | Column, days: int, key: str = "station_id",
                   time: str = "date", static=STATIC_FEATURES) -> DataFrame:
    """Exactly ``days`` rows per key, the days before ``forecast_date``.

    Keys with at least one row in the window get every day of it; absent
    days have null values.  Static columns on every row are the key's first
    non-null value of each, by date, within the window.
    """
    fd = F.to_date(F.lit(forecast_date)) if isinstance(forecast_date, str) else forecast_date
    start = F.date_sub(fd, days)
    inside = series.filter((F.col(time) >= start) & (F.col(time) < fd))
    keys = inside.select(key).distinct()
    days_col = F.sequence(F.date_sub(fd, days), F.date_sub(fd, 1))
    grid = keys.select(key, F.explode(days_col).alias(time))
    statics = inside.groupBy(key).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time))).alias(c) for c in static]
    )
    body = inside.drop(*static)
    return grid.join(body, [key, time], "left").join(statics, key, "left")


def context_windows_for(series: DataFrame, origins: DataFrame, days: int, key: str = "station_id",
                        time: str = "date", static=STATIC_FEATURES) -> DataFrame:
    """Context windows for a table of (key, origin) forecast requests.

    Each origin gets the ``days`` days before it (absent days null), its own
    static values from that window, and an ``origin`` column.
    """
    o = origins.select(key, "origin").distinct()
    grid = o.select(key, "origin", F.explode(F.sequence(F.date_sub("origin", days), F.date_sub("origin", 1))).alias(time))
    body = grid.join(series, [key, time], "left")
    statics = body.groupBy(key, "origin").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time))).alias(c) for c in static]
    )
    return body.drop(*static).join(statics, [key, "origin"], "left")


def fill_forward_backward(df: DataFrame, cols: list[str], key: str, time: str, extra_keys=()) -> DataFrame:
    """Fill nulls with the latest earlier value of the key, else the earliest later one."""
    part = [key, *extra_keys]
    fwd = Window.partitionBy(*part).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*part).orderBy(time).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(fwd), F.first(c, ignorenulls=True).over(bwd)) for c in cols}
    )


def latest_rows(series: DataFrame, before: str | Column, key: str, time: str, cols: list[str]) -> DataFrame:
    """Each key's latest row dated before ``before``: ``key`` plus ``cols``."""
    b = F.to_date(F.lit(before)) if isinstance(before, str) else before
    prior = series.filter(F.col(time) < b)
    last = prior.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(time)).alias("_r"))
    return last.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def future_covariates(series: DataFrame, forecast_date: str, horizon: int, key: str = "station_id",
                      time: str = "date", cols: list[str] | None = None) -> DataFrame:
    """``horizon`` rows per key from ``forecast_date``, repeating its latest known
    covariates, with a null target."""
    cols = cols or [c for c in series.columns if c not in (key, time)]
    last = latest_rows(series, forecast_date, key, time, cols)
    fd = F.to_date(F.lit(forecast_date))
    days = F.sequence(fd, F.date_add(fd, horizon - 1))
    return last.select(
        F.col(key).alias("item_id"), F.explode(days).alias("timestamp"), F.lit(None).cast("double").alias("target"), *cols
    )


def holdout_flags(series: DataFrame, horizon: int = 1, key: str = "item_id", time: str = "timestamp") -> DataFrame:
    """``in_train`` false for each key's last ``horizon`` rows; ``in_eval`` true for all."""
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return series.withColumn("in_train", F.row_number().over(w) > horizon).withColumn("in_eval", F.lit(True))


def backtest_folds(series: DataFrame, windows: int = 2, key: str = "station_id", time: str = "date") -> DataFrame:
    """``key, fold, train_end, valid_date`` for rolling one-day validation cut-offs.

    Fold ``windows`` validates on the last row, fold 1 on the
    ``windows``-th from last; keys with at most ``windows`` rows get none.
    """
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    ranked = series.select(key, time).distinct().withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= windows + 1)
    counts = ranked.groupBy(key).agg(F.max("_rn").alias("_n"))
    valid = ranked.filter(F.col("_rn") <= windows).select(key, F.col(time).alias("valid_date"), F.col("_rn"))
    before = ranked.select(key, F.col(time).alias("train_end"), (F.col("_rn") - 1).alias("_rn"))
    folds = valid.join(before, [key, "_rn"], "inner").join(counts.filter(F.col("_n") > windows), key, "left_semi")
    return folds.select(key, (F.lit(windows + 1) - F.col("_rn")).cast("int").alias("fold"), "train_end", "valid_date")


def forecast_origin(series: DataFrame, key: str = "station_id", time: str = "date") -> DataFrame:
    """One row: the earliest of the keys' last days, the day after it and the key count."""
    last = series.groupBy(key).agg(F.max(time).alias("_last"))
    agg = last.agg(F.min("_last").alias("origin_date"), F.count(F.lit(1)).alias("n_items"))
    return agg.select("origin_date", F.date_add("origin_date", 1).alias("forecast_date"), "n_items")


def trend_slope(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Least-squares slope of ``value`` against row position 0..n-1 per key.

    Positions count every row (null values included); the fit uses rows with a
    value, and the slope is 0 with fewer than two of them.
    """
    w = Window.partitionBy(key).orderBy(time)
    pos = df.withColumn("_pos", (F.row_number().over(w) - 1).cast("double")).withColumn("_y", F.col(value).cast("double"))
    return pos.groupBy(key).agg(
        F.count("_y").alias("n_values"),
        F.coalesce(F.regr_slope("_y", F.when(F.col("_y").isNotNull(), F.col("_pos"))), F.lit(0.0)).alias("slope"),
    )
