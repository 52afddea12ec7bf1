"""Jobs over the merged weather and AQI table and the station daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import merge, series
from airshed.session import use_utc
from airshed.sources import tables

FORECAST_DATE = "2024-07-01"
CONTEXT_DAYS = 14


def merged_from(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return merge.merged_table(
        tables.weather(spark, data_dir), tables.monitor_sites(spark, data_dir), tables.readings(spark, data_dir)
    )


def weather_aq_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather of each station joined with the daily AQI of every paired monitor."""
    return merged_from(spark, data_dir)


def merged_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged row per station and day, filled from the most complete repeated rows."""
    return merge.dedupe_most_complete(merged_from(spark, data_dir))


def _scored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_dedupe(spark, data_dir).filter(F.col("aqi").isNotNull())


def station_history_window(spark: SparkSession, data_dir: str, end_date: str = "2024-06-30", days: int = 14) -> DataFrame:
    """Merged rows of every station for ``days`` days ending on ``end_date``; not deduplicated."""
    m = merged_from(spark, data_dir)
    end = F.to_date(F.lit(end_date))
    m = m.filter((F.col("date") >= F.date_sub(end, days - 1)) & (F.col("date") <= end))
    return m.select("station_id", "date", "location_id", "temp", "wdsp", "pm25_24h", "aqi")


def panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table as an item, timestamp, target panel with the model features."""
    return series.panel(merged_from(spark, data_dir))


def context_window(spark: SparkSession, data_dir: str, forecast_date: str = FORECAST_DATE, days: int = CONTEXT_DAYS) -> DataFrame:
    """Exactly the ``days`` days before the forecast date for each station with data in them."""
    d = merged_dedupe(spark, data_dir)
    cw = series.context_window(d, forecast_date, days)
    return cw.select("station_id", "date", "latitude", "longitude", "elevation", "temp", "wdsp", "pm25_24h", "aqi")


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context series filled forward, then backward, per station."""
    cw = context_window(spark, data_dir).withColumn("aqi", F.col("aqi").cast("double"))
    filled = series.fill_forward_backward(cw, ["temp", "wdsp", "pm25_24h", "aqi"], "station_id", "date")
    return filled.select("station_id", "date", "temp", "wdsp", "pm25_24h", "aqi")


def future_covariates(spark: SparkSession, data_dir: str, forecast_date: str = FORECAST_DATE, horizon: int = 3) -> DataFrame:
    """Each station's latest covariates carried over the horizon with an empty target."""
    d = merged_dedupe(spark, data_dir)
    cols = ["temp", "wdsp", "pm25_24h", "latitude", "longitude"]
    return series.future_covariates(d, forecast_date, horizon, cols=cols).select(
        "item_id", "timestamp", "target", *cols
    )


def forecast_input_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context history plus future covariate rows for the stations in the context."""
    cw = context_window(spark, data_dir)
    hist = cw.select(
        F.col("station_id").alias("item_id"), F.col("date").alias("timestamp"), F.col("aqi").cast("double").alias("target"),
        "temp", "wdsp", "pm25_24h", F.lit(False).alias("is_future"),
    )
    fut = future_covariates(spark, data_dir).join(hist.select("item_id").distinct(), "item_id", "left_semi")
    fut = fut.select("item_id", "timestamp", "target", "temp", "wdsp", "pm25_24h", F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


def lagged_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariates replaced by the station's previous row and by the previous calendar day."""
    d = merged_dedupe(spark, data_dir).select("station_id", "date", "temp", "wdsp", "pm25_24h")
    cols = ["temp", "wdsp", "pm25_24h"]
    out = series.previous_values(d, cols)
    return out.select(
        "station_id", "date", *[f"{c}_prev_row" for c in cols], *[f"{c}_prev_day" for c in cols]
    )


def holdout_split(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Which rows of each station series train the model and which are held out."""
    s = _scored_series(spark, data_dir).select(F.col("station_id").alias("item_id"), F.col("date").alias("timestamp"))
    return series.holdout_flags(s, horizon).select("item_id", "timestamp", "in_train", "in_eval")


def backtest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's two rolling one-day validation cut-offs."""
    m = merged_from(spark, data_dir).filter(F.col("aqi").isNotNull())
    return series.backtest_folds(m)


def forecast_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day after the earliest of the stations' last observed days."""
    return series.forecast_origin(_scored_series(spark, data_dir))
