"""Jobs over pollutant readings: parsed times, the hourly grid, daily features
and the daily AQI.

Each job takes ``(spark, data_dir)``, reads the stored tables under
``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import aqi as aqi_fn
from airshed.functions import levels, timeparse
from airshed.operators import features, hourly, series
from airshed.session import stored, use_utc
from airshed.sources import tables


def reading_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times converted to UTC instants with UTC date and hour; rows
    whose time is null, ``Na`` or unparseable are dropped."""
    use_utc(spark)
    r = tables.readings(spark, data_dir)
    return hourly.parse_utc(r).select(
        "location_id", "sensors_id", "parameter", "value", "datetime", "utc_time", "date", "hour"
    )


def _local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    r = tables.readings(spark, data_dir)
    return r.select(
        "location_id",
        "sensors_id",
        timeparse.original_text("datetime").alias("original_datetime"),
        timeparse.local_wall_clock("datetime").alias("local_time"),
    )


def reading_time_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times as local wall-clock time; every row is kept with its text."""
    use_utc(spark)
    return _local_times(spark, data_dir).withColumn("datetime_str", timeparse.iso_seconds("local_time"))


def reading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each reading's local time (Monday is day 0)."""
    use_utc(spark)
    t = F.col("local_time")
    return _local_times(spark, data_dir).select(
        "location_id",
        "original_datetime",
        F.to_date(t).alias("date"),
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.weekday(t).alias("dayofweek"),
        F.dayofyear(t).alias("dayofyear"),
        F.when(F.weekday(t) >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    )


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitor, parameter and UTC day with more than one reading, expanded
    to all 24 hours; repeated readings in one hour are all kept."""
    use_utc(spark)
    grid = hourly.fill_missing_hours(hourly.parsed_for_grid(tables.readings(spark, data_dir)), keep_negative=True)
    return grid.select("location_id", "parameter", "date", "hour", "utc_time", "value", "location")


def rolling_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1-, 8- and 24-row means over the hourly grid, restarting each day."""
    use_utc(spark)
    grid = hourly.fill_missing_hours(hourly.parsed_for_grid(tables.readings(spark, data_dir)), keep_negative=True)
    return hourly.rolling_means(grid).select(
        "location_id", "parameter", "date", "seq", "hour", "value", "mean_1", "mean_8", "mean_24"
    )


def aq_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-monitor table of rolling-mean maxima used for AQI scoring."""
    use_utc(spark)
    return features.daily_features(tables.readings(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str, standard: aqi_fn.Standard | None = None, added: list[tuple] = ()) -> DataFrame:
    use_utc(spark)
    return aqi_fn.score_features(features.daily_features(tables.readings(spark, data_dir), added=added), standard)


def pollutant_sub_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six EPA sub-indices, the overall AQI and its main pollutant per monitor-day."""
    return _scored(spark, data_dir).select("location_id", "date", *schemas.SUB_INDEX_COLUMNS, "aqi", "main_pollutant")


def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily AQI per monitor, the pollutant that drove it and its health level."""
    s = _scored(spark, data_dir)
    return s.select("location_id", "date", "aqi", "main_pollutant", levels.health_level(F.col("aqi")).alias("level"))


def custom_standard_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily AQI with the revised PM2.5 band table replacing the default one."""
    bands = aqi_fn.standard_with(**{"PM2.5_24h": aqi_fn.EPA_2024_PM25_BANDS})
    return _scored(spark, data_dir, aqi_fn.epa_standard(bands)).select("location_id", "date", "pm25_aqi", "aqi", "main_pollutant")


# A client's index for short smoke peaks, scored on the day's largest hourly PM2.5 reading.
SMOKE_PEAK = ("pm25_1h", "pm25", 1, 1)
SMOKE_PEAK_BANDS = [(0, 38, 0, 50), (39, 88, 51, 100), (89, 138, 101, 150), (139, 351, 151, 200), (352, 526, 201, 300), (527, 1000, 301, 500)]


def smoke_aware_standard() -> aqi_fn.Standard:
    """The EPA's standard with PM2.5 cut instead of rounded, and an added index for hourly PM2.5 peaks."""
    standard = aqi_fn.epa_standard()
    daily = aqi_fn.Measure("PM2.5_24h", "pm25_24h", aqi_fn.EPA_2018_BANDS["PM2.5_24h"], aqi_fn.cut_to_places(1))
    peak = aqi_fn.Measure("PM2.5_1h", SMOKE_PEAK[0], SMOKE_PEAK_BANDS, aqi_fn.cut_to_integer)
    return standard | {"pm25": [daily], "pm25_1h": [peak]}


def smoke_aware_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily AQI under a client's standard that warns of short smoke peaks."""
    scored = _scored(spark, data_dir, smoke_aware_standard(), [SMOKE_PEAK])
    return scored.select("location_id", "date", "pm25_aqi", "pm25_1h_aqi", "aqi", "main_pollutant")


def location_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitor gets a daily feature row for every date seen anywhere.

    The distinct dates are bounded by the calendar span (days), so the date
    side is broadcast; locations times dates is the wanted output size.
    """
    feats = stored(aq_daily_features(spark, data_dir))  # read three times, worked out once
    locs = feats.select("location_id").distinct()
    dates = feats.select("date").distinct()
    grid = locs.crossJoin(F.broadcast(dates))
    return grid.join(feats.withColumn("has_data", F.lit(True)), ["location_id", "date"], "left").select(
        "location_id",
        "date",
        F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"),
        *schemas.DAILY_FEATURES,
    )


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after hourly gap filling per monitor, and the net change.

    Counted from each group's rows and the hours that it has, without filling any gap.
    """
    use_utc(spark)
    groups = hourly.parse_utc(tables.readings(spark, data_dir)).groupBy(*hourly.GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.bit_count(F.bit_or(hourly.hour_bit(F.col("hour")))).alias("hours")
    )
    filled = F.when(F.col("n") > 1, F.col("n") + 24 - F.col("hours")).otherwise(0)
    out = groups.groupBy("location_id").agg(F.sum("n").alias("rows_before"), F.sum(filled).alias("rows_after"))
    return out.select("location_id", "rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("added"))


def monthly_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days at each health level per monitor and calendar month."""
    d = daily_aqi(spark, data_dir)
    return d.groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month"), "level").agg(
        F.count(F.lit(1)).alias("n_days")
    )


def aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each monitor's daily AQI against day position.

    Positions count every day row (null AQI included); the slope uses the rows
    with a value and is 0 with fewer than two of them.
    """
    return series.trend_slope(daily_aqi(spark, data_dir), "location_id", "date", "aqi")
