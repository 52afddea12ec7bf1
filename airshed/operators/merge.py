"""The merged table: daily weather joined with the daily AQI of paired monitors.

Only readings of monitors that appear in the bridge are scored: a left-semi
join on the bridge's monitor ids prunes the readings before the hourly grid.
The bridge is stored first: with its size known it is broadcast while small, so
readings are not shuffled by monitor, where one monitor can hold many of them.  A station with several paired monitors repeats its
weather day once per monitor, so (station_id, date) is not unique here;
:func:`dedupe_most_complete` makes it so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import aqi as aqi_fn
from airshed.operators import features, stations
from airshed.session import stored

MERGED_COLUMNS = (
    schemas.WEATHER_COLUMNS
    + ["location_id"]
    + schemas.DAILY_FEATURES
    + ["aqi", "main_pollutant"]
    + schemas.SUB_INDEX_COLUMNS
)

DEDUPED_COLUMNS = schemas.WEATHER_COLUMNS + ["location_id"] + schemas.DAILY_FEATURES + ["aqi", "main_pollutant"]


def scored_days(readings: DataFrame, bridge: DataFrame | None = None) -> DataFrame:
    """Daily features, sub-indices, AQI and main pollutant, for bridged monitors only
    when a bridge is given."""
    if bridge is not None:
        readings = readings.join(bridge.select("location_id"), "location_id", "left_semi")
    feats = features.daily_features(readings, with_row_count=True)
    # The join on (location_id, date) makes Spark infer "date is not null" on
    # this side; stating the day through the aggregate's row count keeps that
    # filter above the aggregate, so the time text is not parsed a second time
    # inside the readings scan.
    feats = feats.withColumn("date", F.when(F.col("_rows") > 0, F.col("date"))).drop("_rows")
    return aqi_fn.score_features(feats)


def merge(weather: DataFrame, bridge: DataFrame, scored: DataFrame) -> DataFrame:
    """Weather rows as stored, repeated per paired monitor, inner-matched to that
    monitor's scored day."""
    pairs = bridge.select("station_id", "location_id")
    w = weather.join(pairs, "station_id", "inner")
    return w.join(scored, ["location_id", "date"], "inner").select(*MERGED_COLUMNS)


def merged_table(weather: DataFrame, monitors: DataFrame, readings: DataFrame,
                 radius_m: float = stations.BRIDGE_RADIUS_M, limit: int = stations.BRIDGE_LIMIT) -> DataFrame:
    """Both feeds to the merged weather and AQI table."""
    b = stored(stations.bridge(weather, monitors, radius_m, limit))
    return merge(weather, b, scored_days(readings, b))


def dedupe_most_complete(merged: DataFrame, keys=("station_id", "date"), columns=DEDUPED_COLUMNS) -> DataFrame:
    """One row per key, each column taken from the most complete of its rows.

    Rows of a key are ranked by their count of null columns, then
    ``location_id``, then the remaining values (nulls first); each output
    column takes the first non-null value in that ranking, so one output row
    can combine values of different input rows.
    """
    all_cols = merged.columns
    nulls = sum((F.col(c).isNull().cast("int") for c in all_cols), F.lit(0))
    rest = [c for c in all_cols if c not in keys and c != "location_id"]
    rank = F.struct(nulls.alias("_nulls"), F.col("location_id"), *[F.col(c) for c in rest])
    ranked = merged.withColumn("_rank", rank)
    values = [c for c in columns if c not in keys]
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_rank"))).alias(c) for c in values]
    return ranked.groupBy(*keys).agg(*aggs).select(*columns)
