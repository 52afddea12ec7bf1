"""Jobs that watch the network: data quality, summaries, drifting monitors, revisions and city bulletins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import aqi as aqi_fn
from airshed.operators import adjusted, agreement, bulletin, drift, episodes, features, quality, revisions, stations, summaries, user_warnings
from airshed.plans import air_quality, merged
from airshed.session import checkpoint_dir, stored, use_utc
from airshed.sources import tables


def sort_out_readings(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Judge all readings and write them to the new ``folder``: those accepted under ``accepted=true``, the others, with their reasons, under ``accepted=false``."""
    use_utc(spark)
    rows = quality.judged(tables.readings(spark, data_dir), tables.monitor_sites(spark, data_dir))
    rows.withColumn("accepted", F.size("reasons") == 0).write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(rows.schema.add("accepted", "boolean")).parquet(folder)


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What failed which check, per monitor and pollutant, over all landed readings."""
    rows = sort_out_readings(spark, data_dir, f"{checkpoint_dir(spark)}/readings-{uuid.uuid4()}")
    return quality.report(rows, list(quality.reading_rules()))


def reading_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, monthly and yearly summary of each monitor's pollutants."""
    use_utc(spark)
    return summaries.summaries(tables.readings(spark, data_dir))


def monitor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pair of nearby monitors agrees, to find those that have drifted."""
    use_utc(spark)
    return agreement.compared(tables.readings(spark, data_dir), tables.monitor_sites(spark, data_dir))


def aqi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's AQI as first published beside its final value."""
    use_utc(spark)
    return revisions.revisions(tables.readings(spark, data_dir))


def city_daily_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed AQI of every city and day in the client's own scale, with a picture prompt."""
    use_utc(spark)
    cities = tables.cities(spark, data_dir)
    wanted = cities.select(F.col("location_id").try_cast("long").alias("location_id")).distinct()
    readings = tables.readings(spark, data_dir).join(wanted, "location_id", "left_semi")
    daily = aqi_fn.score_features(features.daily_features(readings))
    scale, landmarks = (tables.read_table(spark, data_dir, t) for t in ("advice_levels", "city_landmarks"))
    return bulletin.city_bulletin(daily, cities, scale, landmarks)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional episodes of unhealthy air: when each began, how far it spread and how bad it got."""
    return episodes.episodes(air_quality.daily_aqi(spark, data_dir), tables.monitor_sites(spark, data_dir))


def user_air_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day, the followed cities with unhealthy air, worst first."""
    cities = tables.cities(spark, data_dir)
    return user_warnings.user_warnings(tables.profile_updates(spark, data_dir), cities, air_quality.daily_aqi(spark, data_dir))


def input_drift_report(spark: SparkSession, data_dir: str, baseline: int = 2023, year: int = 2024) -> DataFrame:
    """Each model input month by month against the year that models are trained on."""
    features = [*schemas.WEATHER_VALUE_COLUMNS, "frshtt", *schemas.DAILY_FEATURES]
    return drift.monthly_drift(merged.merged_dedupe(spark, data_dir), features, baseline, year)


def weather_adjusted_change(spark: SparkSession, data_dir: str, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """How much each monitor's air changed between two years once weather and season are taken out."""
    weather = tables.weather(spark, data_dir)
    bridge = stored(stations.bridge(weather, tables.monitor_sites(spark, data_dir)).select("station_id", "location_id", "distance_m"))
    use_utc(spark)
    readings = tables.readings(spark, data_dir).join(bridge.select("location_id").distinct(), "location_id", "left_semi")
    scored = aqi_fn.score_features(features.daily_features(readings))
    return adjusted.adjusted_change(scored, weather, bridge, ["aqi", *schemas.SUB_INDEX_COLUMNS], years)
