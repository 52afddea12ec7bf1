"""Jobs over weather stations, monitors, cities and daily weather."""

from __future__ import annotations

import datetime
import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators import spatial, stations, weather
from airshed.session import use_utc
from airshed.sources import tables

# Radius of the registry pairing and of city-to-station links.
WIDE_RADIUS_M = 16100.0


def monitor_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitor's attributes and sensor parameter list as bridge columns."""
    return stations.monitor_details(tables.monitor_sites(spark, data_dir))


def sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor of every monitor from the landed sensor payloads."""
    return stations.sensor_rows(tables.monitor_sites(spark, data_dir))


def station_monitor_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations paired with nearby fixed reference-grade monitors (8,050 m, 10 nearest)."""
    return stations.bridge(tables.weather(spark, data_dir), tables.monitor_sites(spark, data_dir))


def station_monitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered stations joined to candidate monitors within 16,100 m, nearest 10 ranked."""
    reg = tables.station_registry(spark, data_dir)
    pairs = stations.pair_stations(reg, tables.monitor_sites(spark, data_dir), WIDE_RADIUS_M, 10)
    return pairs.select("station_id", "location_id", "distance_m", F.col("rank").cast("int").alias("rank"))


def city_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's nearest weather station within 16,100 m, or nulls."""
    cities = tables.cities(spark, data_dir).select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "latitude", "longitude")
    pos = stations.station_positions(tables.weather(spark, data_dir))
    best = spatial.nearest(cities, pos, "city_id", "station_id", WIDE_RADIUS_M)
    return cities.join(best, "city_id", "left").select("city_id", "city_name", "station_id", "distance_m")


def station_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved registry rows unchanged plus the first row of each newly seen station."""
    return stations.upsert_registry(tables.station_registry(spark, data_dir), tables.weather(spark, data_dir))


def site_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations and monitors by position in one table, tagged by source."""
    reg = tables.station_registry(spark, data_dir).select(
        F.col("station_id").alias("site_id"), F.lit("station").alias("source"), "name", "latitude", "longitude", "elevation"
    )
    mon = tables.monitor_sites(spark, data_dir).select(
        F.col("location_id").cast("string").alias("site_id"), F.lit("monitor").alias("source"), "name", "latitude", "longitude", "is_mobile"
    )
    out = reg.unionByName(mon, allowMissingColumns=True)
    return out.select("site_id", "source", "name", "latitude", "longitude", "elevation", "is_mobile")


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather with missing-value codes as nulls and exact repeats removed."""
    return weather.clean(tables.weather(spark, data_dir))


def weather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather of the stations whose id ends in 99999, 2023-06-01 to 2024-05-31 inclusive."""
    w = tables.weather(spark, data_dir)
    listed = w.select("station_id").filter(F.col("station_id").endswith("99999")).distinct()
    return weather.filter_range(w, listed, "2023-06-01", "2024-05-31")


def station_list(spark: SparkSession, data_dir: str, years=(2024,)) -> DataFrame:
    """Distinct stations with weather in the given years and their distinct day count."""
    spans = [F.col("date").between(datetime.date(y, 1, 1), datetime.date(y, 12, 31)) for y in years]  # the scan can use these
    w = tables.weather(spark, data_dir).filter(functools.reduce(operator.or_, spans, F.lit(False)))
    return w.groupBy("station_id").agg(F.count_distinct("date").alias("n_days"))


def station_sample(spark: SparkSession, data_dir: str, rate: float = 0.001, seed: int = 42) -> DataFrame:
    """Exactly ``max(1, floor(n * rate))`` distinct stations, drawn by a seeded hash.

    Ordering stations by ``xxhash64(seed, station_id)`` is a uniformly random
    permutation that does not depend on partitioning; the sample is its first
    ``k`` ids.  Only the station count reaches the driver.
    """
    ids = tables.weather(spark, data_dir).select("station_id").distinct()
    n = ids.count()
    k = max(1, int(n * rate))
    return ids.orderBy(F.xxhash64(F.lit(seed), F.col("station_id")), "station_id").limit(k)


def null_column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, which weather columns hold no value at all."""
    return weather.value_counts_by_station(tables.weather(spark, data_dir))


def weather_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of nulls in each weather column that has any."""
    return weather.null_profile(tables.weather(spark, data_dir))


def weather_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-row temperature and wind means per station."""
    w = tables.weather(spark, data_dir).select("station_id", "date", "temp", "wdsp")
    return weather.rolling_means(w)


def weather_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weather per station: mean temp, max and min temperature, total precipitation."""
    use_utc(spark)
    return weather.resample_weekly(tables.weather(spark, data_dir))


def heuristic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-of-thumb AQI from temperature, wind and season for each weather day."""
    w = tables.weather(spark, data_dir)
    return w.select("station_id", "date", weather.heuristic_aqi(F.col("temp"), F.col("wdsp"), F.col("date")).alias("forecast"))


def city_page(spark: SparkSession, data_dir: str, page: int = 2, size: int = 10) -> DataFrame:
    """One page of the city list ordered by name, then id (code point order).

    The city list is a fixed, small dimension, so ranking it in one window is cheap.
    """
    c = tables.cities(spark, data_dir)
    ranked = c.withColumn("position", F.row_number().over(Window.orderBy("name", "id")).cast("int"))
    lo = (page - 1) * size
    return ranked.filter((F.col("position") > lo) & (F.col("position") <= lo + size)).select(
        "position", "id", "name", "location_id", "latitude", "longitude"
    )
