"""Readers for the stored input tables.

Each table is one Parquet dataset under a data folder.  Reads always apply the
declared schema from :mod:`airshed.schemas`, so a later select only scans the
columns it needs and a filter on a key column reaches the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.session import small_splits


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(small_splits(spark), data_dir, "aq_readings")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_days")


def monitor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_sites")


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_registry")


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_listing")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_updates")


def poster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poster_requests")
