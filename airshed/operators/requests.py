"""Client requests: forecast request checks and placeholder pollutant levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import timeparse
from airshed.functions.rounding import round_exact

# Placeholder pollutant levels shown with a forecast AQI: AQI times these factors.
PLACEHOLDER_FACTORS = [("pm25", 0.4), ("pm10", 0.8), ("o3", 0.3), ("no2", 0.2), ("so2", 0.1), ("co", 0.01)]


def strip(c: Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def rounded_aqi(aqi: Column) -> Column:
    """AQI rounded half to even to an integer; null for null or NaN."""
    return F.when(~F.isnan(aqi), F.rint(aqi).try_cast("int"))


def placeholder_levels(aqi_int: Column) -> list[Column]:
    """Pollutant placeholders: ``aqi * factor`` rounded to one decimal by exact binary value.

    These are display placeholders derived from the AQI, not concentration estimates.
    """
    return [round_exact(aqi_int.cast("double") * F.lit(f), 1).alias(name) for name, f in PLACEHOLDER_FACTORS]


def check_forecast_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Parse each request's date and resolve its city; ``status`` marks the first failure.

    City ids compare as exact text after trimming (leading zeros matter).  The
    city table is a fixed, small dimension and is broadcast.
    """
    r = requests.withColumn("date_parsed", timeparse.parse_request_date("date")).withColumn("_city_key", strip(F.col("city_id")))
    c = cities.select(
        F.col("id").alias("_city_key"), F.col("name").alias("city_name"), "latitude", "longitude"
    )
    j = r.join(F.broadcast(c), "_city_key", "left")
    status = (
        F.when(F.col("date_parsed").isNull(), F.lit("bad_date"))
        .when(F.col("city_name").isNull(), F.lit("unknown_city"))
        .otherwise(F.lit("ok"))
    )
    return j.withColumn("status", status)
