"""Agreement of nearby monitors, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators import hourly, spatial
from airshed.session import stored

PARAMETERS = ["pm25", "pm10", "o3", "co", "so2", "no2"]
RADIUS_M = 8050.0
FLAT = 1e-9  # a series whose values span less has no correlation


def hourly_values(readings: DataFrame, parameters: list[str] = PARAMETERS) -> DataFrame:
    """Mean of the usable readings of each monitor, lower-case parameter and UTC hour."""
    usable = hourly.parse_utc(readings).filter((F.col("value") >= 0) & ~F.isnan("value"))
    rows = usable.select("location_id", F.lower("parameter").alias("parameter"), F.date_trunc("hour", "utc_time").alias("hour_start"), "value")
    return rows.filter(F.col("parameter").isin(parameters)).groupBy("location_id", "parameter", "hour_start").agg(F.avg("value").alias("value"))


def monitor_pairs(monitors: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """``location_a < location_b`` and their distance, for fixed monitors within the radius."""
    fixed = monitors.filter(~F.col("is_mobile")).select("location_id", "latitude", "longitude")
    sides = (fixed.withColumnRenamed("location_id", f"location_{x}") for x in "ab")
    return spatial.radius_join(*sides, "location_a", "location_b", radius_m).filter("location_a < location_b")


def compared(readings: DataFrame, monitors: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Per pair of nearby monitors and parameter: their differences and correlation over the hours that both have.

    Hourly values are made once per monitor and stored; only monitors with a
    neighbour are read. The statistics are built-in mergeable aggregates.
    """
    pairs = stored(monitor_pairs(monitors, radius_m))
    paired = pairs.select(F.explode(F.array("location_a", "location_b")).alias("location_id")).distinct()
    values = stored(hourly_values(readings.join(paired, "location_id", "left_semi")))
    a = values.withColumnsRenamed({"location_id": "location_a", "value": "a"})
    b = values.withColumnsRenamed({"location_id": "location_b", "value": "b"})
    both = pairs.join(a, "location_a").join(b, ["location_b", "parameter", "hour_start"])
    difference = F.col("a") - F.col("b")
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))  # corr() fails on flat series
    varies = [F.max(x) - F.min(x) >= FLAT for x in "ab"]
    return both.groupBy("location_a", "location_b", "parameter").agg(
        F.first("distance_m").alias("distance_m"), F.count(F.lit(1)).alias("n_hours"), F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"), F.when(varies[0] & varies[1], correlation).alias("correlation"),
    )
