"""Alerts of unhealthy air: stretches of high readings of one monitor and pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators import hourly

# Lowest unhealthy value of each pollutant, in its band unit.
LIMITS = {"pm25": 55.5, "pm10": 255.0, "o3": 0.165, "co": 12.5, "so2": 186.0, "no2": 361.0}
QUIET_HOURS = 3
KEYS = ["location_id", "parameter"]


def high_readings(readings: DataFrame, limits: dict[str, float] = LIMITS) -> DataFrame:
    """Each reading at or above its pollutant's limit as an alert of its own; readings without a usable time or finite value never are."""
    parameter = F.lower("parameter")
    limit = F.try_element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), parameter)
    high = hourly.parse_utc(readings).filter((F.col("value") >= limit) & (F.col("value") < float("inf")))
    return high.select("location_id", parameter.alias("parameter"), F.col("utc_time").alias("started_at"), F.col("utc_time").alias("last_high_at"), "value").groupBy(
        *KEYS, "started_at", "last_high_at"
    ).agg(F.max("value").alias("peak"))


def merged(alerts: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Alerts joined where one starts less than ``quiet_hours`` after the last high reading of those before it."""
    by_start = Window.partitionBy(*KEYS).orderBy("started_at")
    before = F.max("last_high_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("started_at") >= before + F.make_dt_interval(hours=F.lit(quiet_hours)))
    numbered = alerts.withColumn("_opens", opens.cast("long")).withColumn("_alert", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*KEYS, "_alert").agg(
        F.min("started_at").alias("started_at"), F.max("last_high_at").alias("last_high_at"), F.max("peak").alias("peak")
    ).drop("_alert")


def changes(known: DataFrame, high: DataFrame) -> DataFrame:
    """Rows that bring the ``known`` alerts up to date with new high readings.

    New and changed alerts as they are now; alerts that no longer start where
    they did have an empty ``last_high_at`` and ``peak``.
    """
    now = merged(known.unionByName(high)).withColumn("_now", F.lit(True))
    old = known.withColumnsRenamed({"last_high_at": "_last", "peak": "_peak"})
    both = now.join(old, [*KEYS, "started_at"], "full")
    same = F.col("_now") & F.col("last_high_at").eqNullSafe(F.col("_last")) & F.col("peak").eqNullSafe(F.col("_peak"))
    return both.filter(~F.coalesce(same, F.lit(False))).select(*KEYS, "started_at", "last_high_at", "peak")
