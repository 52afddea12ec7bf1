"""Daily AQI as it was known at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import aqi as aqi_fn
from airshed.functions import levels
from airshed.operators import features, hourly

PUBLISHED_AFTER = "INTERVAL 3 DAYS"  # from the start of the day: two days after its end


def first_landings(readings: DataFrame) -> DataFrame:
    """Readings of each file's first landing; later landings of the same file are left out."""
    first = F.min("landed_at").over(Window.partitionBy("file_name"))
    return readings.withColumn("_first", first).filter(F.col("landed_at") == F.col("_first")).drop("_first")


def daily_aqi_versions(readings: DataFrame, versions: dict[str, Column]) -> DataFrame:
    """``version, location_id, date, aqi, level`` from the rows that each version's condition keeps.

    Conditions may use ``date``, the reading's UTC date. Times are parsed once, over a
    single scan. A monitor's day is scored once for all versions if each has all of its
    readings, else once per version.
    """
    bits = {name: 1 << i for i, name in enumerate(versions)}
    every = sum(bits.values())
    parsed = hourly.parse_utc(readings, keep_bad=True)
    kept = sum((F.when(known, bits[name]).otherwise(0) for name, known in versions.items()), F.lit(0))
    days = hourly.co_partition(parsed.withColumn("_kept", kept))
    alike = F.min("_kept").over(Window.partitionBy("location_id", "date")) == every
    apart = F.filter(F.array(*map(F.lit, bits.values())), lambda bit: F.col("_kept").bitwiseAND(bit) != 0)
    tagged = days.withColumn("_alike", alike).withColumn("_in", F.explode(F.when(F.col("_alike"), F.array("_kept")).otherwise(apart)))
    tagged = tagged.withColumn("location_id", F.struct("_in", "location_id"))
    grid = hourly.fill_missing_hours(hourly.co_partition(tagged), keep_negative=False)
    scored = aqi_fn.score_features(features.daily_features_from_grid(grid))
    names = F.array_compact(F.array(*[F.when(F.col("location_id._in").bitwiseAND(bit) != 0, F.lit(name)) for name, bit in bits.items()]))
    return scored.select(F.explode(names).alias("version"), "location_id.location_id", "date", "aqi", levels.health_level(F.col("aqi")).alias("level"))


def revisions(readings: DataFrame, published_after: str = PUBLISHED_AFTER) -> DataFrame:
    """Each day's AQI and level as first published and in the end, and whether late files changed them."""
    on_time = F.col("landed_at") <= F.col("date").cast("timestamp") + F.expr(published_after)
    both = daily_aqi_versions(first_landings(readings), {"first": on_time, "final": F.lit(True)})
    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column)))
    days = both.groupBy("location_id", "date").agg(
        *[of(v, c).alias(f"{v}_{c}") for v in ("first", "final") for c in ("aqi", "level")], F.count_if(F.col("version") == "first").alias("_published")
    )
    status = F.when(F.col("_published") == 0, "missing").when(F.col("first_aqi").eqNullSafe(F.col("final_aqi")), "same").otherwise("revised")
    return days.select("location_id", "date", "first_aqi", "first_level", "final_aqi", "final_level", status.alias("status"))
