"""Summaries of readings by calendar period, from counts of their values.

Readings are first counted by monitor, parameter, day and value, so repeated
readings are merged before they are moved. The counts of a monitor's pollutant then
meet by year, and every period is summarised there: they are shuffled once, not once
for each period and step. Quantiles stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators import hourly

PERIODS = ("day", "month", "year")
QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
KEYS = ["location_id", "parameter", "period", "period_start"]


def value_counts(readings: DataFrame) -> DataFrame:
    """Usable readings counted by monitor, lower-case parameter, UTC day and value."""
    usable = hourly.parse_utc(readings).filter("value >= 0 AND value < double('Infinity')")
    keys = ["location_id", F.lower("parameter").alias("parameter"), "date", (F.col("value") + 0.0).alias("value")]
    return usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("utc_time").alias("first_time"), F.max("utc_time").alias("last_time"),
        F.bit_or(hourly.hour_bit(F.col("hour"))).alias("hours"),
    )


def ranked(counts: DataFrame) -> DataFrame:
    """Each count with its place in its day, month and year: ``<period>_size`` and ``<period>_mean`` of all readings
    there, and ``<period>_below``, those before it by value. A day's first count has the day's ``covered`` hours."""
    keys = ["location_id", "parameter", "year", "month", "date"]
    rows = counts.withColumns({"year": F.trunc("date", "year"), "month": F.trunc("date", "month")}).repartition(*keys[:3])
    for period, width in zip(PERIODS, (5, 4, 3)):
        by_value = Window.partitionBy(*keys[:width]).orderBy("value")
        whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        if period == "day":
            rows = rows.withColumn("covered", F.when(F.row_number().over(by_value) == 1, F.bit_count(F.bit_or("hours").over(whole))).otherwise(0))
        size = F.sum("n").over(whole)
        rows = rows.withColumns({
            f"{period}_size": size, f"{period}_mean": F.sum(F.col("value") * F.col("n")).over(whole) / size,
            f"{period}_below": F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"),
        })
    return rows


def quantile(share: float) -> Column:
    """Aggregate: the value at ``share`` of the way from the first to the last reading, linear between neighbours."""
    at = (F.col("size") - 1) * share
    value = lambda rank: F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("n")), F.col("value")))
    part = F.max(at - F.floor(at))
    return (1 - part) * value(F.floor(at)) + part * value(F.ceil(at))


def summaries(readings: DataFrame) -> DataFrame:
    """Count, mean, spread, quantiles, first and last time and coverage of every monitor, parameter and period.

    ``coverage`` is the share of the period's hours with a reading. Deviations are taken from
    the period's mean, so large values lose no digits.
    """
    places = ("size", "mean", "below")
    periods = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "date")).alias("period_start"), *[F.col(f"{p}_{c}").alias(c) for c in places]) for p in PERIODS]
    values = ["location_id", "parameter", "year", "value", "n", "first_time", "last_time", "covered"]
    spread = ranked(value_counts(readings)).select(*values, F.inline(F.array(*periods)))
    away = F.col("value") - F.col("mean")
    # grouped by year as well, by which the rows already lie together
    main = spread.groupBy(*KEYS, "year").agg(
        F.max("size").alias("n"), F.max("mean").alias("mean"), F.sum(away * away * F.col("n")).alias("squares"), F.min("value").alias("min"), F.max("value").alias("max"),
        *[quantile(share).alias(name) for name, share in QUANTILES.items()], F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("covered").alias("covered"),
    )
    following = F.when(F.col("period") == "day", F.date_add("period_start", 1)).otherwise(
        F.add_months("period_start", F.when(F.col("period") == "month", 1).otherwise(12))
    )
    hours = F.datediff(following, "period_start") * 24
    return main.select(
        *KEYS, "n", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("sd"),
        "min", *QUANTILES, "max",
        "first_time", "last_time", (F.col("covered") / hours).alias("coverage"),
    )
