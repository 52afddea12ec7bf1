"""How far the distribution of each numeric column has moved from a baseline year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import stored

PARTS = 64  # stretches of values whose running counts are made side by side


def value_counts(rows: DataFrame, features: list[str], period: Column) -> DataFrame:
    """``feature, period, value, n``; text is read as a number, and NaN and unreadable text count as null."""
    numbers = [F.col(c).try_cast("double") for c in features]
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(~F.isnan(x), x).alias("value")) for c, x in zip(features, numbers)])
    long = rows.select(period.alias("period"), F.inline(cells)).where("period IS NOT NULL")
    return long.groupBy("feature", "period", "value").agg(F.count(F.lit(1)).alias("n"))


def monthly_drift(rows: DataFrame, features: list[str], baseline: int, year: int) -> DataFrame:
    """Each feature and month of ``year`` against all rows of the year ``baseline``, by column ``date``.

    ``distance`` is the largest gap between the two shares of values up to any
    number (the Kolmogorov-Smirnov distance). Equal values are counted first;
    the running counts are made in ``PARTS`` stretches of values per feature and
    month, each starting from the totals of those below.
    """
    period = F.when(F.year("date") == baseline, F.lit(f"{baseline}-01-01").cast("date")).when(F.year("date") == year, F.trunc("date", "month").cast("date"))
    counts = stored(value_counts(rows, features, period))
    sizes = counts.groupBy("feature", "period").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("n_rows"))
    is_base = F.year("period") == baseline
    base_sizes = sizes.where(is_base).select("feature", F.col("n").alias("n_baseline"))
    months = sizes.where(~is_base).withColumnRenamed("period", "month").join(base_sizes, "feature", "left")

    known = counts.where("value IS NOT NULL")
    cuts = known.groupBy("feature").agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)], 1000).alias("cuts"))
    known = known.join(F.broadcast(cuts), "feature").withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    none = F.lit(0).cast("long")
    old = known.where(is_base).join(F.broadcast(months.select("feature", "month")), "feature").select("feature", "month", "part", "value", F.col("n").alias("old"), none.alias("new"))
    new = known.where(~is_base).select("feature", F.col("period").alias("month"), "part", "value", none.alias("old"), F.col("n").alias("new"))
    steps = old.union(new).groupBy("feature", "month", "part", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    below = Window.partitionBy("feature", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = steps.groupBy("feature", "month", "part").agg(F.sum("old").alias("_old"), F.sum("new").alias("_new"))
    starts = totals.select("feature", "month", "part", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("_old", "_new")])
    upto = Window.partitionBy("feature", "month", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.join(starts, ["feature", "month", "part"]).select("feature", "month", *[(F.sum(c).over(upto) + F.col(f"_{c}")).alias(c) for c in ("old", "new")])
    gap = F.abs(F.try_divide("old", "n_baseline") - F.try_divide("new", "n"))
    found = running.join(F.broadcast(months), ["feature", "month"]).groupBy("feature", "month").agg(F.max(gap).alias("distance"))
    return months.join(found, ["feature", "month"], "left").select(
        "feature", "month", F.coalesce("n_baseline", none).alias("n_baseline"), "n", (1 - F.col("n") / F.col("n_rows")).alias("null_share"), "distance"
    )
