"""Regional episodes of unhealthy air, from days of nearby monitors that touch each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators import components, spatial
from airshed.session import stored

RADIUS_M = 16_100.0
UNHEALTHY_ABOVE = 100


def runs(days: DataFrame) -> DataFrame:
    """Unbroken days of each monitor as one row with a ``node`` number, its span and its worst day."""
    position = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    worst = F.max(F.struct("aqi", (-F.unix_date("date")).alias("day"), (-F.col("location_id")).alias("monitor"))).alias("worst")
    spans = days.withColumn("_run", F.date_sub("date", position)).groupBy("location_id", "_run").agg(
        F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("n_days"), worst
    )
    return stored(spans.drop("_run").withColumn("node", F.monotonically_increasing_id()))  # written, so the numbers stay


def links(spans: DataFrame, monitors: DataFrame, radius_m: float) -> DataFrame:
    """Runs ``a``, ``b`` of two monitors within the radius, of which one begins at most a day after the other ends.

    Runs meet by monitor and month, so years of runs are never compared with each other.
    """
    months = F.sequence(F.trunc("start", "month"), F.trunc(F.date_add("end", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = spans.select("location_id", "node", "start", "end", F.explode(months).alias("month"))
    sides = (monitors.select(F.col("location_id").alias(f"location_{x}"), "latitude", "longitude") for x in "ab")
    pairs = spatial.radius_join(*sides, "location_a", "location_b", radius_m).where("location_a != location_b")
    a, b = (by_month.select(F.col("location_id").alias(f"location_{x}"), F.col("node").alias(x), F.col("start").alias(f"start_{x}"), F.col("end").alias(f"end_{x}"), "month") for x in "ab")
    near = pairs.join(a, "location_a").join(b, ["location_b", "month"])
    return near.where("start_a <= date_add(end_b, 1) AND start_b <= date_add(end_a, 1)").select("a", "b")


def episodes(daily: DataFrame, monitors: DataFrame, radius_m: float = RADIUS_M, above: int = UNHEALTHY_ABOVE) -> DataFrame:
    """One row per episode: its worst monitor-day, first and last date, monitors and monitor-days.

    ``daily`` has ``location_id, date, aqi``. Days above ``above`` of fixed
    monitors belong together if they are of one monitor or of two within
    ``radius_m`` and at most a day apart, over any chain of such days.
    """
    fixed = monitors.where("NOT is_mobile AND latitude IS NOT NULL AND longitude IS NOT NULL")
    spans = runs(daily.where(F.col("aqi") > above).join(fixed, "location_id", "left_semi").select("location_id", "date", "aqi"))
    found = components.components(links(spans, fixed, radius_m))
    whole = spans.join(found, "node", "left").groupBy(F.coalesce("component", "node").alias("episode")).agg(
        F.max("worst").alias("worst"), F.min("start").alias("start_date"), F.max("end").alias("end_date"),
        F.countDistinct("location_id").alias("n_monitors"), F.sum("n_days").alias("n_monitor_days"),
    )
    return whole.select(
        (-F.col("worst.monitor")).alias("peak_location_id"), F.date_from_unix_date(-F.col("worst.day")).alias("peak_date"), F.col("worst.aqi").alias("peak_aqi"),
        "start_date", "end_date", "n_monitors", "n_monitor_days",
    )
