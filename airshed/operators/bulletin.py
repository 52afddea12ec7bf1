"""Daily city bulletins in a client's own scale of levels, with a picture prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_LANDMARK = "famous landmark"
# What the sky looks like, by the highest AQI; above the last, the air is smoggy.
CONDITIONS = [(100, "clear sky"), (150, "slight haze"), (200, "hazy")]


def sky(aqi: Column) -> Column:
    found = F
    for most, name in CONDITIONS:
        found = found.when(aqi <= most, name)
    return found.otherwise("smoggy")


def with_levels(rows: DataFrame, scale: DataFrame) -> DataFrame:
    """``rows`` with ``level`` and ``advice`` of the highest step of ``scale`` that their ``aqi`` reaches; null below the lowest.

    ``scale`` has ``aqi_from, level, advice`` in any order. A client's scale is a handful of steps, so it
    travels as one array with each task.
    """
    steps = scale.filter("aqi_from IS NOT NULL").agg(F.collect_list(F.struct("aqi_from", "level", "advice")).alias("_steps"))
    reached = F.array_max(F.filter("_steps", lambda s: s["aqi_from"] <= F.col("aqi")))
    joined = rows.crossJoin(F.broadcast(steps)).withColumn("_step", reached)
    return joined.withColumns({"level": F.col("_step.level"), "advice": F.col("_step.advice")}).drop("_steps", "_step")


def city_bulletin(daily: DataFrame, cities: DataFrame, scale: DataFrame, landmarks: DataFrame) -> DataFrame:
    """One row per city and day with an AQI at the city's monitor.

    ``cities`` names the monitor as text, which must equal its id in decimal exactly.
    """
    own = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), F.col("location_id").alias("_monitor"))
    days = daily.filter("aqi IS NOT NULL").select(F.col("location_id").cast("string").alias("_monitor"), "date", "aqi")
    shown = landmarks.select(F.col("city").alias("city_name"), "landmark")
    rows = with_levels(days.join(own, "_monitor"), scale).join(shown, "city_name", "left").withColumn("landmark", F.coalesce("landmark", F.lit(NO_LANDMARK)))
    prompt = F.concat(F.lit("photo of "), "landmark", F.lit(" in "), "city_name", F.lit(", "), sky(F.col("aqi")), F.lit(", cityscape, no text"))
    return rows.select("city_id", "city_name", "date", "aqi", "level", "advice", "landmark", prompt.alias("prompt"))
