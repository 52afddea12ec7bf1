"""Quality rules for landed readings.

All rules are judged in one pass. Each original reading gets the list of rules that
it breaks; those with none are accepted, the others are set aside with their
reasons. Copies of a reading, such as those of a file that landed again, count
only as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import timeparse

# The unit that each pollutant is reported in.
UNITS = {"pm25": "µg/m³", "pm10": "µg/m³", "o3": "ppm", "co": "ppm", "so2": "ppb", "no2": "ppb"}


def reading_rules(units: dict[str, str] = UNITS) -> dict[str, Column]:
    """Name of each rule and the condition that breaks it; ``known_monitor`` is a column of the judged rows."""
    value = timeparse.clean_value("value")
    expected = F.create_map(*[F.lit(x) for pair in units.items() for x in pair])[F.lower("parameter")]
    return {
        "bad_time": timeparse.utc_instant("datetime").isNull(),
        "no_value": value.isNull(),
        "negative": value < 0,
        "wrong_unit": ~F.col("units").eqNullSafe(expected) & expected.isNotNull(),
        "unknown_monitor": ~F.col("known_monitor"),
    }


def judged(readings: DataFrame, monitors: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Each original reading once, with its first ``landed_at``, its number of ``copies`` (itself included) and the ``reasons`` against it."""
    rules = rules or reading_rules()
    columns = [c for c in readings.columns if c != "landed_at"]
    originals = readings.groupBy(*columns).agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))
    known = monitors.select("location_id").distinct().withColumn("_known", F.lit(True))
    rows = originals.join(known, "location_id", "left").withColumn("known_monitor", F.coalesce("_known", F.lit(False)))
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.select(*readings.columns, "copies", reasons.alias("reasons"))


def report(rows: DataFrame, rules: list[str]) -> DataFrame:
    """Per monitor and lower-case parameter: all rows, copies, originals that break each rule, and those that break none."""
    counts = [F.count_if(F.array_contains("reasons", name)).alias(f"n_{name}") for name in rules]
    return rows.groupBy("location_id", F.lower("parameter").alias("parameter")).agg(
        F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("n_copies"), *counts, F.count_if(F.size("reasons") == 0).alias("n_ok")
    )
