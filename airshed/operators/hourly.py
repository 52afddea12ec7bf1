"""Hourly grid and rolling means over pollutant readings.

The grid gives every (location, parameter, UTC day) that has more than one
reading a row for each of the 24 hours: the readings themselves (several in
one hour all stay) plus one empty row for each hour without a reading.  A
day with a single reading is dropped.

Everything runs over one hash exchange on ``(location_id, date)``: the group
statistics are window aggregates, the empty hours are generated next to the
group's first row, and the rolling windows and the daily aggregate reuse the
same partitioning.  A busy monitor is split by day, so no task holds more
than one monitor-day per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import timeparse

GROUP_KEYS = ["location_id", "parameter", "date"]
SPARE_DAYS = 360


def parse_utc(readings: DataFrame, keep_bad: bool = False) -> DataFrame:
    """Add ``utc_time``, UTC ``date`` and ``hour``; drop rows with an unusable time."""
    out = (
        readings.withColumn("utc_time", timeparse.utc_instant("datetime"))
        .withColumn("date", F.to_date("utc_time"))
        .withColumn("hour", F.hour("utc_time"))
    )
    return out if keep_bad else out.filter(F.col("utc_time").isNotNull())


def co_partition(df: DataFrame) -> DataFrame:
    """Hash-partition on (location_id, date): the grid, its windows and the daily
    aggregate then share this single exchange.

    Rows whose time did not parse have no date. They get one of many made-up days of the
    year 1, so that a monitor's bad rows don't meet in one task before they are dropped.
    """
    spare = F.date_add(F.lit("0001-01-01").cast("date"), F.pmod(F.xxhash64("value", "sensors_id"), F.lit(SPARE_DAYS)).cast("int"))
    return df.withColumn("date", F.coalesce("date", spare)).repartition("location_id", "date")


def parsed_for_grid(readings: DataFrame) -> DataFrame:
    """Parsed readings, co-partitioned, with unusable times still present.

    The time text is parsed once, before the exchange; :func:`fill_missing_hours`
    drops the rows whose time did not parse.  (Filtering right at the scan
    would make Spark evaluate the parse twice, once in the filter and once in
    the projection.)
    """
    return co_partition(parse_utc(readings, keep_bad=True))


def hour_bit(hour: Column) -> Column:
    """Bit ``hour`` of a 24-bit mask of the hours present in a group."""
    return F.pow(F.lit(2.0), hour).cast("long")


def fill_missing_hours(parsed: DataFrame, keep_negative: bool = True) -> DataFrame:
    """Expand each (location, parameter, UTC date) group to all 24 hours.

    ``parsed`` carries ``location_id, parameter, date, hour, utc_time,
    sensors_id, value, location``; rows whose time did not parse (null
    ``utc_time``) are dropped.  Output rows: every reading of groups with
    more than one row (value NaN as null, negatives kept unless
    ``keep_negative`` is false) and one null-value row for each hour with no
    reading.  ``location`` is the group's first non-null location by UTC
    time, then sensors_id, on every row.
    """
    # One ordered spec for every group statistic, so they share a single sort.
    ordered = Window.partitionBy(*GROUP_KEYS).orderBy(*feature_order())
    g = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = timeparse.clean_value("value")
    if not keep_negative:
        value = F.when(value >= 0, value)
    loc_order = F.when(F.col("location").isNotNull(), F.struct("utc_time", "sensors_id", "location"))
    stats = (
        parsed.select(*GROUP_KEYS, "hour", "utc_time", "sensors_id", value.alias("value"), "location")
        .withColumn("_n", F.count(F.lit(1)).over(g))
        .withColumn("_hours", F.bit_or(hour_bit(F.col("hour"))).over(g))
        .withColumn("_loc", F.min_by("location", loc_order).over(g))
        .withColumn("_rn", F.row_number().over(ordered))
        # One expression over a window output, so rows with an unusable time
        # are dropped here rather than by re-parsing the text at the scan.
        .filter(F.when(F.col("utc_time").isNull(), F.lit(False)).otherwise(F.col("_n") > 1))
    )
    empty_hours = F.filter(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.col("_hours").bitwiseAND(hour_bit(h)) == F.lit(0),
    )
    own = F.struct(
        F.col("hour").alias("hour"),
        F.col("utc_time").alias("utc_time"),
        F.col("sensors_id").alias("sensors_id"),
        F.col("value").alias("value"),
    )
    filler = F.transform(
        F.when(F.col("_rn") == 1, empty_hours).otherwise(F.array().cast("array<int>")),
        lambda h: F.struct(
            h.alias("hour"),
            F.lit(None).cast("timestamp").alias("utc_time"),
            F.lit(None).cast("long").alias("sensors_id"),
            F.lit(None).cast("double").alias("value"),
        ),
    )
    rows = stats.select(*GROUP_KEYS, F.col("_loc").alias("location"), F.inline(F.concat(F.array(own), filler)))
    return rows.select(*GROUP_KEYS, "hour", "utc_time", "sensors_id", "value", "location")


def min_periods(n: int) -> int:
    """Values a trailing window of ``n`` rows needs before its mean counts."""
    return max(1, n // 2)


def add_trailing_means(df: DataFrame, value: str, order: list[Column], frames: dict[str, tuple[int, int]]) -> DataFrame:
    """Add one trailing-mean column per ``name: (n, m)``.

    A mean covers the row and the ``n - 1`` rows before it in its (location,
    parameter, date) group and is null when fewer than ``m`` of them have a
    value.  The frame sum is a difference of exact running sums (decimal, so
    the subtraction loses nothing): ``S[i] - S[i - n]``; each row costs one
    addition and a lag instead of re-adding its whole frame.
    """
    w = Window.partitionBy(*GROUP_KEYS).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(EXACT_DECIMAL)
    out = df.withColumn("_s", F.coalesce(F.sum(F.col(value).cast(EXACT_DECIMAL)).over(running), zero)).withColumn(
        "_c", F.count(value).over(running)
    )
    for name, (n, m) in frames.items():
        count = F.col("_c") - F.coalesce(F.lag("_c", n).over(w), F.lit(0))
        total = F.col("_s") - F.coalesce(F.lag("_s", n).over(w), zero)
        out = out.withColumn(name, F.when(count >= F.lit(m), total.cast("double") / count))
    return out.drop("_s", "_c")


def exact_sum(value: Column, w: Window) -> Column:
    """Window sum without order-dependent rounding.

    Values are summed as decimals (nine places, taken from the shortest
    decimal form of each double) and the exact sum is rounded to a double
    once, so a mean that lands on a quantising boundary (for example 11.15)
    does not depend on the order in which rows were added.
    """
    return F.sum(value.cast(EXACT_DECIMAL)).over(w).cast("double")


EXACT_DECIMAL = "decimal(38,9)"


def feature_order() -> list[Column]:
    """Row order inside a group for the daily features: hour, time, sensor, value."""
    return [
        F.col("hour").asc(),
        F.col("utc_time").asc_nulls_first(),
        F.col("sensors_id").asc_nulls_first(),
        F.col("value").asc_nulls_first(),
    ]


def rolling_order() -> list[Column]:
    """Row order for the published rolling means: hour, time, value."""
    return [F.col("hour").asc(), F.col("utc_time").asc_nulls_first(), F.col("value").asc_nulls_first()]


def rolling_means(grid: DataFrame, sizes=(1, 8, 24), order: list[Column] | None = None) -> DataFrame:
    """Add ``seq`` and ``mean_<n>`` trailing means (negatives masked) to a grid."""
    order = order or rolling_order()
    masked = grid.withColumn("value", F.when(F.col("value") >= 0, F.col("value")))
    out = masked.withColumn("seq", F.row_number().over(Window.partitionBy(*GROUP_KEYS).orderBy(*order)))
    return add_trailing_means(out, "value", order, {f"mean_{n}": (n, min_periods(n)) for n in sizes})
