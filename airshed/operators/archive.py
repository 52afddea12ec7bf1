"""Reading files: archive listings, held files, completeness and lateness.

Reading files are named ``locationid=L/year=YYYY/month=MM/location-L-YYYYMMDD.csv.gz``
after the local day they cover.  The listing of an archive also holds junk
(``_SUCCESS``, ``.tmp``, seven-digit dates); a path is valid only when it has
that exact form, one location id in both places, a real date and the year and
month folders of that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import timeparse

PATH_PATTERN = r"^locationid=(\d+)/year=(\d{4})/month=(\d{2})/location-(\d+)-(\d{8})\.csv\.gz$"


def parse_listing(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Valid listed paths with ``location_id``, ``day`` and ``year``; others dropped."""
    p = F.col(path_col)

    def g(i: int) -> Column:
        return F.regexp_extract(p, PATH_PATTERN, i)

    day = F.try_to_date(g(5), "yyyyMMdd")
    parsed = listing.select(
        F.col(path_col).alias("path"),
        g(1).alias("_l1"),
        g(4).alias("_l2"),
        g(2).alias("_y"),
        g(3).alias("_m"),
        day.alias("day"),
    )
    ok = (
        p.rlike(PATH_PATTERN)
        & (F.col("_l1") == F.col("_l2"))
        & F.col("day").isNotNull()
        & (F.col("_y").cast("int") == F.year("day"))
        & (F.col("_m").cast("int") == F.month("day"))
    )
    return parsed.filter(ok).select(
        "path", F.col("_l1").cast("long").alias("location_id"), "day", F.year("day").alias("year")
    )


def held_files(readings: DataFrame) -> DataFrame:
    """Distinct files already loaded: ``location_id, file_name, day``."""
    return readings.select("location_id", "file_name").distinct().withColumn("day", timeparse.file_day("file_name"))


def calendar(start: str, end: str) -> Column:
    """Array of the days from ``start`` to ``end`` inclusive; empty when reversed."""
    a, b = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))


def month_completeness(readings: DataFrame, start: str, end: str) -> DataFrame:
    """Per location and calendar month of the range, the days with no held file.

    The held days of a month are the bits of one number per location, so the
    readings are scanned once and each location ends up as one short row.
    """
    month = F.trunc("day", "month")
    bits = held_files(readings).groupBy("location_id", month.alias("month")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth("day"))).alias("held")
    )
    # a location whose files have no readable day has a null month and still gets its rows
    held = F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "held")))
    by_month = bits.groupBy("location_id").agg(F.map_from_entries(held).alias("held"))
    a, b = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    months = F.when(a <= b, F.sequence(F.trunc(a, "month"), F.trunc(b, "month"), F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    per = by_month.select("location_id", "held", F.explode(months).alias("first_day"))
    days = F.sequence(F.greatest("first_day", a), F.least(F.last_day("first_day"), b))
    mask = F.coalesce(F.try_element_at("held", F.col("first_day")), F.lit(0))
    missing = F.filter(days, lambda d: F.getbit(mask, F.dayofmonth(d)) == 0)
    per = per.select("location_id", F.year("first_day").alias("year"), F.month("first_day").alias("month"), missing.alias("missing"))
    return per.select(
        "location_id", "year", "month", F.size("missing").alias("n_missing"), F.transform("missing", F.dayofmonth).alias("missing_days"),
        F.array_min("missing").alias("first_missing"), F.array_max("missing").alias("last_missing"),
    )


def late_files(readings: DataFrame, late_after_h: float = 48.0) -> DataFrame:
    """Per location and month of the file day: files, late files and the largest lateness.

    Lateness is the hours from the end of the file's day (UTC) to its first landing.
    """
    files = readings.groupBy("location_id", "file_name").agg(F.min("landed_at").alias("first_landed"))
    files = files.withColumn("file_day", timeparse.file_day("file_name")).filter(F.col("file_day").isNotNull())
    due = F.to_timestamp(F.date_add("file_day", 1))
    lateness = (F.unix_micros("first_landed") - F.unix_micros(due)) / F.lit(3.6e9)
    files = files.withColumn("lateness_h", lateness)
    return files.groupBy("location_id", F.year("file_day").alias("year"), F.month("file_day").alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("lateness_h") > late_after_h).alias("n_late"),
        F.max("lateness_h").alias("max_lateness_h"),
    )


def ingest_report(listing: DataFrame, readings: DataFrame) -> DataFrame:
    """Per (location_id, year) of valid listed paths: listed, already held and new."""
    valid = parse_listing(listing).select("path", "location_id", "year").distinct()
    held = readings.select(F.col("file_name").alias("path")).distinct().withColumn("_held", F.lit(1))
    marked = valid.join(held, "path", "left")
    return marked.groupBy("location_id", "year").agg(
        F.count(F.lit(1)).alias("listed"), F.count("_held").alias("held")
    ).withColumn("new", F.col("listed") - F.col("held"))


def missing_file_plan(listing: DataFrame, readings: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Location-days to fetch and location-days confirmed absent.

    Wanted: each location of the readings times each day of the range.  A day
    is held when a loaded file covers it; it is fetched when the listing holds
    its file, and otherwise recorded as absent.
    """
    locs = readings.select("location_id").distinct()
    wanted = locs.select("location_id", F.explode(calendar(start, end)).alias("day"))
    held = held_files(readings).select("location_id", "day").filter(F.col("day").isNotNull()).distinct()
    open_days = wanted.join(held, ["location_id", "day"], "left_anti")
    listed = parse_listing(listing).select("location_id", "day", "path").distinct()
    fetch = open_days.join(listed, ["location_id", "day"], "inner")
    absent = open_days.join(listed, ["location_id", "day"], "left_anti")
    return fetch.select("location_id", "day", "path"), absent
