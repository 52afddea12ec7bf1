"""Jobs over raw reading rows and reading files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import timeparse
from airshed.operators import archive, hourly, ordering, readings
from airshed.session import use_utc
from airshed.sources import tables

# Location of the busiest monitor, used by the single-monitor reports.
BUSY_LOCATION = 7331


def readings_scan(spark: SparkSession, data_dir: str, location_id: int = BUSY_LOCATION,
                  start: str | None = "2024-12-01", end: str | None = "2024-12-31") -> DataFrame:
    """One monitor's readings whose file day lies in an inclusive range.

    The file day (the local day named in the file) decides, not the reading's
    own UTC date.  An absent bound keeps all of the monitor's rows.
    """
    r = tables.readings(spark, data_dir).filter(F.col("location_id") == F.lit(location_id))
    r = r.withColumn("file_day", timeparse.file_day("file_name"))
    if start is not None and end is not None:
        r = r.filter(F.col("file_day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return r


def readings_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of pm25 or o3 in ppm; a condition on an absent column is ignored."""
    spec = {"parameter": ["pm25", "o3"], "units": "ppm", "station": "x"}
    return readings.filter_by_spec(tables.readings(spark, data_dir), spec)


def readings_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings checked for required columns and conformed to the fixed input schema."""
    return readings.conform(tables.readings(spark, data_dir))


def readings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-landed files and repeated rows collapsed to one copy each."""
    cols = [f.name for f in schemas.READINGS.fields if f.name != "landed_at"]
    return readings.dedupe_landings(tables.readings(spark, data_dir), cols)


def parameter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parameter names as written, with their row and monitor counts."""
    r = tables.readings(spark, data_dir)
    return r.groupBy("parameter").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("location_id").alias("n_locations"))


def location_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitor's first non-null name and position as carried by its readings."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    order = F.struct("utc_time", "sensors_id", "parameter", "value")
    return readings.first_attributes(parsed, "location_id", ["location", "lat", "lon"], order)


def latest_readings(spark: SparkSession, data_dir: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Each sensor's latest reading at or after ``since`` (UTC)."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    parsed = parsed.filter(F.col("utc_time") >= F.to_timestamp(F.lit(since)))
    return readings.latest_per_sensor(parsed).select("location_id", "sensors_id", "parameter", "utc_time", "value")


def latest_reading_page(spark: SparkSession, data_dir: str, location_id: int = BUSY_LOCATION,
                        page: int = 1, limit: int = 100) -> DataFrame:
    """One page of a monitor's latest readings, newest first, with 1-based positions."""
    latest = latest_readings(spark, data_dir).filter(F.col("location_id") == F.lit(location_id))
    order = [F.col("utc_time").desc(), F.col("sensors_id").asc()]
    top = latest.orderBy(*order).offset((page - 1) * limit).limit(limit)
    ranked = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit((page - 1) * limit)).cast("int"))
    return ranked.select("position", "sensors_id", "parameter", "utc_time", "value")


def reading_order(spark: SparkSession, data_dir: str, location_id: int = BUSY_LOCATION) -> DataFrame:
    """A monitor's readings in UTC time order (unusable times last) with positions.

    Positions are computed per UTC day (and per sensor for rows without a
    time) plus the day's offset, so no task sorts the whole monitor.
    """
    use_utc(spark)
    r = tables.readings(spark, data_dir).filter(F.col("location_id") == F.lit(location_id))
    parsed = hourly.parse_utc(r, keep_bad=True)
    order = [
        F.col("utc_time").asc_nulls_last(),
        F.col("sensors_id").asc_nulls_first(),
        F.col("parameter").asc_nulls_first(),
        F.col("value").asc_nulls_first(),
        F.col("landed_at").asc_nulls_first(),
        F.col("datetime").asc_nulls_first(),
    ]
    buckets = [F.col("date"), F.when(F.col("utc_time").isNull(), F.col("sensors_id"))]
    out = ordering.with_position(parsed, buckets, order)
    return out.select("position", "sensors_id", "datetime", "parameter", "value", "landed_at")


def readings_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buckets per monitor and parameter; empty hours between first and last kept."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    return readings.hourly_buckets(parsed)


def nowcast_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 and PM10 NowCast per monitor (oldest-first weighting)."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    return readings.nowcast_pm(readings.continuous_hours(parsed, ["pm25", "pm10"]))


def nowcast_pm_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 and PM10 NowCast with the EPA's newest-first weighting, beside the oldest-first one."""
    use_utc(spark)
    hours = readings.continuous_hours(hourly.parse_utc(tables.readings(spark, data_dir)), ["pm25", "pm10"])
    both = readings.nowcast_pm(hours, nowcast_epa="newest")
    return both.select("location_id", "parameter", "hour_start", "nowcast_epa", F.col("nowcast").alias("nowcast_oldest_first"))


def nowcast_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ozone NowCast per monitor."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    return readings.nowcast_ozone(readings.continuous_hours(parsed, ["o3"]))


def approx_pm25_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 98th percentile of PM2.5 per monitor and UTC month."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    v = timeparse.clean_value("value")
    pm = parsed.filter(F.lower("parameter") == "pm25").withColumn("v", v).filter(F.col("v") >= 0)
    q = F.percentile_approx("v", [0.5, 0.9, 0.98], accuracy)
    agg = pm.groupBy("location_id", F.year("utc_time").alias("year"), F.month("utc_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("location_id", "year", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p98"))


def approx_daily_monitor_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate monitors and sensors reporting per UTC day (HyperLogLog++), exact row count."""
    use_utc(spark)
    parsed = hourly.parse_utc(tables.readings(spark, data_dir))
    ok = parsed.filter(timeparse.clean_value("value").isNotNull())
    return ok.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("location_id", rsd).alias("monitors"),
        F.approx_count_distinct("sensors_id", rsd).alias("sensors"),
    )


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitor and month, reading files that landed late and how late."""
    use_utc(spark)
    return archive.late_files(tables.readings(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """Per monitor and calendar month, the days without a held readings file."""
    return archive.month_completeness(tables.readings(spark, data_dir), start, end)


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitor and year: listed archive files, those already loaded and those new."""
    return archive.ingest_report(tables.archive_listing(spark, data_dir), tables.readings(spark, data_dir))


def missing_file_plan(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """Location-days to fetch: wanted, not held, and present in the archive listing."""
    fetch, _absent = archive.missing_file_plan(
        tables.archive_listing(spark, data_dir), tables.readings(spark, data_dir), start, end
    )
    return fetch
