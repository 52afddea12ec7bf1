"""Plan shape: native expressions only, no nested-loop spatial join, pushed-down scans,
one exchange for the daily features."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from airshed.plans import air_quality, merged, readings, sites
from airshed.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_aqi_has_no_python_and_one_exchange(spark, sf0001):
    p = plan(air_quality.daily_aqi(spark, sf0001))
    assert "Python" not in p
    assert p.count("Exchange hashpartitioning") == 1


def test_scan_prunes_columns(spark, sf0001):
    p = plan(air_quality.daily_aqi(spark, sf0001))
    assert "file_name" not in p.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in p else True


def test_radius_join_is_an_equi_join(spark, sf0001):
    p = plan(sites.station_monitor_bridge(spark, sf0001))
    assert "NestedLoop" not in p and "Cartesian" not in p


def test_merged_pipeline_is_native(spark, sf0001):
    p = plan(merged.weather_aq_merge(spark, sf0001))
    assert "Python" not in p and "NestedLoop" not in p


def test_merged_table_never_shuffles_by_monitor_alone(spark, sf0001):
    p = plan(merged.weather_aq_merge(spark, sf0001))
    assert re.search(r"BroadcastHashJoin \[location_id#\d+L?\], \[location_id#\d+L?\], LeftSemi", p)
    assert not re.search(r"hashpartitioning\(location_id#\d+L?, \d+\)", p)


def test_single_monitor_filter_is_pushed_down(spark, sf0001):
    df = readings.readings_scan(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "location_id" in text and "7331" in text


@pytest.mark.parametrize("job", [readings.readings_resample, readings.nowcast_pm, readings.nowcast_ozone])
def test_hourly_series_scan_readings_once(spark, sf0001, job):
    assert plan(job(spark, sf0001)).count("FileScan") == 1


def test_date_grid_scores_readings_once(spark, scratch):
    rows = [(m, 1, f"2024-01-0{day}T0{hour}:00:00Z", "pm25", 5.0 + hour) for m, day in ((1, 1), (2, 2)) for hour in range(3)]
    readings_table = spark.createDataFrame(rows, "location_id long, sensors_id long, datetime string, parameter string, value double")
    readings_table.write.parquet(f"{scratch}/aq_readings.parquet")
    grid = air_quality.location_date_grid(spark, scratch)
    assert not [f for f in grid.inputFiles() if "aq_readings" in f]
    got = sorted((r.location_id, r.date.day, r.has_data) for r in grid.collect())
    assert got == [(1, 1, True), (1, 2, False), (2, 1, False), (2, 2, True)]


def test_tasks_read_small_parts_of_the_readings(spark, scratch):
    """Four files that count as 10 MB each: Spark alone would give them all to one task."""
    spark.range(4).select(F.col("id").alias("location_id")).repartition(4, "location_id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/aq_readings.parquet")
    sizes = {"maxPartitionBytes": "128m", "openCostInBytes": "10m", "minPartitionNum": "1"}
    try:
        for name, size in sizes.items():
            spark.conf.set(f"spark.sql.files.{name}", size)
        assert tables.readings(spark, scratch).rdd.getNumPartitions() >= 2
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # a smaller size stays
        tables.readings(spark, scratch)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    finally:
        for name in sizes:
            spark.conf.unset(f"spark.sql.files.{name}")


def test_shuffled_readings_are_put_together_in_small_parts(spark, sf0001):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    try:
        for size, want in (("64m", "16m"), ("1m", "1m")):
            spark.conf.set(key, size)
            tables.readings(spark, sf0001)
            assert spark.conf.get(key) == want
    finally:
        spark.conf.unset(key)
