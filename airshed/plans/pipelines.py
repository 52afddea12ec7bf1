"""End-to-end jobs that write their stages: the feature pipeline, the merged
pipeline, archive ingest and the missing-file plan.

Stage outputs are Parquet folders under an output root.  A stage folder is
keyed by every parameter that shapes it (a short hash of the inputs'
locations and the settings), so a rerun with the same parameters reuses it
and a run with other parameters never picks up stale results.  Writers never
overwrite the folder they read: a registry upsert writes a new snapshot.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schemas
from airshed.functions import levels, timeparse
from airshed.operators import archive, features, hourly, merge, stations
from airshed.session import stored, use_utc
from airshed.sources import csv_files, tables


def stage_key(**params) -> str:
    """A short, stable key for a set of stage parameters."""
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def reuse_stage(spark: SparkSession, path: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """Read the stage at ``path`` if it was completed, else build, write and read it."""
    if not _exists(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def run_feature_pipeline(spark: SparkSession, data_dir: str, out_root: str) -> dict:
    """Raw readings to the filled hourly grid and the daily feature table.

    Writes ``hourly_grid`` and ``daily_features`` (partitioned by date) under
    a folder keyed by the input and returns the row counts, including rows
    dropped for an unusable time.
    """
    use_utc(spark)
    key = stage_key(stage="features", readings=tables.table_path(data_dir, "aq_readings"))
    base = os.path.join(out_root, f"features-{key}")
    readings = tables.readings(spark, data_dir)
    grid = reuse_stage(
        spark, os.path.join(base, "hourly_grid"),
        lambda: hourly.fill_missing_hours(hourly.parsed_for_grid(readings), keep_negative=False),
    )
    daily = reuse_stage(
        spark, os.path.join(base, "daily_features"), lambda: features.daily_features_from_grid(grid), ["date"]
    )
    counts = hourly.parse_utc(readings, keep_bad=True).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("utc_time").isNull()).alias("bad_time_rows")
    ).first()
    return {"path": base, "rows": counts["rows"], "bad_time_rows": counts["bad_time_rows"], "daily": daily}


def run_merged_pipeline(spark: SparkSession, data_dir: str, out_root: str,
                        radius_m: float = stations.BRIDGE_RADIUS_M, limit: int = stations.BRIDGE_LIMIT) -> DataFrame:
    """Both feeds to the merged table, writing every stage.

    Stages: a new station registry snapshot, the station-monitor bridge, the
    daily AQI table of bridged monitors and the merged table.  All are keyed
    by the inputs, radius and cap, and reused by a rerun.
    """
    use_utc(spark)
    key = stage_key(stage="merged", data=os.path.abspath(data_dir), radius=radius_m, limit=limit)
    base = os.path.join(out_root, f"merged-{key}")
    weather = tables.weather(spark, data_dir)
    monitors = tables.monitor_sites(spark, data_dir)
    reuse_stage(
        spark, os.path.join(base, "station_registry"),
        lambda: stations.upsert_registry(tables.station_registry(spark, data_dir), weather),
    )
    bridge = reuse_stage(spark, os.path.join(base, "bridge"), lambda: stations.bridge(weather, monitors, radius_m, limit))

    def scored() -> DataFrame:
        s = merge.scored_days(tables.readings(spark, data_dir), bridge)
        return s.withColumn("aqi_category", levels.category_label(F.col("aqi")))

    aqi = reuse_stage(spark, os.path.join(base, "daily_aqi"), scored, ["date"])
    return reuse_stage(spark, os.path.join(base, "merged"), lambda: merge.merge(weather, bridge, aqi.drop("aqi_category")))


MANIFEST_SCHEMA = "path string, batch string, n_rows long"
READING_FILE = T.StructType([f for f in schemas.READINGS.fields if f.name in schemas.READING_FILE_COLUMNS])
STORED_READINGS = READING_FILE.simpleString()[7:-1].replace(":", " ") + ", file_name string, landed_at timestamp, file_day date, batch string"


def _manifest(spark: SparkSession, store_root: str) -> DataFrame:
    path = os.path.join(store_root, "manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path) if _exists(spark, path) else spark.createDataFrame([], MANIFEST_SCHEMA)


def ingest_archive(spark: SparkSession, listing: DataFrame, archive_root: str, store_root: str, files_per_batch: int = 20_000) -> dict:
    """Load archive files not loaded before into the readings store.

    New valid listed paths are read as CSV with columns aligned by header, a
    bounded number at a time. Each batch goes to a folder of its own under
    ``store_root/readings``, partitioned by location and file day, and counts
    once ``store_root/manifest`` names its files: a run that fails in between
    leaves rows that :func:`archived_readings` never reads, and the next run
    loads those files again. Unreadable files are skipped, counted and retried.
    """
    valid = archive.parse_listing(listing).select("path").distinct()
    new = stored(valid.join(_manifest(spark, store_root), "path", "left_anti"))
    total = {"new_files": 0, "rows": 0, "skipped": 0}
    for paths in itertools.batched((r["path"] for r in new.toLocalIterator()), files_per_batch):
        batch = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex}"
        rows = csv_files.read_by_header(spark, [os.path.join(archive_root, p) for p in paths], READING_FILE, glob=None)
        name = F.regexp_extract("source_file", archive.PATH_PATTERN.lstrip("^"), 0)
        rows = rows.withColumn("file_name", name).withColumn("file_day", timeparse.file_day("file_name")).drop("source_file")
        folder = os.path.join(store_root, "readings", f"batch={batch}")
        rows.withColumn("landed_at", F.current_timestamp()).write.partitionBy("location_id", "file_day").parquet(folder)
        loaded = spark.read.schema("file_name string").parquet(folder).groupBy(F.col("file_name").alias("path"))
        loaded = stored(loaded.agg(F.count(F.lit(1)).alias("n_rows")).select("path", F.lit(batch).alias("batch"), "n_rows"))
        loaded.write.mode("append").parquet(os.path.join(store_root, "manifest"))
        counts = loaded.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows")).first()
        for key, n in zip(total, (len(paths), counts["rows"], len(paths) - counts["files"])):
            total[key] += n
    return total


def archived_readings(spark: SparkSession, store_root: str) -> DataFrame:
    """The readings of all files that the manifest of :func:`ingest_archive` names."""
    batches = _manifest(spark, store_root).select("batch").distinct()
    return spark.read.schema(STORED_READINGS).parquet(os.path.join(store_root, "readings")).join(batches, "batch", "left_semi").drop("batch")


def plan_missing_files(spark: SparkSession, data_dir: str, ledger_root: str, start: str, end: str) -> DataFrame:
    """Location-days to fetch; days neither held nor listed join an absence ledger.

    Absences are appended with a ``checked_at`` time and only when not already
    recorded, so the ledger keeps the first confirmation of each absent day.
    """
    fetch, absent = archive.missing_file_plan(tables.archive_listing(spark, data_dir), tables.readings(spark, data_dir), start, end)
    ledger = os.path.join(ledger_root, "absent_days")
    if _exists(spark, ledger):
        absent = absent.join(spark.read.parquet(ledger).select("location_id", "day"), ["location_id", "day"], "left_anti")
    absent.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(ledger)
    return fetch
