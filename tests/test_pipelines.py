"""Pipelines write their stages, reuse them on a rerun and never load a file twice."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import shutil

from pyspark.sql import functions as F

from airshed.plans import pipelines


def test_feature_pipeline_writes_and_reuses(spark, sf0001, scratch):
    first = pipelines.run_feature_pipeline(spark, sf0001, scratch)
    assert os.path.isdir(os.path.join(first["path"], "daily_features"))
    assert first["bad_time_rows"] > 0
    again = pipelines.run_feature_pipeline(spark, sf0001, scratch)
    assert again["path"] == first["path"]
    assert again["daily"].count() == first["daily"].count()
    assert "date" in first["daily"].columns


def test_merged_pipeline_stages(spark, sf0001, scratch):
    merged = pipelines.run_merged_pipeline(spark, sf0001, scratch)
    n = merged.count()
    base = [d for d in os.listdir(scratch) if d.startswith("merged-")]
    assert len(base) == 1
    for stage in ("station_registry", "bridge", "daily_aqi", "merged"):
        assert os.path.isdir(os.path.join(scratch, base[0], stage))
    assert pipelines.run_merged_pipeline(spark, sf0001, scratch).count() == n
    pipelines.run_merged_pipeline(spark, sf0001, scratch, radius_m=5000.0)
    assert len([d for d in os.listdir(scratch) if d.startswith("merged-")]) == 2


def _write_file(root, rel, header, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")


def test_archive_ingest_loads_each_file_once(spark, scratch):
    archive = os.path.join(scratch, "archive")
    header = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value"
    a = "locationid=5/year=2024/month=01/location-5-20240101.csv.gz"
    b = "locationid=5/year=2024/month=01/location-5-20240102.csv.gz"
    bad = "locationid=5/year=2024/month=01/location-5-20240103.csv.gz"
    _write_file(archive, a, header, ["5,1,x,2024-01-01T00:00:00Z,1.0,2.0,pm25,ug,3.5"])
    _write_file(archive, b, ",".join(reversed(header.split(","))), ["4.5,ug,pm25,2.0,1.0,2024-01-02T00:00:00Z,x,1,5"])
    os.makedirs(os.path.join(archive, os.path.dirname(bad)), exist_ok=True)
    with open(os.path.join(archive, bad), "wb") as fh:
        fh.write(b"\x1f\x8b\x08\x00broken")  # made up for the test: a corrupt gzip stream
    ts = dt.datetime(2024, 1, 5)
    listing = spark.createDataFrame([(a, 10, ts), (b, 10, ts), (bad, 5, ts), ("_SUCCESS", 0, ts)],
                                    "path string, size_bytes bigint, last_modified timestamp")
    store = os.path.join(scratch, "store")
    first = pipelines.ingest_archive(spark, listing, archive, store)
    assert first == {"new_files": 3, "rows": 2, "skipped": 1}
    got = pipelines.archived_readings(spark, store)
    assert sorted((r.value, r.location_id, str(r.file_day)) for r in got.collect()) == [(3.5, 5, "2024-01-01"), (4.5, 5, "2024-01-02")]
    second = pipelines.ingest_archive(spark, listing, archive, store)
    assert second["rows"] == 0 and second["new_files"] == 1
    # what a run wrote before it failed, without a manifest entry, isn't read
    first_batch = next(d for d in sorted(os.listdir(os.path.join(store, "readings"))) if d.startswith("batch="))
    shutil.copytree(os.path.join(store, "readings", first_batch), os.path.join(store, "readings", "batch=failed"))
    assert pipelines.archived_readings(spark, store).count() == 2


def test_archive_ingest_in_several_batches(spark, scratch):
    header = "location_id,datetime,parameter,value"
    paths = [f"locationid=5/year=2024/month=01/location-5-202401{d:02d}.csv.gz" for d in range(1, 6)]
    for d, path in enumerate(paths, 1):
        _write_file(os.path.join(scratch, "archive"), path, header, [f"5,2024-01-{d:02d}T00:00:00Z,pm25,{d}.5"])
    listing = spark.createDataFrame([(p, 1, None) for p in paths], "path string, size_bytes bigint, last_modified timestamp")
    store = os.path.join(scratch, "store")
    assert pipelines.ingest_archive(spark, listing, os.path.join(scratch, "archive"), store, 2) == {"new_files": 5, "rows": 5, "skipped": 0}
    assert sorted(r.value for r in pipelines.archived_readings(spark, store).collect()) == [1.5, 2.5, 3.5, 4.5, 5.5]


def test_missing_file_ledger_appends_once(spark, sf0001, scratch):
    fetch = pipelines.plan_missing_files(spark, sf0001, scratch, "2024-01-01", "2024-01-31")
    fetch.count()
    ledger = spark.read.parquet(os.path.join(scratch, "absent_days"))
    n = ledger.count()
    pipelines.plan_missing_files(spark, sf0001, scratch, "2024-01-01", "2024-01-31").count()
    assert spark.read.parquet(os.path.join(scratch, "absent_days")).count() == n
    assert ledger.filter(F.col("checked_at").isNull()).count() == 0
    assert pipelines.plan_missing_files(spark, sf0001, scratch, "2024-02-01", "2024-01-01").count() == 0
