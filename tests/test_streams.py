"""Streams match their batch form after restarts, late files and re-landed files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import features, readings
from airshed.functions import aqi as aqi_fn
from airshed.streaming import landing


def _file_rows(loc, day, landed, values):
    name = f"locationid={loc}/year={day:%Y}/month={day:%m}/location-{loc}-{day:%Y%m%d}.csv.gz"
    return [
        (loc, loc * 10 + i % 2, "site", f"{day:%Y-%m-%d}T{h:02d}:00:00Z", 1.0, 2.0, "pm25", "ug", v, name, landed)
        for i, (h, v) in enumerate(values)
    ]


def chunks():
    """Made-up landings: three days of one monitor, a re-landing with other values,
    and a file that lands weeks late."""
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    def t(d, h=6):
        return dt.datetime.combine(d, dt.time(h))

    first = _file_rows(7, d1, t(d2), [(h, 10.0 + h) for h in range(14)]) + _file_rows(8, d1, t(d2), [(0, 5.0), (1, 7.0)])
    second = _file_rows(7, d2, t(d3), [(h, 20.0) for h in range(24)])
    again = _file_rows(7, d1, t(d3, 9), [(h, 99.0) for h in range(24)])
    late = _file_rows(8, d3, t(dt.date(2024, 4, 1)), [(h, 3.0 * h) for h in range(20)])
    return [first, second + again, late]


def run(spark, scratch, start):
    land, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    every = []
    for i, rows in enumerate(chunks()):
        every += rows
        spark.createDataFrame(rows, schemas.READINGS).write.parquet(os.path.join(land, f"chunk_{i}"))
        start(spark, os.path.join(land, "*"), out, ckpt).awaitTermination()
    return out, spark.createDataFrame(every, schemas.READINGS)


def first_landing_rows(all_rows):
    first = all_rows.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return all_rows.join(first, ["file_name", "landed_at"], "left_semi")


def test_ingest_takes_first_landing_once(spark, scratch):
    out, every = run(spark, scratch, landing.start_ingest)
    got = landing.read_store(spark, out)
    want = first_landing_rows(every)
    assert got.count() == want.count()
    assert got.filter(F.col("value") == 99.0).count() == 0
    assert got.filter(F.col("landed_at") >= F.lit(dt.datetime(2024, 4, 1))).count() == 20


def test_daily_aqi_stream_matches_batch(spark, scratch):
    out, every = run(spark, scratch, landing.start_daily_aqi)
    got = {(r.location_id, r.date): r.aqi for r in landing.read_daily_aqi(spark, out).collect()}
    batch = aqi_fn.score_features(features.daily_features(first_landing_rows(every)))
    want = {(r.location_id, r.date): r.aqi for r in batch.collect()}
    assert got == want and len(want) >= 3


def test_latest_stream_matches_batch(spark, scratch):
    out, every = run(spark, scratch, landing.start_latest)
    got = {(r.location_id, r.sensors_id): (r.utc_time, r.value) for r in landing.read_latest(spark, out).collect()}
    parsed = every.withColumn("utc_time", F.to_timestamp("datetime"))
    want = {(r.location_id, r.sensors_id): (r.utc_time, r.value) for r in readings.latest_per_sensor(parsed).collect()}
    assert got == want


def test_alerts_follow_late_and_repeated_readings(spark, scratch, monkeypatch):
    """Made-up readings: a late one joins two alerts, another opens one before them, and all land again; snapshots come every other batch."""
    monkeypatch.setattr(landing, "EPOCH", 2)
    day, landed = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)
    steps = [[(0, 60.0), (4, 70.0), (9, 5.0)], [(2, 55.5)], [(7, 80.0), (12, float("inf")), (13, 56.0)], [(2, 55.5), (4, 70.0)], [(1, 90.0)]]
    want = [{(0, 0, 60.0), (4, 4, 70.0)}, {(0, 4, 70.0)}, {(0, 4, 70.0), (7, 7, 80.0), (13, 13, 56.0)}]
    want += [want[2], {(0, 4, 90.0), (7, 7, 80.0), (13, 13, 56.0)}]
    land, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    for i, (step, alerts) in enumerate(zip(steps, want)):
        spark.createDataFrame(_file_rows(7, day, landed, step), schemas.READINGS).write.parquet(os.path.join(land, f"chunk_{i}"))
        landing.start_alerts(spark, os.path.join(land, "*"), out, ckpt).awaitTermination()
        got = landing.read_alerts(spark, out).select("*", F.hour("started_at").alias("a"), F.hour("last_high_at").alias("b")).collect()
        assert {(r.a, r.b, r.peak) for r in got} == alerts and len(got) == len(alerts)


def test_current_tables_read_one_snapshot_and_few_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "EPOCH", 3)
    schema, root = "k long, v long", os.path.join(scratch, "table")
    for batch in [0, 1, 2, 3, 4, 4, 5, 6, 7]:  # batch 4 is replayed
        rows = spark.createDataFrame([(batch % 4, batch), (100 + batch, batch)], schema)
        landing._write_changes(rows, root, schema, ["k"], batch)
    now = landing._current(spark, root, schema, ["k"])
    assert {r.k: r.v for r in now.collect()} == {0: 4, 1: 5, 2: 6, 3: 7} | {100 + b: b for b in range(8)}
    assert {os.path.basename(os.path.dirname(f)) for f in now.inputFiles()} == {"batch=-1", "batch=6", "batch=7"}
    assert {r.v for r in landing._current(spark, root, schema, ["k"], 3).collect()} == {0, 1, 2}


def test_latest_by_parameter_takes_all_sensors(spark, scratch):
    out, every = run(spark, scratch, landing.start_latest_by_parameter)
    got = {(r.location_id, r.parameter): (r.utc_time, r.value, r.sensors_id) for r in landing.read_latest_by_parameter(spark, out).collect()}
    want = {}
    for r in every.withColumn("t", F.to_timestamp("datetime")).collect():
        key, row = (r.location_id, r.parameter), (r.t, r.value, -r.sensors_id)
        want[key] = max(want.get(key, row), row)
    assert got == {k: (t, v, -s) for k, (t, v, s) in want.items()}
