"""Inputs that vary: headers, repeated manifest entries, padded dates, few rows."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.timeparse import parse_request_date
from airshed.operators.forecast import permuted
from airshed.streaming.landing import first_landings


def test_a_file_over_several_batches_is_stored_once(spark):
    at = datetime.datetime(2024, 1, 1)
    batch = spark.createDataFrame([("f", at, i) for i in range(2)], "file_name string, landed_at timestamp, value int")
    manifest = spark.createDataFrame([("f", at)] * 3, "file_name string, first_landed timestamp")
    assert first_landings(batch, manifest).count() == 2


def test_request_dates_ignore_white_space(spark):
    rows = spark.createDataFrame([("\t2024-02-01\n",), (" 20240201 ",), ("2024-02-30",)], "d string")
    assert [r[0] for r in rows.select(parse_request_date("d")).collect()] == [datetime.date(2024, 2, 1)] * 2 + [None]


def test_values_move_across_few_rows(spark):
    rows = spark.range(33).select(F.col("id").cast("string").alias("item_id"), F.current_date().alias("timestamp"), F.col("id").alias("x"))
    got = permuted(rows, "x", 3).collect()
    assert sorted(r.x for r in got) == list(range(33)) and len({r.item_id for r in got}) == 33
    assert sum(str(r.x) == r.item_id for r in got) < 8
