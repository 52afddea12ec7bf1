"""Stages are rebuilt when, and only when, what they read has changed. The stages are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.plans import refresh


def test_saved_stages_equal_fresh_ones(spark, scratch):
    kind = schemas.TABLES["city_landmarks"]

    def write(name, rows):
        spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    stages = {
        "left": refresh.Stage(("city_landmarks",), lambda df: df.select("city")),
        "both": refresh.Stage(("left", "cities"), lambda a, b: a.crossJoin(b.select(F.col("name").alias("other")))),
    }
    cities = spark.createDataFrame([], schemas.TABLES["cities"])
    cities.write.parquet(f"{scratch}/cities")
    paths = {"city_landmarks": write("one", [("a", "x")]), "cities": f"{scratch}/cities"}
    run = lambda p: [(e["stage"], e["rebuilt"], e["n_rows"]) for e in refresh.refresh(spark, p, f"{scratch}/out", stages)]
    assert run(paths) == [("left", True, 1), ("both", True, 0)]
    assert run(paths) == [("left", False, 1), ("both", False, 0)]
    spark.createDataFrame([("b", "y")], kind).write.mode("append").parquet(paths["city_landmarks"])
    assert run(paths) == [("left", True, 2), ("both", True, 0)]


def test_a_broken_off_stage_is_built_again(spark, scratch):
    spark.createDataFrame([("a", "x")], schemas.TABLES["city_landmarks"]).write.parquet(f"{scratch}/t")

    def fails(df):
        raise RuntimeError("broken off")

    with pytest.raises(RuntimeError):
        refresh.refresh(spark, {"city_landmarks": f"{scratch}/t"}, f"{scratch}/out", {"s": refresh.Stage(("city_landmarks",), fails)})
    done = refresh.refresh(spark, {"city_landmarks": f"{scratch}/t"}, f"{scratch}/out", {"s": refresh.Stage(("city_landmarks",), lambda df: df)})
    assert done[0]["rebuilt"] and done[0]["n_rows"] == 1
