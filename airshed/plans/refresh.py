"""Keeping the merged training table current: only stages whose inputs changed are rebuilt.

A stage's inputs are known by the names, sizes and times of their files and, for
the stages it reads, by those stages' own inputs. Every saved table is entered in a
catalogue with that record once it is complete. A stage whose inputs are
in the catalogue is reused; others are written to a new folder, so a table in use is never
overwritten and a broken-off one never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import merge, stations
from airshed.session import small_splits, use_utc

CATALOGUE = "stage string, inputs map<string, string>, folder string, n_rows long"


class Stage(NamedTuple):
    """A saved table: the tables and earlier stages it reads, in the order in which ``build`` takes them."""

    reads: tuple[str, ...]
    build: Callable[..., DataFrame]


STAGES = {
    "registry": Stage(("station_registry", "weather_days"), stations.upsert_registry),
    "bridge": Stage(("weather_days", "monitor_sites"), stations.bridge),
    "aqi": Stage(("aq_readings", "bridge"), merge.scored_days),
    "merged": Stage(("weather_days", "bridge", "aqi"), merge.merge),
}


def files_record(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files under ``path``; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
    about = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, about))


def saved_stages(spark: SparkSession, root: str) -> list[dict]:
    """The catalogue under ``root``: a row for each time a stage was built."""
    try:
        return [r.asDict() for r in spark.read.schema(CATALOGUE).parquet(f"{root}/catalogue").collect()]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def refresh(spark: SparkSession, paths: dict[str, str], root: str, stages: dict[str, Stage] = STAGES) -> list[dict]:
    """Bring all ``stages`` under ``root`` up to date with the Parquet tables at ``paths``.

    Returns each stage's catalogue entry with ``rebuilt``; its table is the Parquet folder ``folder``.
    """
    small_splits(use_utc(spark))
    records = {name: files_record(spark, path) for name, path in paths.items()}
    held = {name: spark.read.schema(schemas.TABLES[name]).parquet(path) for name, path in paths.items()}
    saved = {(e["stage"], *sorted(e["inputs"].items())): e for e in saved_stages(spark, root)}
    done = []
    for name, stage in stages.items():
        inputs = {r: records[r] for r in stage.reads}
        entry = saved.get((name, *sorted(inputs.items())))
        rebuilt = entry is None
        if rebuilt:
            folder = f"{root}/{name}-{uuid.uuid4().hex}"
            stage.build(*(held[r] for r in stage.reads)).write.parquet(folder)
            entry = {"stage": name, "inputs": inputs, "folder": folder, "n_rows": spark.read.parquet(folder).count()}
            spark.createDataFrame([entry], CATALOGUE).coalesce(1).write.mode("append").parquet(f"{root}/catalogue")
        held[name] = spark.read.parquet(entry["folder"])
        records[name] = hashlib.sha256(repr(sorted(inputs.items())).encode()).hexdigest()
        done.append(entry | {"rebuilt": rebuilt})
    return done
