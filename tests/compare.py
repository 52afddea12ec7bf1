"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import math
import os

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "aq_readings", "weather_days", "monitor_sites", "station_registry", "archive_listing",
    "cities", "city_landmarks", "advice_levels", "forecast_requests", "profile_updates", "poster_requests",
]


def data_root() -> str:
    """The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    columns = columns or spark_df.columns
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck(data_dir, sql), columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
    return len(left)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
