"""Whitening of embeddings: projections on the strongest components, scaled to unit variance.

Entries are turned into integers, so that sums over any number of rows are exact
and come out alike in any order. Each task adds up its own rows; the driver gets
sums of the size of one vector or one matrix, from a bounded number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm import feast

STEPS = 64  # of an entry of 1.0
SHIFT = 1_000_000
ROWS = 4096  # handled together
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def vectors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of the rows that have ``length`` finite entries."""
    for b in batches:
        for start in range(0, b.num_rows, ROWS):
            part = b.slice(start, ROWS)
            column = part.column(1)
            fits = (column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == length)
            rows = np.flatnonzero(fits)
            entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
            with np.errstate(invalid="ignore", over="ignore"):
                steps = np.floor(STEPS * entries)
                good = (np.abs(steps) < 2.0**52).all(1)  # false for NaN, which nulls are here too
            yield part.column(0).take(pa.array(rows[good])), steps[good].astype(np.int64) + SHIFT


def total(df: DataFrame, length: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all usable rows of what ``of`` gives for a block of vectors."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from put(sum((of(x) for _, x in vectors(batches, length)), start=0))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from put(sum((np.frombuffer(x, kind) for b in batches for x in b.column(0).to_pylist()), start=0))

    def put(found: np.ndarray | int) -> Iterator[pa.RecordBatch]:
        if not isinstance(found, int):
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(found).tobytes()], pa.binary())], ["sum"])

    shape = of(np.zeros((0, length), np.int64))
    kind = shape.dtype
    parts = df.mapInArrow(each, "sum binary")
    groups = max(1, math.isqrt(df.sparkSession.sparkContext.defaultParallelism))
    rows = parts.repartition(groups).mapInArrow(joined, "sum binary").collect()
    return sum((np.frombuffer(r[0], kind) for r in rows), start=np.zeros(shape.size, kind)).reshape(shape.shape)


def whitened(rows: DataFrame, components: int = 32) -> DataFrame:
    """Projections of every embedding on the strongest components of all of them, scaled to unit variance.

    Takes ``vec_id`` and ``embedding``. An entry ``c`` becomes ``x = floor(64 c) +
    1000000``. Rows whose vector is null or has an entry that is null, not finite or
    beyond 2**46 are dropped, as are those of another length than most. Returns
    per row and component, numbered from 1 by falling variance: ``n`` (rows used),
    ``deviation`` (sum over entries of ``(n x - sum of x)**2``, null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (largest difference of the results' covariance from the identity). Components
    without variance are left out, so equal vectors give no rows. Rows with equal or null ids are kept.
    """
    df = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = df.where("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))").groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").limit(1).collect()
    if not most:
        return df.sparkSession.createDataFrame([], WHITENED)
    length = most[0][0]

    sums = total(df, length, lambda x: np.append(x.sum(0), len(x)))
    n, sums = int(sums[-1]), sums[:-1]
    if not n:
        return df.sparkSession.createDataFrame([], WHITENED)
    centre = np.array([s // n for s in sums.tolist()])  # whole numbers keep the products exact
    beside = np.array([s % n / n for s in sums.tolist()])

    def products(x: np.ndarray) -> np.ndarray:
        d = (x - centre).astype(float)
        return d.T @ d

    covariance = total(df, length, products) / n - np.outer(beside, beside)
    values, directions = feast.largest(covariance, components)
    project = directions / np.sqrt(values)
    k = len(values)

    def scaled(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - beside) @ project

    def moments(x: np.ndarray) -> np.ndarray:
        y = scaled(x)
        return np.vstack([y.T @ y, y.sum(0)])

    found = total(df, length, moments) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(k)).max(initial=0.0))
    explained = values / np.trace(covariance) if k else values

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in vectors(batches, length):
            m = len(x)
            away = n * (x - centre) - np.round(beside * n).astype(np.int64)
            size = np.square(away.astype(float)).sum(1)
            deviation = pa.array(np.repeat(np.square(away).sum(1), k), mask=np.repeat(size >= 2.0**63, k))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                deviation, pa.array(scaled(x).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
            ], [c.split()[0] for c in WHITENED.split(", ")])

    return df.mapInArrow(projected, WHITENED)
