"""Global positions in a sort order, computed without a single-task window.

A ``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are cut into buckets that are contiguous in the order (for
example one UTC day of readings); each bucket is numbered by a window
partitioned on the bucket, and the buckets' starting offsets come from a
small table of bucket counts (one row per bucket), which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, buckets: list[Column], order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's rank in ``order``.

    ``buckets`` must be a prefix of the order: every row of an earlier bucket
    sorts before every row of a later one, and the buckets' own order is the
    ascending order of the bucket columns as listed (nulls last).
    """
    keyed = df.withColumns({f"_b{i}": b for i, b in enumerate(buckets)})
    bcols = [f"_b{i}" for i in range(len(buckets))]
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*bcols).orderBy(*order)))
    counts = keyed.groupBy(*bcols).agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = [F.col(c).asc_nulls_last() for c in bcols]
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    joined = local.join(F.broadcast(offsets), [local[c].eqNullSafe(offsets[c]) for c in bcols], "inner")
    out = joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_local", "_offset", *[offsets[c] for c in bcols]).drop(*bcols)
