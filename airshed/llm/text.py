"""Small helpers the text operators share.

Words are runs of characters other than the blank and ``\\t \\n \\v \\f \\r``.
That is also how ``bytes.split()`` cuts, and ``bytes.lower()`` changes A-Z
only, so whole UTF-8 texts are handled as bytes without decoding them.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def raw_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def partitions(spark: SparkSession) -> int:
    """Shuffle partitions of the session, which its owner sets to suit the data's size."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def crc_remainder(column: str, divisor: int) -> Column:
    """crc32 of the column written as text, modulo ``divisor``; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def range_edges(df: DataFrame, key: str, n: int) -> list:
    """Ascending lower edges that cut ``key`` into at most ``n`` ranges of like size.

    The edges are values of the column, so the first row of range ``i`` has
    the key ``edges[i]``. Only the key column is read; the driver gets ``n``
    values at most.
    """
    share = [i / n for i in range(1, n)]
    cuts = df.agg(F.percentile_approx(key, share, 10 * n)).first()[0] if share else []
    first = df.agg(F.min(key)).first()[0]
    return sorted({x for x in [first, *(cuts or [])] if x is not None})


def range_of(key: Column, edges: list) -> Column:
    """Index of the range of ``key``; null keys and keys below the first edge go to range 0."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= F.lit(edges[mid]), search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, max(0, len(edges) - 1)).cast("int")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so that Spark knows its size and broadcasts it only if small."""
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
