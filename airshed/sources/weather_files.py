"""Station-year weather CSV files, ``<year>/<station id>.csv``.

Such files come from several exports, whose headers differ. Columns are aligned by
name; a station id that the rows lack comes from the file's name. Files that
can't be used are skipped, and a report says what each file had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schemas
from airshed.sources import csv_files


def header_report(spark: SparkSession, root: str | list[str], headers: DataFrame, schema: T.StructType, required: tuple[str, ...]) -> DataFrame:
    """Per file: ``status`` (``read``, ``empty``, or ``unusable`` without a required column), and its ``absent`` and ``unknown`` columns."""
    names = F.array(*[F.lit(c) for c in schema.names])
    # the listing that every reader makes; unlike a scan it has files without a single byte
    paths = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*").text(root).inputFiles()
    listed = spark.createDataFrame([(p,) for p in paths], "source_file string")
    slashes = lambda path: F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")  # local paths are written with one slash or three
    found = listed.join(headers, slashes("source_file") == slashes("_file"), "left")
    usable = F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains("_header", c))
    status = F.when(F.col("_header").isNull(), "empty").when(usable, "read").otherwise("unusable")
    present = F.array_compact("_header")
    return found.select("source_file", status.alias("status"), F.array_except(names, present).alias("absent"), F.array_except(present, names).alias("unknown"))


def read_station_years(spark: SparkSession, root: str | list[str], schema: T.StructType = schemas.WEATHER, required: tuple[str, ...] = ("date",)) -> tuple[DataFrame, DataFrame]:
    """All rows of the usable files under ``root``, and the report on every file.

    Absent columns are null, unknown ones are left out, and empty text is null.
    """
    headers = csv_files.file_headers(spark, root)
    rows = csv_files.read_by_header(spark, root, schema, required=required, headers=headers)
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields if isinstance(f.dataType, T.StringType)}
    rows = rows.withColumns(texts).withColumn("station_id", F.coalesce("station_id", F.url_decode(F.regexp_extract("source_file", r"([^/]+)\.csv(\.gz)?$", 1))))
    return rows.select(schema.names), header_report(spark, root, headers[0], schema, required)
