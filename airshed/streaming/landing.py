"""Structured Streaming jobs over landed reading files.

Reading files land in a folder, usually a day after the local day they cover,
sometimes weeks late, and now and then a second time.  These jobs consume
them:

- :func:`start_ingest` takes in each file once (the rows of its first
  landing), however late, and appends the parsed rows to a readings store.
- :func:`start_latest` keeps each sensor's latest reading current,
  :func:`start_latest_by_parameter` that of each monitor and pollutant.
- :func:`start_alerts` keeps the alerts of unhealthy air current.
- :func:`start_daily_aqi` keeps the daily AQI table current, recomputing only
  the monitor-days touched by newly taken files.

Exactly once
------------
Progress is tracked in the query checkpoint.  Each micro-batch writes its
output under a folder named after its batch id (``batch=<id>``) in overwrite
mode, so a batch replayed after a failure rewrites the same folders instead
of adding rows.  The file manifest (``file_name, first_landed``) is read only
from batches before the current one.  There is no watermark: a backfilled
file is taken whenever it arrives; a second landing of a taken file is
ignored.

Current tables
--------------
Batches write only the rows they change.  Every :data:`EPOCH` batches a new
epoch folder begins with a snapshot of the table so far, and readers use the
newest epoch whose snapshot is complete: one snapshot and at most that many
deltas, however long the stream has run.  Nothing that a reader may be using is
replaced or removed; epochs before the newest two can be archived at any time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed import schemas
from airshed.functions import aqi as aqi_fn
from airshed.functions import levels, timeparse
from airshed.operators import alerts, features, hourly, readings
from airshed.session import small_splits


EPOCH = 100  # batches from one snapshot to the next
SNAPSHOT = -1  # takes the place of a batch id, before all others


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _earlier_batches(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when there are none)."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(root)
    return df.filter(F.col("batch") < F.lit(batch_id)).drop("batch")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "batch=*")))) > 0


MANIFEST_SCHEMA = "file_name string, first_landed timestamp"
STORE_COLUMNS = ["location_id", "sensors_id", "parameter", "value", "utc_time", "file_name", "landed_at"]
STORE_SCHEMA = "location_id bigint, sensors_id bigint, parameter string, value double, utc_time timestamp, file_name string, landed_at timestamp"


def first_landings(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of each file's first landing: for files taken before, only rows of
    that same landing (its rows may span micro-batches); for new files, the
    rows with the file's smallest ``landed_at`` in the batch."""
    # a file that spans several batches has an entry for each
    m = manifest.groupBy("file_name").agg(F.min("first_landed").alias("first_landed"))
    j = batch.join(m, "file_name", "left")
    first = F.coalesce(F.col("first_landed"), F.min("landed_at").over(Window.partitionBy("file_name")))
    return j.withColumn("_first", first).filter(F.col("landed_at") == F.col("_first")).drop("first_landed", "_first")


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of reading rows with the declared schema."""
    reader = small_splits(spark).readStream.schema(schemas.READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _take_new_files(batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """Write this batch's first-landing rows and manifest entries; return the rows."""
    spark = batch.sparkSession
    manifest_root = os.path.join(out_root, "manifest")
    store_root = os.path.join(out_root, "readings")
    manifest = _earlier_batches(spark, manifest_root, batch_id, MANIFEST_SCHEMA)
    taken = first_landings(batch, manifest)
    rows = taken.withColumn("utc_time", timeparse.utc_instant("datetime")).select(*STORE_COLUMNS)
    rows = rows.persist()
    rows.write.mode("overwrite").parquet(_batch_dir(store_root, batch_id))
    rows.groupBy("file_name").agg(F.min("landed_at").alias("first_landed")).write.mode("overwrite").parquet(
        _batch_dir(manifest_root, batch_id)
    )
    return rows


def start_ingest(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Take each newly landed file once into ``out_root/readings``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        _take_new_files(batch, batch_id, out_root).unpersist()

    return _start(read_landing(spark, landing, max_files_per_trigger), run, checkpoint, available_now)


def read_store(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything taken in so far by :func:`start_ingest` or :func:`start_daily_aqi`."""
    return spark.read.schema(STORE_SCHEMA + ", batch long").parquet(os.path.join(out_root, "readings")).drop("batch")


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------- latest ----

LATEST_SCHEMA = "location_id bigint, sensors_id bigint, parameter string, utc_time timestamp, value double"


LATEST_KEYS = ["location_id", "sensors_id"]


def _usable(stream: DataFrame) -> DataFrame:
    """Readings with a usable time and value."""
    parsed = stream.withColumn("utc_time", timeparse.utc_instant("datetime")).withColumn(
        "value", timeparse.clean_value("value")
    )
    return parsed.filter(F.col("utc_time").isNotNull() & F.col("value").isNotNull())


def latest_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: one state row per sensor holding its latest reading."""
    return readings.latest_per_sensor(_usable(stream))


def start_latest(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each sensor's latest reading under ``out_root/latest``.

    The streaming aggregation keeps one state row per sensor (its latest
    reading so far), so an older reading arriving late never replaces a newer
    one.  In update mode each micro-batch emits only the sensors it changed;
    they are written as that batch's delta, and :func:`read_latest` takes each
    sensor's row from its newest batch.
    """
    root = os.path.join(out_root, "latest")

    def run(updates: DataFrame, batch_id: int) -> None:
        _write_changes(updates, root, LATEST_SCHEMA, LATEST_KEYS, batch_id)

    return _start(latest_updates(read_landing(spark, landing, max_files_per_trigger)), run, checkpoint, available_now, "update")


def _epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs whose snapshot is complete."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "epoch=*", f"batch={SNAPSHOT}", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(f.getPath().getParent().getParent().getName().removeprefix("epoch=")) for f in found)


def _write_changes(rows: DataFrame, root: str, schema: str, keys: list[str], batch_id: int) -> None:
    """Write the rows that a batch changes; the first batch of an epoch writes a snapshot of all earlier ones before."""
    spark, epoch = rows.sparkSession, batch_id // EPOCH
    folder = os.path.join(root, f"epoch={epoch}")
    if epoch not in _epochs(spark, root):
        before = _current(spark, root, schema, keys, epoch * EPOCH)
        before.write.mode("overwrite").parquet(os.path.join(folder, f"batch={SNAPSHOT}"))
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def _current(spark: SparkSession, root: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Each key's row from the newest batch that wrote it, of all batches or those before ``before``."""
    epochs = [e for e in _epochs(spark, root) if before is None or e * EPOCH < before]
    if not epochs:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(os.path.join(root, f"epoch={epochs[-1]}"))
    if before is not None:
        df = df.filter(F.col("batch") < before)
    values = [c for c in df.columns if c not in keys and c != "batch"]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, out_root: str) -> DataFrame:
    return _current(spark, os.path.join(out_root, "latest"), LATEST_SCHEMA, LATEST_KEYS)


PARAMETER_KEYS = ["location_id", "parameter"]


def start_latest_by_parameter(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest reading of each monitor and lower-case parameter, over all its sensors.

    Equal times are decided by the larger value, then the smaller sensor id. The
    state holds one row per monitor and parameter.
    """
    root = os.path.join(out_root, "latest_by_parameter")
    usable = _usable(read_landing(spark, landing, max_files_per_trigger)).withColumn("parameter", F.lower("parameter"))
    order = F.struct("utc_time", "value", -F.col("sensors_id"))
    newest = usable.groupBy(*PARAMETER_KEYS).agg(F.max_by(F.struct("sensors_id", "utc_time", "value"), order).alias("r"))

    def run(updates: DataFrame, batch_id: int) -> None:
        _write_changes(updates, root, LATEST_SCHEMA, PARAMETER_KEYS, batch_id)

    return _start(newest.select(*PARAMETER_KEYS, "r.*"), run, checkpoint, available_now, "update")


def read_latest_by_parameter(spark: SparkSession, out_root: str) -> DataFrame:
    return _current(spark, os.path.join(out_root, "latest_by_parameter"), LATEST_SCHEMA, PARAMETER_KEYS)


# ------------------------------------------------------------- alerts ----

ALERT_SCHEMA = "location_id bigint, parameter string, started_at timestamp, last_high_at timestamp, peak double"
ALERT_KEYS = ["location_id", "parameter", "started_at"]


def start_alerts(spark: SparkSession, landing: str, out_root: str, checkpoint: str, limits: dict[str, float] = alerts.LIMITS,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts of unhealthy air under ``out_root/alerts``, late readings included.

    Each batch joins its high readings to the alerts so far of the same monitors
    and writes only those that change. An alert that ends up in an earlier one
    is written with an empty ``last_high_at``, which takes it off the table.
    """
    root = os.path.join(out_root, "alerts")

    def run(batch: DataFrame, batch_id: int) -> None:
        high = alerts.high_readings(batch, limits).persist()
        known = _current(batch.sparkSession, root, ALERT_SCHEMA, ALERT_KEYS, batch_id).filter("last_high_at IS NOT NULL")
        known = known.join(high.select(*PARAMETER_KEYS).distinct(), PARAMETER_KEYS, "left_semi")
        _write_changes(alerts.changes(known, high), root, ALERT_SCHEMA, ALERT_KEYS, batch_id)
        high.unpersist()

    return _start(read_landing(spark, landing, max_files_per_trigger), run, checkpoint, available_now)


def read_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    return _current(spark, os.path.join(out_root, "alerts"), ALERT_SCHEMA, ALERT_KEYS).filter("last_high_at IS NOT NULL")


# ---------------------------------------------------------- daily AQI ----

DAILY_AQI_SCHEMA = "location_id bigint, date date, aqi int, main_pollutant string, level string"


def daily_aqi_for(rows: DataFrame) -> DataFrame:
    """Daily AQI of stored reading rows (``utc_time`` already parsed)."""
    parsed = rows.withColumn("date", F.to_date("utc_time")).withColumn("hour", F.hour("utc_time")).withColumn(
        "location", F.lit(None).cast("string")
    ).filter(F.col("utc_time").isNotNull())
    grid = hourly.fill_missing_hours(hourly.co_partition(parsed), keep_negative=False)
    scored = aqi_fn.score_features(features.daily_features_from_grid(grid))
    return scored.select("location_id", "date", "aqi", "main_pollutant", levels.health_level(F.col("aqi")).alias("level"))


def start_daily_aqi(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``out_root/daily_aqi`` equal to the daily AQI of all first-landing rows.

    Each micro-batch takes in its new files, finds the (location, UTC day)
    pairs they touch, recomputes only those days from the readings store
    (a semi-join prunes the store to them) and writes them as the batch's
    delta; :func:`read_daily_aqi` takes each day from its newest batch.
    """
    aqi_root = os.path.join(out_root, "daily_aqi")
    store_root = os.path.join(out_root, "readings")

    def run(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_rows = _take_new_files(batch, batch_id, out_root)
        touched = new_rows.filter(F.col("utc_time").isNotNull()).select(
            "location_id", F.to_date("utc_time").alias("date")
        ).distinct()
        store = s.read.schema(STORE_SCHEMA + ", batch long").parquet(store_root).filter(F.col("batch") <= F.lit(batch_id))
        store = store.withColumn("date", F.to_date("utc_time"))
        affected = store.join(touched, ["location_id", "date"], "left_semi").drop("date", "batch")
        _write_changes(daily_aqi_for(affected), aqi_root, DAILY_AQI_SCHEMA, ["location_id", "date"], batch_id)
        new_rows.unpersist()

    return _start(read_landing(spark, landing, max_files_per_trigger), run, checkpoint, available_now)


def read_daily_aqi(spark: SparkSession, out_root: str) -> DataFrame:
    return _current(spark, os.path.join(out_root, "daily_aqi"), DAILY_AQI_SCHEMA, ["location_id", "date"])
