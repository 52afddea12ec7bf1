"""Session settings the jobs rely on.

All timestamps are UTC instants and every derived date and hour is a UTC date
and hour, so the jobs pin the session time zone to UTC.  Lineage is cut with
``DataFrame.checkpoint`` into the folder named by ``spark.checkpoint.dir``;
a cluster names a shared folder there, and only a session without one (a
local test session) gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SPLIT_MB = 16

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "airshed") -> SparkSession:
    """A session configured for the jobs; on a cluster pass the master URL."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def small_splits(spark: SparkSession) -> SparkSession:
    """Let a task read at most ``SPLIT_MB`` of files, or of small shuffled parts put together; smaller sizes set for the session stay.

    A reading takes about five bytes in Parquet and ten in a shuffle, but hundreds in memory, so with
    Spark's 128 and 64 MB a task that groups or sorts what it reads would hold millions of them.
    """
    size_of = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if size_of(spark.conf.get(key)) > SPLIT_MB << 20:
            spark.conf.set(key, f"{SPLIT_MB}m")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the cluster; a fresh local one only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="airshed-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written under the checkpoint folder and read again, by ``reader`` if given.

    Spark then knows its size: it broadcasts a small table by itself and
    shuffles one that has outgrown ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
