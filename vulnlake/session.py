"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder that cluster jobs must use to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting, and Arrow for the few Python stages.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "vulnlake") -> SparkSession:
    """A local[cores] session with the library's base settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "16g")
    if not SparkContext._active_spark_context and not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="vulnlake-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder, shared by driver and executors, for intermediate tables.

    It is the one that ``spark.checkpoint.dir`` names. Only a local session
    without that setting gets a fresh folder of its own; on a cluster a
    missing setting is an error, because files on one machine's disk are
    invisible to the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    known = context._jsc.sc().getCheckpointDir()
    if known.isDefined():
        return known.get().rstrip("/")
    if not context.master.startswith("local[") and context.master != "local":
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vulnlake-ckpt-"))
    return context._jsc.sc().getCheckpointDir().get().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder; whoever writes makes it."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return it read back. Later plans start from the written files instead
    of recomputing the lineage (and a lost executor cannot force the
    recomputation either); columnar files keep later scans pruned."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished steps. Spark does
    so once the driver's garbage collector finds that no plan needs them,
    which on a driver with little to do can take very long."""
    spark._jvm.System.gc()
