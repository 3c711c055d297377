"""Node samples as a stream, rolled up per cluster and UTC hour with exact
repeats dropped and samples of any lateness kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from vulnlake.streaming.runner import (latest_version, read_batches, read_stream, run_until_caught_up,
                                       use_rocksdb_state, write_batch)

PART_KEYS = ["cluster_id", "hour_start", "instance_id"]
PARTIAL_SCHEMA = StructType([
    StructField("cluster_id", StringType()), StructField("hour_start", TimestampType()),
    StructField("instance_id", StringType()), StructField("samples", LongType()),
    StructField("cpu_sum", DoubleType()), StructField("cpu_n", LongType()),
    StructField("mem_sum", DoubleType()), StructField("mem_n", LongType()),
    StructField("sent", LongType()), StructField("received", LongType())])


def node_hourly_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> None:
    """Run the stream until caught up.

    Whole-row ``dropDuplicates`` (state in RocksDB, no watermark) drops
    exact repeats wherever they arrive. Distinct instance counts are not a
    streaming aggregate, so the running aggregate is kept one level finer,
    per (cluster, hour, instance), in update mode; each micro-batch writes
    the keys it changed under its batch id, and the hourly view sums them.
    """
    use_rocksdb_state(spark)
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob).dropDuplicates()
    partial = (stream.withColumn("hour_start", F.date_trunc("hour", "start_time"))
               .groupBy(*PART_KEYS)
               .agg(F.count(F.lit(1)).alias("samples"),
                    F.sum("cpu_user_percent").alias("cpu_sum"), F.count("cpu_user_percent").alias("cpu_n"),
                    F.sum("mem_used_percent").alias("mem_sum"), F.count("mem_used_percent").alias("mem_n"),
                    F.sum("network_sent_bytes").alias("sent"),
                    F.sum("network_received_bytes").alias("received")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    run_until_caught_up(partial, on_batch, checkpoint, output_mode="update")


def read_node_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly roll-up from the latest partial of every (cluster, hour, instance)."""
    parts = latest_version(read_batches(spark, out_dir, PARTIAL_SCHEMA), PART_KEYS)
    return (parts.groupBy("cluster_id", "hour_start")
            .agg(F.sum("samples").alias("samples"), F.count(F.lit(1)).alias("instances"),
                 (F.sum("cpu_sum") / F.sum("cpu_n")).alias("avg_cpu"),
                 (F.sum("mem_sum") / F.sum("mem_n")).alias("avg_mem"),
                 F.sum("sent").alias("sent_bytes"), F.sum("received").alias("received_bytes")))


def node_hourly_batch(samples: DataFrame) -> DataFrame:
    """The same roll-up computed in one batch over the whole table."""
    d = samples.dropDuplicates().withColumn("hour_start", F.date_trunc("hour", "start_time"))
    return (d.groupBy("cluster_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("samples"), F.count_distinct("instance_id").alias("instances"),
                 F.avg("cpu_user_percent").alias("avg_cpu"), F.avg("mem_used_percent").alias("avg_mem"),
                 F.sum("network_sent_bytes").alias("sent_bytes"),
                 F.sum("network_received_bytes").alias("received_bytes")))
