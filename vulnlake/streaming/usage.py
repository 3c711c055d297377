"""Billing records as a stream: de-duplicated by record id, totalled per
workspace, day and SKU, with no record dropped for lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from vulnlake.streaming.runner import (latest_version, read_batches, read_stream, run_until_caught_up,
                                       use_rocksdb_state, write_batch)

KEYS = ["workspace_id", "usage_date", "sku_name"]
TOTALS_SCHEMA = StructType([
    StructField("workspace_id", StringType()), StructField("usage_date", DateType()),
    StructField("sku_name", StringType()), StructField("records", LongType()),
    StructField("quantity", DecimalType(38, 18))])


def usage_totals_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> None:
    """Run the stream until caught up.

    ``dropDuplicates(record_id)`` keeps every seen id in the state store
    (RocksDB, no watermark, since no record may be dropped as late), and the
    running totals per key are a streaming aggregate in update mode: each
    micro-batch writes the new totals of the keys it touched to the totals
    table under its batch id.
    """
    use_rocksdb_state(spark)
    stream = (read_stream(spark, source, schema, max_files_per_trigger, file_glob)
              .select("record_id", *KEYS, "usage_quantity")
              .dropDuplicates(["record_id"]))
    totals = stream.groupBy(*KEYS).agg(F.count("record_id").alias("records"),
                                       F.sum("usage_quantity").cast("decimal(38,18)").alias("quantity"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    run_until_caught_up(totals, on_batch, checkpoint, output_mode="update")


def read_usage_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the latest written row of every key."""
    rows = read_batches(spark, out_dir, TOTALS_SCHEMA)
    return latest_version(rows, KEYS).select(*TOTALS_SCHEMA.fieldNames())
