"""Intermediate tables of one job, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.session import free_shuffles, scratch_path


BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in small batches: they can hold whole texts or matrices."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class Scratch:
    """A new folder under the session's shared checkpoint folder.

    ``keep`` writes a table there and returns it read back, which cuts the
    lineage: a lost executor costs no more than the files being read.
    ``drop`` deletes a table that this object wrote, once nothing reads it
    any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        bound_batches(spark)
        self.folder = scratch_path(spark, name)
        self._made = 0
        self._paths: dict[int, str] = {}

    def path(self, name: str) -> str:
        self._made += 1
        return f"{self.folder}/{name}-{self._made}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def free_shuffles(self) -> None:
        free_shuffles(self.spark)

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
