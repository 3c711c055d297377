"""JSON-lines datasets of labelled code samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType


def _reader(spark: SparkSession, schema: StructType | str | None) -> DataFrameReader:
    reader = spark.read.option("mode", "PERMISSIVE")
    return reader if schema is None else reader.schema(schema)


def read_code_dataset(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a JSON-lines code dataset; the schema is inferred unless given.

    Records of unknown shape are kept: a line that does not parse under the
    given schema lands in ``_corrupt_record`` instead of failing the read.
    """
    if not path or not str(path).strip():
        raise ValueError("a dataset path is required")
    return _reader(spark, schema).json(str(path).strip())


def parse_code_lines(lines: DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """Samples of a dataset whose lines are the rows of ``lines`` (one string
    column), as ``read_code_dataset`` reads them from files. Blank lines hold
    no sample."""
    spark = lines.sparkSession
    held = lines.where(lines[lines.columns[0]].isNotNull())
    # Spark's reader takes a dataset of strings, but only its JVM side offers that.
    strings = getattr(held._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(_reader(spark, schema)._jreader.json(strings), spark)
