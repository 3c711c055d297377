"""The code analysis job over submissions arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vulnlake.plans.scoring import CodeAnalysis, accepted_snippets
from vulnlake.session import materialize
from vulnlake.streaming.runner import read_stream, run_until_caught_up, write_batch


def analysis_stream(spark: SparkSession, source: str, schema: StructType, silver: DataFrame,
                    out_dir: str, checkpoint: str, model=None, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> None:
    """Analyse each micro-batch's accepted submissions against a catalog
    snapshot (written once before the stream starts) and write the
    reports under the batch id."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    catalog = materialize(silver, "analysis-catalog")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        report = CodeAnalysis(accepted_snippets(batch), catalog, model=model).report()
        write_batch(report, out_dir, batch_id)

    run_until_caught_up(stream, on_batch, checkpoint)


def read_analysis(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch_id")
