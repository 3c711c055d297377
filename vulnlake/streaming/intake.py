"""Intake as streams: script validation appended exactly once to accepted
and quarantine tables, and upload unpacking into the workspace file table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlake.plans.intake import FILE_COLUMNS, VALIDATION_COLUMNS, current_files
from vulnlake.sources.intake import explode_workspace_archives, validate_submissions
from vulnlake.streaming.runner import read_batches, read_stream, run_until_caught_up, write_batch


def script_validation_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> None:
    """Validate script submissions per micro-batch; accepted rows go to
    ``submissions``, rejected ones with their reason to ``quarantine``,
    each under the batch id so a replay rewrites the same rows."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        judged = validate_submissions(batch).select(*VALIDATION_COLUMNS).persist()
        write_batch(judged.filter(F.col("status") == "accepted"), f"{out_dir}/submissions", batch_id)
        write_batch(judged.filter(F.col("status") == "rejected"), f"{out_dir}/quarantine", batch_id)
        judged.unpersist()

    run_until_caught_up(stream, on_batch, checkpoint)


def read_script_validation(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Accepted and quarantined rows together (``schema`` of the judged rows)."""
    acc = read_batches(spark, f"{out_dir}/submissions", schema)
    rej = read_batches(spark, f"{out_dir}/quarantine", schema)
    return acc.unionByName(rej).select(*VALIDATION_COLUMNS)


def upload_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> None:
    """Unpack uploads per micro-batch. Members with a path are appended to
    the file log and rejected uploads to the quarantine, under the batch
    id. The current file table is the last write per path over the whole
    log, so late uploads and replays resolve exactly as in the batch job."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        members = explode_workspace_archives(batch).persist()
        write_batch(members.filter(F.col("path").isNotNull()), f"{out_dir}/members", batch_id)
        write_batch(members.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine", batch_id)
        members.unpersist()

    run_until_caught_up(stream, on_batch, checkpoint)


def read_workspace_files(spark: SparkSession, out_dir: str, member_schema: StructType) -> DataFrame:
    members = read_batches(spark, f"{out_dir}/members", member_schema)
    return current_files(members).select(*FILE_COLUMNS)
