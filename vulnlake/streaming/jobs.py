"""Stream jobs over the landed tables of a base folder, each run until it
has caught up and answered from its sink tables. Checkpoints and sink
folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.plans.intake import VALIDATION_COLUMNS
from vulnlake.plans.catalog_job import read_table_version
from vulnlake.session import scratch_path
from vulnlake.sources.intake import explode_workspace_archives, validate_submissions
from vulnlake.sources.tables import read_table
from vulnlake.streaming import catalog as catalog_stream
from vulnlake.streaming import intake as intake_stream
from vulnlake.streaming.nodes import node_hourly_stream, read_node_hourly
from vulnlake.streaming.usage import read_usage_totals, usage_totals_stream


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _source(base_dir: str, table: str) -> dict:
    """Stream source arguments of a landed table, be it one file or a folder of
    files. The path is a pattern, as a stream takes a plain path for a folder."""
    return {"source": f"{base_dir.rstrip('/')}/{table}.{{parquet}}"}


def usage_stream_daily_totals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "usage-stream")
    schema = read_table(spark, base_dir, "billable_usage").schema
    usage_totals_stream(spark, schema=schema, out_dir=out, checkpoint=ck,
                        **_source(base_dir, "billable_usage"))
    return read_usage_totals(spark, out)


def node_hourly_utilisation_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "node-stream")
    schema = read_table(spark, base_dir, "node_samples").schema
    node_hourly_stream(spark, schema=schema, out_dir=out, checkpoint=ck,
                       **_source(base_dir, "node_samples"))
    return read_node_hourly(spark, out)


def script_stream_validation_query(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "script-stream")
    requests = read_table(spark, base_dir, "intake_requests")
    intake_stream.script_validation_stream(spark, schema=requests.schema, out_dir=out, checkpoint=ck,
                                           **_source(base_dir, "intake_requests"))
    judged = validate_submissions(requests.limit(0)).select(*VALIDATION_COLUMNS).schema
    return intake_stream.read_script_validation(spark, out, judged)


def upload_stream_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "upload-stream")
    requests = read_table(spark, base_dir, "intake_requests")
    intake_stream.upload_stream(spark, schema=requests.schema, out_dir=out, checkpoint=ck,
                                **_source(base_dir, "intake_requests"))
    member_schema = explode_workspace_archives(requests.limit(0)).schema
    return intake_stream.read_workspace_files(spark, out, member_schema)


def catalog_stream_sync_query(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "catalog-stream")
    releases = read_table(spark, base_dir, "catalog_releases")
    catalog_stream.catalog_sync_stream(spark, schema=releases.schema, out_dir=out, checkpoint=ck,
                                       **_source(base_dir, "catalog_releases"))
    return read_table_version(spark, out, "outcomes")


def code_analysis_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    from vulnlake.plans.catalog import CatalogRun
    from vulnlake.streaming.analysis import analysis_stream, read_analysis
    out, ck = _dirs(spark, "analysis-stream")
    requests = read_table(spark, base_dir, "intake_requests")
    silver = CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True).silver
    analysis_stream(spark, silver=silver, schema=requests.schema, out_dir=out, checkpoint=ck,
                    **_source(base_dir, "intake_requests"))
    return read_analysis(spark, out)
