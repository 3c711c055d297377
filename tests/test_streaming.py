"""Stream jobs fed file by file, stopped and restarted, against the batch results."""

import os

import pytest
from pyspark.sql import functions as F
from vulnlake.plans import intake
from vulnlake.plans.scoring import code_analysis_query
from vulnlake.sources.intake import explode_workspace_archives, validate_submissions
from vulnlake.streaming import intake as intake_stream
from vulnlake.streaming import jobs
from vulnlake.streaming.nodes import node_hourly_batch, node_hourly_stream, read_node_hourly
from vulnlake.streaming.usage import read_usage_totals, usage_totals_stream


def _land(df, folder, parts, order_col, start, stop):
    """Write slices ``start..stop-1`` of ``df`` (split into ``parts`` by
    arrival order) as separate files, one landing at a time."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order_col)))
    for i in range(start, stop):
        ranked.filter(F.col("_slice") == i + 1).drop("_slice").coalesce(1) \
            .write.parquet(os.path.join(folder, f"slice-{i:03d}"))


def _run_twice(spark, tmp_path, df, order, job, parts=6):
    land = str(tmp_path / "land")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(df, land, parts, order, 0, parts // 2)
    job(spark, f"{land}/*", df.schema, out, ck, max_files_per_trigger=1)
    _land(df, land, parts, order, parts // 2, parts)
    job(spark, f"{land}/*", df.schema, out, ck, max_files_per_trigger=1)
    return out


def test_usage_stream_matches_batch(spark, sf01, tmp_path):
    usage = spark.read.parquet(f"{sf01}/billable_usage.parquet")
    # Land every row twice (the copy in a later slice) to test cross-batch de-duplication.
    doubled = usage.unionByName(usage.withColumn("usage_end_time", F.col("usage_end_time")))
    out = _run_twice(spark, tmp_path, doubled, ["usage_start_time", "record_id"], usage_totals_stream)
    got = read_usage_totals(spark, out)
    want = (usage.dropDuplicates(["record_id"]).groupBy("workspace_id", "usage_date", "sku_name")
            .agg(F.count("record_id").alias("records"),
                 F.sum("usage_quantity").cast("decimal(38,18)").alias("quantity")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_node_stream_matches_batch(spark, sf01, tmp_path):
    samples = spark.read.parquet(f"{sf01}/node_samples.parquet")
    out = _run_twice(spark, tmp_path, samples, ["end_time", "instance_id"], node_hourly_stream)
    got = {(r["cluster_id"], r["hour_start"]): r for r in read_node_hourly(spark, out).collect()}
    want = {(r["cluster_id"], r["hour_start"]): r for r in node_hourly_batch(samples).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["samples"], g["instances"], g["sent_bytes"], g["received_bytes"]) == \
            (w["samples"], w["instances"], w["sent_bytes"], w["received_bytes"])
        for c in ("avg_cpu", "avg_mem"):
            assert (g[c] is None and w[c] is None) or g[c] == pytest.approx(w[c], rel=1e-12)


def test_script_stream_matches_batch(spark, sf01, tmp_path):
    requests = spark.read.parquet(f"{sf01}/intake_requests.parquet")
    out = _run_twice(spark, tmp_path, requests, ["received_at", "request_id"],
                     intake_stream.script_validation_stream)
    schema = validate_submissions(requests.limit(0)).select(*intake.VALIDATION_COLUMNS).schema
    got = intake_stream.read_script_validation(spark, out, schema)
    assert sorted(got.collect()) == sorted(intake.script_intake_validation(requests).collect())


def test_upload_stream_matches_batch(spark, sf01, tmp_path):
    requests = spark.read.parquet(f"{sf01}/intake_requests.parquet")
    out = _run_twice(spark, tmp_path, requests, ["received_at", "request_id"], intake_stream.upload_stream)
    schema = explode_workspace_archives(requests.limit(0)).schema
    got = intake_stream.read_workspace_files(spark, out, schema)
    assert sorted(got.collect()) == sorted(intake.workspace_files_current(requests).collect())


def test_stream_jobs_read_tables_of_several_files(spark, sf01, tmp_path):
    for table in ("catalog_releases", "billable_usage"):
        rows = spark.read.parquet(f"{sf01}/{table}.parquet")
        rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (jobs.catalog_stream_sync_query, jobs.usage_stream_daily_totals_query):
        found = sorted(job(spark, str(tmp_path)).collect())
        assert found and found == sorted(job(spark, sf01).collect())


def test_code_analysis_stream_reads_submissions_from_several_files(spark, sf01, tmp_path):
    for table in ("catalog_releases", "intake_requests"):
        spark.read.parquet(f"{sf01}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = jobs.code_analysis_stream_query(spark, str(tmp_path)).select("request_id", "label", "question")
    assert found.count() and sorted(found.collect()) == sorted(code_analysis_query(spark, sf01).select(*found.columns).collect())
