"""Status of analysis tickets from job-run tables.

Input tables: ``tickets(ticket_id, run_id)`` (run id NULL when no run was
started), ``runs(run_id, life_cycle_state, result_state, state_message)``,
``tasks(run_id, task_key, task_run_id, life_cycle_state, result_state,
state_message)`` and ``outputs(run_id, notebook_output)`` keyed by run or
task run id. An optional ``error`` in ``outputs`` says why an output could not
be fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.numeric import quantile
from vulnlake.sources.intake import validate_submissions
from vulnlake.sources.tables import read_table

# Life-cycle states after which a run no longer changes.
FINAL_STATES = ["TERMINATED", "SKIPPED", "INTERNAL_ERROR"]


def run_status(tickets: DataFrame, runs: DataFrame, tasks: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per ticket: NOT_FOUND without a known run; RUNNING until the run's
    life cycle is final; then SUCCESS (with each task's output, or the
    run's own output when it has no tasks; a task without a run id gets an
    error, as does an output that could not be fetched), FAILED with the state message as reason, or UNKNOWN."""
    error = F.col("error") if "error" in outputs.columns else F.lit(None).cast("string")
    out = outputs.select("run_id", "notebook_output", error.alias("output_error"))
    task_rows = (tasks.join(out.withColumnRenamed("run_id", "task_run_id"), "task_run_id", "left")
                 .select("run_id", F.struct(
                     "task_key", F.col("task_run_id").alias("run_id"),
                     F.coalesce("life_cycle_state", F.lit("UNKNOWN")).alias("life_cycle_state"),
                     F.coalesce("result_state", F.lit("UNKNOWN")).alias("result_state"),
                     "state_message", F.col("notebook_output").alias("output"),
                     F.when(F.col("task_run_id").isNull(), F.lit("The task was never started"))
                     .otherwise(F.col("output_error")).alias("error")).alias("t")))
    per_run = task_rows.groupBy("run_id").agg(F.sort_array(F.collect_list("t")).alias("tasks"))
    j = (tickets.join(runs, "run_id", "left").join(per_run, "run_id", "left")
         .join(out.withColumnRenamed("notebook_output", "run_output"), "run_id", "left"))
    known = F.col("run_id").isNotNull() & F.col("life_cycle_state").isNotNull()
    final = F.col("life_cycle_state").isin(*FINAL_STATES)
    status = (F.when(~known, F.lit("NOT_FOUND")).when(~final, F.lit("RUNNING"))
              .when(F.col("result_state") == "SUCCESS", F.lit("SUCCESS"))
              .when(F.col("result_state") == "FAILED", F.lit("FAILED")).otherwise(F.lit("UNKNOWN")))
    no_tasks = F.coalesce(F.size("tasks"), F.lit(0)) <= 0
    success_tasks = F.transform(F.col("tasks"), lambda t: t.withField(
        "output", F.when(t["run_id"].isNotNull(), t["output"])))
    hide_output = F.transform(F.col("tasks"), lambda t: t.withField("output", F.when(F.lit(False), t["output"]))
                              .withField("error", F.lit(None).cast("string")))
    return j.select(
        "ticket_id", F.when(known, F.col("run_id")).alias("run_id"), status.alias("status"),
        F.when(status == "FAILED", F.col("state_message")).alias("reason"),
        F.when(status == "UNKNOWN", F.col("result_state")).alias("result_state"),
        F.when((status == "SUCCESS") & no_tasks, F.col("run_output")).alias("result"),
        F.when((status == "SUCCESS") & no_tasks, F.col("output_error")).alias("error"),
        F.when(status == "SUCCESS", success_tasks).when(known, hide_output).alias("tasks"))


def scan_service_levels(requests: DataFrame, tickets: DataFrame, runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per day of arrival: accepted submissions, how their scans ended, succeeded
    scans of which an output is missing, and how many seconds users waited for a
    result (p50 and p95)."""
    accepted = validate_submissions(requests).where("status = 'accepted'").select("request_id", "received_at")
    absent = F.col("output").isNull() | F.col("output.error").isNotNull()
    by_task = tasks.groupBy("run_id").agg(F.bool_or(absent | F.col("task_run_id").isNull()).alias("_task_missing"))
    known = runs.join(by_task, "run_id", "left").select(
        "run_id", "life_cycle_state", "result_state", "end_time", F.coalesce("_task_missing", absent).alias("_missing"))
    ended = F.col("life_cycle_state").isin(*FINAL_STATES)
    state = (F.when(F.col("ticket_id").isNull(), None).when(F.col("life_cycle_state").isNull(), "not_found").when(~ended, "running")
             .when(F.col("result_state") == "SUCCESS", "succeeded").when(F.col("result_state") == "FAILED", "failed").otherwise("unknown"))
    wait = (F.unix_micros("end_time") - F.unix_micros("received_at")) / 1e6
    rows = (accepted.join(tickets.select("ticket_id", "request_id", "run_id"), "request_id", "left").join(known, "run_id", "left")
            .withColumn("state", state).withColumn("wait", F.when(F.col("state") == "succeeded", wait)))
    return rows.groupBy(F.to_date("received_at").alias("scan_date")).agg(
        F.count_distinct("request_id").alias("submissions"), F.count_if(F.col("ticket_id").isNull()).alias("without_ticket"),
        F.count("ticket_id").alias("tickets"),
        *[F.count_if(F.col("state") == name).alias(name) for name in ("not_found", "running", "succeeded", "failed", "unknown")],
        F.count_if((F.col("state") == "succeeded") & F.col("_missing")).alias("missing_output"),
        quantile(0.5, "wait").alias("wait_p50"), quantile(0.95, "wait").alias("wait_p95"))


def scan_service_levels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_service_levels(*(read_table(spark, base_dir, name) for name in (
        "intake_requests", "scan_tickets", "scan_runs", "scan_run_tasks")))
