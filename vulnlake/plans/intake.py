"""Intake jobs: script validation with a quarantine, workspace archive
unpacking, the current workspace file table and prefix listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.session import materialize, scratch_path
from vulnlake.sources.intake import explode_workspace_archives, validate_submissions
from vulnlake.sources.tables import read_table

VALIDATION_COLUMNS = ["request_id", "machine_id", "workspace_id", "file_name", "status",
                      "reject_reason", "print_file", "code", "code_chars"]
MEMBER_COLUMNS = ["request_id", "member_pos", "workspace_id", "path", "content", "size", "reason"]
FILE_COLUMNS = ["path", "workspace_id", "content", "size", "last_modified", "request_id"]


def script_intake_validation(requests: DataFrame) -> DataFrame:
    return validate_submissions(requests).select(*VALIDATION_COLUMNS)


def write_script_intake(requests: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Sink: accepted submissions and rejected ones (with their reason) as
    two Parquet tables. The bodies are decoded once, for both."""
    judged = materialize(script_intake_validation(requests), "intake-judged")
    judged.where("status = 'accepted'").write.mode("overwrite").parquet(accepted_path)
    judged.where("status = 'rejected'").drop("code", "code_chars").write.mode("overwrite").parquet(quarantine_path)


def workspace_archive_members(requests: DataFrame) -> DataFrame:
    return explode_workspace_archives(requests).select(*MEMBER_COLUMNS)


def current_files(members: DataFrame, columns: list[str] = ("content", "size")) -> DataFrame:
    """Last write wins per path (received time, request id, member position).
    Of a member's own columns only ``columns`` are kept.

    ``max_by`` is a partially combined aggregate: each task keeps only its
    newest version of every path before the shuffle, so a path written by a
    third of all uploads still moves one row per task.
    """
    order = F.struct("received_at", "request_id", "member_pos")
    newest = F.max_by(F.struct("workspace_id", *columns, "received_at", "request_id"), order)
    return (members.filter(F.col("path").isNotNull())
            .groupBy("path").agg(newest.alias("w"))
            .select("path", "w.workspace_id", *[f"w.{c}" for c in columns],
                    F.col("w.received_at").alias("last_modified"), "w.request_id"))


def workspace_files_current(requests: DataFrame) -> DataFrame:
    return current_files(explode_workspace_archives(requests))


def upsert_files(current: DataFrame, incoming_members: DataFrame) -> DataFrame:
    """Apply new upload members to a stored file table: last write wins per
    path, nothing is removed. The stored table's ``last_modified`` is the
    received time of the write that produced it."""
    stored = current.select("path", "workspace_id", "content", "size",
                            F.col("last_modified").alias("received_at"), "request_id",
                            F.lit(2 ** 31 - 1).alias("member_pos"))
    # A stored row already beat every member of its own request, so its
    # position compares as the greatest.
    incoming = incoming_members.filter(F.col("path").isNotNull()).select(
        "path", "workspace_id", "content", "size", "received_at", "request_id", "member_pos")
    return current_files(stored.unionByName(incoming))


def prefix_listing(files: DataFrame, prefix: str = "workspaces/") -> DataFrame:
    """Immediate children of ``prefix``: directories once, files with size
    and time, and their ``total``. The listing is written once and then counted,
    so the files are read once."""
    if not prefix.endswith("/"):
        prefix = prefix + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    under = files.filter(F.col("path").startswith(prefix)
                         & (F.char_length("path") > len(prefix))).select(
        rest.alias("rest"), "size", "last_modified")
    is_dir = F.instr(F.col("rest"), "/") > 0
    children = (under.select(
        F.when(is_dir, F.concat(F.substring_index(F.col("rest"), "/", 1), F.lit("/")))
         .otherwise(F.col("rest")).alias("name"),
        F.when(is_dir, F.lit("dir")).otherwise(F.lit("file")).alias("kind"),
        F.when(is_dir, F.lit(None).cast("bigint")).otherwise(F.col("size")).alias("size"),
        F.when(is_dir, F.lit(None).cast("timestamp")).otherwise(F.col("last_modified")).alias("last_modified"))
        .groupBy("name", "kind").agg(F.max("size").alias("size"),
                                     F.max("last_modified").alias("last_modified")))
    children = materialize(children, "listing")
    return children.select("name", "kind", "size", "last_modified", F.lit(children.count()).cast("long").alias("total"))


def script_intake_validation_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes accepted and quarantined submissions and returns both."""
    accepted, quarantine = (scratch_path(spark, f"scripts-{name}") for name in ("accepted", "quarantine"))
    write_script_intake(read_table(spark, base_dir, "intake_requests"), accepted, quarantine)
    return spark.read.parquet(accepted).unionByName(spark.read.parquet(quarantine), allowMissingColumns=True)


def workspace_archive_members_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace_archive_members(read_table(spark, base_dir, "intake_requests"))


def workspace_prefix_listing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    members = explode_workspace_archives(read_table(spark, base_dir, "intake_requests"))
    return prefix_listing(current_files(members, ["size"]))
