"""The stored files of the uploaded workspaces, and their scan.

The file table has one row per path, its contents lie beside it, each once under
its digest. Uploads update both in place of rewriting them. A scan asks the model
about contents it hasn't seen yet, so copies of a file and files that stayed as
they were cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlake.functions.timefn import DEFAULT_AS_OF
from vulnlake.operators.keyed_table import KeyedTable
from vulnlake.plans.intake import FILE_COLUMNS, current_files
from vulnlake.plans.scoring import score_snippets
from vulnlake.session import materialize, scratch_path
from vulnlake.sources.intake import explode_workspace_archives
from vulnlake.sources.tables import read_table

FILES = (StructType().add("path", "string").add("workspace_id", "string").add("digest", "string").add("size", "long")
         .add("last_modified", "timestamp").add("request_id", "long"))
CONTENTS = StructType().add("digest", "string").add("content", "binary")
SCORES = StructType().add("digest", "string").add("probability_vulnerable", "double").add("error", "string")
FINDINGS = (StructType().add("path", "string").add("workspace_id", "string").add("request_id", "long").add("label", "string")
            .add("probability_vulnerable", "double").add("confidence", "double").add("error", "string"))


def judged_contents(contents: DataFrame, model=None) -> DataFrame:
    """Per row of ``contents`` (digest, content) the probability that its whole
    text is vulnerable. Content that isn't UTF-8 or on which the model fails gets
    an error, which leaves other contents alone."""
    texts = contents.select("digest", F.col("content").cast("string").alias("code"))
    readable = F.is_valid_utf8("code")
    scored = score_snippets(texts.where(readable), model, key="digest").select(
        "digest", F.col("prob_vulnerable").alias("probability_vulnerable"),
        F.when(F.col("error").isNotNull(), F.lit("model_failed")).alias("error"))
    return scored.union(texts.where(~readable).select("digest", F.lit(None).cast("double"), F.lit("bad_utf8")))


class WorkspaceStore:
    """The tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = KeyedTable(spark, f"{folder}/files", FILES, ["path"])
        self.contents = KeyedTable(spark, f"{folder}/contents", CONTENTS, ["digest"], compared=["digest"])
        self.scores = KeyedTable(spark, f"{folder}/scores", SCORES, ["digest"])
        self.findings = KeyedTable(spark, f"{folder}/findings", FINDINGS, ["path"])

    def ingest(self, requests: DataFrame) -> None:
        """Apply uploads: the last write of each path wins, in whatever order
        the uploads are ingested, and nothing is removed."""
        members = explode_workspace_archives(requests).where("path is not null")
        members = materialize(members.withColumn("digest", F.sha2("content", 256)), "workspace-members")
        # Contents first: a file is never listed before its content is there.
        new = members.select("digest").distinct().join(self.contents.read().select("digest"), "digest", "left_anti")
        self.contents.merge(members.join(new, "digest", "left_semi").groupBy("digest").agg(F.any_value("content").alias("content")))
        incoming = materialize(current_files(members, ["digest", "size"]), "workspace-writes")
        stored = self.files.read().join(incoming.select("path"), "path", "left_semi")
        newest = F.max_by(F.struct(*FILES.names[1:]), F.struct("last_modified", "request_id"))
        self.files.merge(stored.select(*FILES.names).union(incoming.select(*FILES.names)).groupBy("path").agg(newest.alias("w"))
                         .select("path", "w.*"))

    def current(self) -> DataFrame:
        """Every file with its content."""
        return self.files.read().join(self.contents.read(), "digest").select(*FILE_COLUMNS)

    def scan(self, model=None) -> DataFrame:
        """One finding per file: whether the model takes its whole text for
        vulnerable, or why it can't tell (see :func:`judged_contents`)."""
        new = materialize(self.contents.read().join(self.scores.read().select("digest"), "digest", "left_anti"), "scan-contents")
        self.scores.merge(judged_contents(new, model))
        p = F.col("probability_vulnerable")
        self.findings.merge(self.files.read().join(self.scores.read(), "digest").withColumns({
            "label": F.when(p > 0.5, "VULNERABLE").when(p.isNotNull(), "SAFE"), "confidence": F.greatest(p, 1 - p)}))
        return self.findings.read()


def vulnerability_lifetimes(requests: DataFrame, model=None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each time a workspace file was vulnerable: from the upload that made it so
    to the one that fixed it, or until ``as_of`` (UTC). Versions that the model
    can't judge are left out, and uploads without the file change nothing."""
    members = explode_workspace_archives(requests).where("path is not null").withColumn("digest", F.sha2("content", 256))
    members = materialize(members.select("path", "request_id", "received_at", "member_pos", "digest", "content"), "uploaded-members")
    scores = judged_contents(members.groupBy("digest").agg(F.any_value("content").alias("content")), model)
    scores = materialize(scores.where("error is null").select("digest", (F.col("probability_vulnerable") > 0.5).alias("bad")), "upload-scores")
    last = F.max(F.struct("received_at", "member_pos", "digest")).alias("v")
    versions = members.groupBy("path", "request_id").agg(last).select("path", "request_id", "v.received_at", "v.digest").join(scores, "digest")
    # A safe version closes the run of vulnerable ones before it, if any.
    before = Window.partitionBy("path").orderBy("received_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = versions.withColumn("run", F.coalesce(F.count_if(~F.col("bad")).over(before), F.lit(0)))
    upload = F.struct("received_at", "request_id")
    ends = runs.groupBy("path", "run").agg(F.min(F.when(F.col("bad"), upload)).alias("opened"),
                                           F.min(F.when(~F.col("bad"), upload)).alias("fixed"), F.count_if("bad").alias("versions"))
    until = F.coalesce("fixed.received_at", F.to_timestamp(F.lit(as_of)))
    return ends.where("versions > 0").select(
        "path", F.col("opened.request_id").alias("opened_request_id"), F.col("opened.received_at").alias("opened_at"),
        F.col("fixed.request_id").alias("fixed_request_id"), F.col("fixed.received_at").alias("fixed_at"), "versions",
        (F.unix_seconds(until) - F.unix_seconds("opened.received_at")).alias("open_seconds"))


def stored_workspaces(spark: SparkSession, base_dir: str) -> WorkspaceStore:
    """A new store with all landed uploads."""
    store = WorkspaceStore(spark, scratch_path(spark, "workspaces"))
    store.ingest(read_table(spark, base_dir, "intake_requests"))
    return store


def workspace_files_current_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_workspaces(spark, base_dir).current()


def workspace_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_workspaces(spark, base_dir).scan()


def vulnerability_lifetimes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return vulnerability_lifetimes(read_table(spark, base_dir, "intake_requests"))
