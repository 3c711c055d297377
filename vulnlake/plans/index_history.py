"""A stored search index that can be asked as of any time.

``refresh_index`` follows the catalog lake: it reads the changes of silver that
it hasn't seen yet and embeds only the entries that these add or rewrite. Nothing
stored is ever altered. An entry's row says since when it holds, and it holds
until the next change of the same entry, so a search sees the index as it stood
when the request was made, whatever happened later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.operators.keyed_table import content_digest
from vulnlake.operators.ranking import COSINE, FUSED, best_entries, gathered
from vulnlake.operators.textindex import query_words, term_vectors
from vulnlake.plans.catalog import CONTENT
from vulnlake.plans.catalog_job import last_step_id, synced_warehouse
from vulnlake.plans.search import KEYS, listed
from vulnlake.session import materialize
from vulnlake.sources.tables import read_table
from vulnlake.streaming.runner import write_batch

END_OF_TIME = "9999-01-01"
VERSION = [*KEYS, "release_id", "step"]


def _last_indexed(spark: SparkSession, folder: str) -> int:
    try:
        return spark.read.parquet(f"{folder}/entries").agg(F.max("batch_id")).first()[0]
    except Exception as exc:  # not refreshed yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return -1


def refresh_index(spark: SparkSession, lake: str) -> None:
    """Bring the index under ``<lake>/index`` up to date with the lake's silver
    catalog. A refresh that broke off is repeated by the next one."""
    folder, done = f"{lake.rstrip('/')}/index", last_step_id(spark, lake)
    before = _last_indexed(spark, folder)
    if before >= done:
        return
    landed = spark.read.parquet(f"{lake}/status").select("release_id", F.col("landed_at").alias("since")).distinct()
    changes = (spark.read.parquet(f"{lake}/silver_feed").where(F.col("batch_id").between(before + 1, done))
               .where("change_type != 'update_preimage'").withColumnsRenamed({"commit_release_id": "release_id", "batch_id": "step"})
               .join(landed, "release_id"))
    terms = materialize(term_vectors(changes.where("change_type != 'delete'"), VERSION, "search_text"), "index-terms")
    write_batch(terms, f"{folder}/postings", done)
    lengths = terms.groupBy(*VERSION).agg(F.sum("tf").alias("length"))
    entries = changes.join(lengths, VERSION, "left").select(
        *VERSION, "since", "commit_seq", (F.col("change_type") == "delete").alias("gone"), "title", "likelihood_of_exploit", "length", content_digest(CONTENT).alias("content"))
    write_batch(entries, f"{folder}/entries", done)


def entry_changes(spark: SparkSession, lake: str) -> DataFrame:
    """Every state of every entry, its removals included, with the times between
    which it held. A release that was applied again counts as it was applied last."""
    handled = spark.read.parquet(f"{lake}/status").groupBy("release_id").agg(F.max("batch_id").alias("step"))
    entries = spark.read.parquet(f"{lake}/index/entries").drop("batch_id").join(handled, ["release_id", "step"], "left_semi")
    until = F.lead("since").over(Window.partitionBy(*KEYS).orderBy("commit_seq"))
    return entries.withColumn("until", F.coalesce(until, F.lit(END_OF_TIME).cast("timestamp")))


def index_versions(spark: SparkSession, lake: str) -> DataFrame:
    """The states in which an entry could be found."""
    return entry_changes(spark, lake).where("not gone and length is not null and since < until")


def _search_as_of(requests: DataFrame, versions: DataFrame, postings: DataFrame, entry: list[Column | str], ranked: Column,
                  method: str, k: int, **options: float) -> DataFrame:
    """The best of the ``ranked`` entries per request, among those held when it was asked."""
    asked = query_words(requests).join(requests.select("query_id", "asked_at"), "query_id").where("asked_at is not null")
    held = gathered(postings, VERSION).join(versions, VERSION).where("since is not null")
    return best_entries(asked.select(F.struct("query_id").alias("query"), "asked_at", "terms"),
                        held.select(F.struct(*KEYS, *entry).alias("entry"), F.coalesce(ranked, F.lit(False)).alias("ranked"), "since", "until", "terms", "counts"),
                        KEYS, method, k, **options)


def search_as_of(requests: DataFrame, versions: DataFrame, postings: DataFrame, k: int = 10, likelihood: str = "High",
                 k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Top-``k`` entries per request (query_id, asked_at, query_text) by keyword
    and vector relevance, from the index as it stood at ``asked_at``.

    Only entries of the given likelihood of exploit and without DEPRECATED in
    their title are ranked; the corpus statistics count all entries of that
    time. A request from before the first release has no hits."""
    eligible = (F.col("likelihood_of_exploit") == likelihood) & ~F.upper("title").contains("DEPRECATED")
    return listed(_search_as_of(requests, versions, postings, ["title"], eligible, FUSED, k, k1=k1, b=b))


def outdated_answers(requests: DataFrame, changes: DataFrame, postings: DataFrame, k: int = 10) -> DataFrame:
    """Per answered request (query_id, asked_at, query_text): how many of its ``k``
    vector search hits of that time the catalog has since dropped or rewritten, and
    when the first of them changed. Hits that are back to their old content count
    as unchanged. ``changes`` is :func:`entry_changes`."""
    now = changes.groupBy(*KEYS).agg(F.max_by(F.struct(F.col("gone").alias("retired"), F.col("content").alias("last")), "commit_seq").alias("now"))
    found = changes.where("not gone and since < until").join(now.select(*KEYS, "now.*"), KEYS)
    rewritten = (~F.col("retired") & (F.col("content") != F.col("last"))).alias("rewritten")
    answers = _search_as_of(requests, found, postings, [F.unix_micros("until").alias("until"), "retired", rewritten], F.lit(True), COSINE, k).where(F.size("hits") > 0)
    counted = answers.select("query.query_id", F.size("hits").cast("long").alias("hits"), *[
        F.size(F.filter(f"hits.entry.{name}", lambda value: value)).cast("long").alias(count)
        for name, count in (("retired", "retired_hits"), ("rewritten", "changed_hits"))], F.timestamp_micros(F.array_min("hits.entry.until")).alias("until"))
    return counted.select("query_id", "hits", "retired_hits", "changed_hits",
                          F.when(F.col("retired_hits") + F.col("changed_hits") > 0, F.col("until")).alias("outdated_at"))


def refreshed_index_search_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync the catalog, refresh its index, and answer all search requests."""
    lake = synced_warehouse(spark, read_table(spark, base_dir, "catalog_releases"))
    refresh_index(spark, lake)
    postings = spark.read.parquet(f"{lake}/index/postings").drop("batch_id")
    return search_as_of(read_table(spark, base_dir, "search_requests"), index_versions(spark, lake), postings)


def outdated_answers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync the catalog, refresh its index, and look back at all search requests."""
    lake = synced_warehouse(spark, read_table(spark, base_dir, "catalog_releases"))
    refresh_index(spark, lake)
    postings = spark.read.parquet(f"{lake}/index/postings").drop("batch_id")
    return outdated_answers(read_table(spark, base_dir, "search_requests"), entry_changes(spark, lake), postings)
