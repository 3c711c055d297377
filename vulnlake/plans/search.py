"""Catalog search: index build and refresh, exact and approximate vector
search, BM25 + vector hybrid search fused by reciprocal rank, id routing
and context assembly for the explainer. Every search takes a table of
queries and returns ranked hits per ``query_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.catalog import is_deprecated
from vulnlake.operators.ranking import COSINE, FUSED, PRUNED, best_entries, gathered
from vulnlake.operators.textindex import keyword_and_cosine_scores, query_terms, query_words, rank_within_query, term_vectors
from vulnlake.plans.catalog import CatalogRun
from vulnlake.sources.tables import read_table

KEYS = ["source_id", "weakness_id"]
HIT_COLUMNS = ["query_id", "rank", "score", "source_id", "weakness_id", "title"]
# Silver columns shown in the explainer context, in order, with their labels.
CONTEXT_COLUMNS = ["weakness_id", "title", "description", "extended_description",
                   "likelihood_of_exploit", "potential_mitigations"]
CONTEXT_HEADING = "### Related CWE Information"
ID_PATTERN = r"(?i)CWE-(\d+)"


def label(column: str) -> str:
    """Column name with underscores as spaces, each word capitalised."""
    return " ".join(w.capitalize() for w in column.split("_"))


def search_index(silver: DataFrame) -> DataFrame:
    """Postings of every silver entry's search text."""
    return term_vectors(silver.select(*KEYS, "search_text"), KEYS, "search_text").select(
        *KEYS, "term", "tf", "weight")


def write_index(silver: DataFrame, path: str) -> None:
    """Sink: postings plus the synced columns (weakness id, title, description)."""
    synced = silver.select(*KEYS, "title", "description")
    search_index(silver).join(synced, KEYS).write.mode("overwrite").parquet(path)


def indexed(silver: DataFrame, shown: Sequence[Column | str] = ("title",)) -> DataFrame:
    """Silver entries with their terms, as :func:`best_entries` takes them."""
    entries = gathered(search_index(silver), KEYS).join(silver.select(*KEYS, F.struct(*shown).alias("shown")), KEYS, "left")
    return entries.select(F.struct(*KEYS, "shown.*").alias("entry"), "terms", "counts")


def best_matches(queries: DataFrame, silver: DataFrame, method: str, k: int, shown: Sequence[Column | str] = ("title",),
                 **options: float) -> DataFrame:
    """Per searchable query (``query.query_id``) its ``hits``: rank, score and
    ``entry``, the keys and the ``shown`` values of a silver entry."""
    asked = query_words(queries).select(F.struct("query_id").alias("query"), "terms")
    return best_entries(asked, indexed(silver, shown), KEYS, method, k, **options)


def listed(found: DataFrame) -> DataFrame:
    """The hits of :func:`best_matches`, one per row."""
    return found.select("query.query_id", F.inline("hits")).select("query_id", "rank", "score", "entry.*")


def vector_search(queries: DataFrame, silver: DataFrame, k: int = 10) -> DataFrame:
    """Exact top-``k`` entries per query by cosine of term-count vectors."""
    return listed(best_matches(queries, silver, COSINE, k))


def vector_search_approx(queries: DataFrame, silver: DataFrame, k: int = 10,
                         max_df_ratio: float = 0.2) -> DataFrame:
    """Top-``k`` by cosine with common-term pruning: candidates come from
    selective terms and are scored exactly; a score bound decides per query
    whether these are provably enough, and all entries are scored for the others."""
    return listed(best_matches(queries, silver, PRUNED, k, max_df_ratio=max_df_ratio))


def fused_ranking(both: DataFrame, k: int) -> DataFrame:
    """Top-``k`` per query by reciprocal-rank fusion of the ``bm25`` and the
    ``cosine`` ranking of ``both`` (query_id, entry keys, the two scores), each
    over the entries with a positive score.

    Each ranking is a window over the same query partitioning, so fusion
    needs no union and no further shuffle."""

    def rank_of(score: str):
        positive = F.col(score) > 0
        w = Window.partitionBy("query_id", positive).orderBy(
            F.round(F.col(score), 6).desc(), *[F.col(c).asc() for c in KEYS])
        return F.when(positive, F.row_number().over(w))

    ranked = both.withColumn("_rk", rank_of("bm25")).withColumn("_rv", rank_of("cosine"))
    fused = (F.coalesce(1.0 / (60 + F.col("_rk")), F.lit(0.0))
             + F.coalesce(1.0 / (60 + F.col("_rv")), F.lit(0.0)))
    scored = ranked.filter(F.col("_rk").isNotNull() | F.col("_rv").isNotNull()).withColumn(
        "score", F.round(fused, 9))
    return rank_within_query(scored, "score", KEYS, 9, k).withColumn("rank", F.col("rank").cast("int"))


def hybrid_search(queries: DataFrame, silver: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` per query by keyword and vector relevance together."""
    return listed(best_matches(queries, silver, FUSED, k))


def routed_search(queries: DataFrame, silver: DataFrame, id_k: int = 5, k: int = 10) -> DataFrame:
    """A query naming ``CWE-<digits>`` looks that id up (as written, up to
    ``id_k`` sources); any other query goes to hybrid search without
    deprecated entries."""
    q = queries.select("query_id", "query_text",
                       F.regexp_extract(F.coalesce(F.col("query_text"), F.lit("")), ID_PATTERN, 1).alias("_id"))
    by_id = q.filter(F.col("_id") != "")
    looked = by_id.join(silver.select(*KEYS, "title", "description"),
                        by_id["_id"] == silver["weakness_id"], "inner")
    w = Window.partitionBy("query_id").orderBy("source_id")
    ids = (looked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= id_k)
           .select("query_id", F.lit("id").alias("route"), F.col("rank").cast("int"), *KEYS,
                   "title", "description"))
    rest = q.filter(F.col("_id") == "").select("query_id", "query_text")
    hybrid = (listed(best_matches(rest, silver, FUSED, k, ["title", "description"]))
              .filter(~is_deprecated(F.col("title")))
              .select("query_id", F.lit("hybrid").alias("route"), "rank", *KEYS, "title", "description"))
    return ids.unionByName(hybrid)


def document() -> Column:
    """The non-blank fields of a silver entry, as the explainer sees them."""
    lines = [F.when(~F.coalesce(F.col(c), F.lit("")).rlike(r"^\s*$"),
                    F.concat(F.lit(f"- {label(c)}: "), F.col(c), F.lit("\n"))) for c in CONTEXT_COLUMNS]
    return F.concat_ws("", *lines).alias("document")


def context_of(hits: Column) -> Column:
    """Context block of a query's ranked hits, whose entries show their
    :func:`document`: heading, then each as a numbered document."""
    docs = F.transform(hits, lambda hit: F.concat(F.lit("**Document "), hit["rank"].cast("string"), F.lit(":**\n"),
                                                  hit["entry"]["document"], F.lit("\n")))
    return F.concat(F.lit(CONTEXT_HEADING + "\n\n"), F.array_join(docs, ""))


def context_assembly(queries: DataFrame, silver: DataFrame, k: int = 10) -> DataFrame:
    """Per searchable query, the context block handed to the explainer,
    built from its exact top-``k`` vector search hits."""
    found = best_matches(queries, silver, COSINE, k, [document()])
    return found.select("query.query_id", F.size("hits").alias("hits"), context_of(F.col("hits")).alias("context"))


def index_incremental_sync(run: CatalogRun) -> DataFrame:
    """Per completed release: keys removed from and embedded into the index,
    and the source's index size afterwards."""
    feed = run.silver_feed
    pre = feed.filter(F.col("change_type") == "update_preimage").select(
        *KEYS, "seq", F.col("image.search_text").alias("_before"))
    post = feed.filter(F.col("change_type") == "update_postimage").select(
        *KEYS, "seq", F.col("image.search_text").alias("_after"))
    changed = (pre.join(post, [*KEYS, "seq"]).filter(~F.col("_before").eqNullSafe(F.col("_after")))
               .groupBy("source_id", "seq").agg(F.count(F.lit(1)).alias("_upd")))
    counts = feed.groupBy("source_id", "seq").agg(
        F.count(F.when(F.col("change_type") == "delete", 1)).alias("_del"),
        F.count(F.when(F.col("change_type") == "insert", 1)).alias("_ins"))
    text = run._silver_values()["search_text"]
    sizes = (run.states.filter(run._silver_present())
             .withColumn("_has", F.size(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)) > 0)
             .groupBy("source_id", "seq").agg(F.count(F.when(F.col("_has"), 1)).alias("_entries")))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (run.completed.select("release_id", "source_id", "seq")
            .join(counts, ["source_id", "seq"], "left").join(changed, ["source_id", "seq"], "left")
            .join(sizes, ["source_id", "seq"], "left")
            .select("release_id", "source_id", z("_del").alias("removed_keys"),
                    (z("_ins") + z("_upd")).alias("embedded_keys"), z("_entries").alias("index_entries")))


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True).silver


def _queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def search_index_build_query(spark, base_dir):
    return search_index(_silver(spark, base_dir))


def vector_search_query(spark, base_dir):
    return vector_search(_queries(spark, base_dir), _silver(spark, base_dir))


def vector_search_approx_query(spark, base_dir):
    return vector_search_approx(_queries(spark, base_dir), _silver(spark, base_dir))


def hybrid_search_query(spark, base_dir):
    return hybrid_search(_queries(spark, base_dir), _silver(spark, base_dir))


def routed_search_query(spark, base_dir):
    return routed_search(_queries(spark, base_dir), _silver(spark, base_dir))


def context_assembly_query(spark, base_dir):
    return context_assembly(_queries(spark, base_dir), _silver(spark, base_dir))


def index_incremental_sync_query(spark, base_dir):
    return index_incremental_sync(CatalogRun(read_table(spark, base_dir, "catalog_releases"),
                                             materialize=True))
