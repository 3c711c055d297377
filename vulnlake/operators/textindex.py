"""Sparse term index and exact and approximate top-k retrieval.

Documents and queries are embedded by the stand-in term-count embedder:
terms are maximal runs of Unicode letters and digits, lower-cased, and a
vector counts each distinct term. The index is a postings table
``(doc keys..., term, tf, weight)`` with unit-length weights, so a cosine
is a sum of weight products over shared terms: a join on ``term``
followed by a sum per (query, document).

Plans partition the query terms by ``query_id`` once; the join with the
postings (broadcast when Spark's size statistics allow) and the following
per-(query, document) sum and per-query top-k all reuse that partitioning,
so the postings side is never shuffled by query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.session import shuffle_partitions

TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms_of(text: Column) -> Column:
    """Array of the lower-cased terms of ``text`` (NULL text gives [])."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0),
                       lambda t: F.lower(t))


def term_vectors(docs: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """``keys, term, tf, weight`` rows: term counts and unit-length weights.
    A document without terms has no rows.

    The documents are hash-partitioned by their keys before the terms are
    exploded, so the per-(document, term) count and the per-document norm
    reuse that one shuffle of the raw text, and the result stays
    partitioned by document."""
    exploded = docs.select(*keys, text).repartition(*keys).select(
        *keys, F.explode(terms_of(F.col(text))).alias("term"))
    counts = exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    norm = F.sqrt(F.sum(F.col("tf") * F.col("tf")).over(Window.partitionBy(*keys)))
    return counts.withColumn("weight", F.col("tf") / norm)


def query_terms(queries: DataFrame, text: str = "query_text") -> DataFrame:
    """Query term vectors, hash-partitioned by ``query_id``."""
    return term_vectors(queries.select("query_id", text).filter(F.col(text).isNotNull()),
                        ["query_id"], text)


def query_words(queries: DataFrame, text: str = "query_text") -> DataFrame:
    """Per searchable ``query_id`` its ``terms``, repeated ones too, with blanks
    between, spread over the shuffle partitions."""
    words = F.flatten(F.collect_list(terms_of(F.col(text))))
    return (queries.where(F.col(text).isNotNull()).select("query_id", text)
            .repartition(shuffle_partitions(queries.sparkSession), "query_id")
            .groupBy("query_id").agg(F.array_join(words, " ").alias("terms")).where("terms != ''"))


def rank_within_query(scored: DataFrame, score: str, keys: Sequence[str], places: int,
                      k: int | None = None, rank: str = "rank") -> DataFrame:
    """Rank per query by ``score`` rounded half up to ``places`` (descending),
    ties by ``keys``; keep the first ``k`` when given."""
    rounded = F.round(F.col(score), places)
    w = Window.partitionBy("query_id").orderBy(rounded.desc(), *[F.col(c).asc() for c in keys])
    out = scored.withColumn(rank, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(rank) <= k)
    return out


def cosine_scores(qterms: DataFrame, postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact cosine of every (query, document) pair sharing a term."""
    p = postings.select(*keys, "term", F.col("weight").alias("_dw"))
    return (qterms.select("query_id", "term", F.col("weight").alias("_qw"))
            .join(p, "term", "inner")
            .groupBy("query_id", *keys).agg(F.sum(F.col("_qw") * F.col("_dw")).alias("score")))


def pruned_cosine_top_k(qterms: DataFrame, postings: DataFrame, keys: Sequence[str], k: int,
                        max_df_ratio: float = 0.2) -> DataFrame:
    """Top-``k`` cosine hits per query without the fan-out of common terms
    where a bound proves it unnecessary.

    A term is *selective* when at most ``max_df_ratio`` of the documents
    hold it. Candidates are the documents sharing a selective term with the
    query; they are scored exactly over all shared terms. A document that
    shares only common terms scores at most ``B`` = sum over the query's
    common terms of (query weight x the term's greatest document weight).
    When the query's k-th candidate score beats ``B`` (or the query has no
    common term), its candidate top-k is provably the exact top-k; every
    other query is answered by the exact join. Scores are always exact.

    Returns ``query_id, keys, score, rank`` for the kept hits.
    """
    n_docs = postings.select(F.count_distinct(*keys)).scalar()
    stats = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_df"), F.max("weight").alias("_maxw"))
    qt = (qterms.join(stats, "term", "left")
          .withColumn("_selective", F.coalesce(F.col("_df"), F.lit(0)) <= F.lit(max_df_ratio) * n_docs))
    seeds = qt.filter(F.col("_selective")).select("query_id", "term")
    cands = (seeds.join(postings.select(*keys, "term"), "term", "inner")
             .select("query_id", *keys).distinct())
    per_term = cands.join(qterms.select("query_id", "term", F.col("weight").alias("_qw")), "query_id")
    p = postings.select(*keys, "term", F.col("weight").alias("_dw"))
    scored = (per_term.join(p, [*keys, "term"], "inner")
              .groupBy("query_id", *keys).agg(F.sum(F.col("_qw") * F.col("_dw")).alias("score")))
    top = rank_within_query(scored.filter(F.col("score") > 0), "score", keys, 6, k)
    bound = (qt.filter(~F.col("_selective")).groupBy("query_id")
             .agg(F.sum(F.col("weight") * F.coalesce(F.col("_maxw"), F.lit(0.0))).alias("_bound")))
    kth = top.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"),
                                      F.min(F.round("score", 6)).alias("_kth"))
    verdict = (qterms.select("query_id").distinct().join(bound, "query_id", "left")
               .join(kth, "query_id", "left")
               .withColumn("_proven", F.coalesce(
                   F.col("_bound").isNull() | (F.col("_bound") <= 0)
                   | ((F.col("_n") == k) & (F.col("_kth") > F.col("_bound") + 1e-6)), F.lit(False))))
    proven = verdict.filter(F.col("_proven")).select("query_id")
    rest = verdict.filter(~F.col("_proven")).select("query_id")
    exact = rank_within_query(
        cosine_scores(qterms.join(rest, "query_id", "left_semi"), postings, keys)
        .filter(F.col("score") > 0), "score", keys, 6, k)
    return top.join(proven, "query_id", "left_semi").unionByName(exact)


def bm25_postings(postings: DataFrame, keys: Sequence[str], k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Postings with each term's BM25 contribution ``_part`` to its document:
    ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))`` with
    ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))``. Corpus size and average
    length are scalar subqueries, evaluated once."""
    doc_len = postings.groupBy(*keys).agg(F.sum("tf").alias("_dl"))
    stats = doc_len.agg(F.count(F.lit(1)).alias("_n_docs"), F.avg("_dl").alias("_avgdl"))
    df = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = stats.select("_n_docs").scalar()
    avgdl = stats.select("_avgdl").scalar()
    idf = F.log(1 + (n_docs - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    return (postings.join(doc_len, list(keys)).join(df, "term")
            .withColumn("_part", idf * F.col("tf") * (k1 + 1)
                        / (F.col("tf") + k1 * (1 - b + b * F.col("_dl") / avgdl))))


def bm25_scores(qterms: DataFrame, postings: DataFrame, keys: Sequence[str],
                k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 of every (query, document) pair sharing a term, summed over the
    query's distinct terms; corpus statistics come from the postings."""
    p = bm25_postings(postings, keys, k1, b)
    return (qterms.select("query_id", "term").join(p.select(*keys, "term", "_part"), "term")
            .groupBy("query_id", *keys).agg(F.sum("_part").alias("score")))


def keyword_and_cosine_scores(qterms: DataFrame, postings: DataFrame, keys: Sequence[str],
                              k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``query_id, keys, bm25, cosine`` for every pair sharing a term, from
    one join of the query terms with the postings."""
    p = bm25_postings(postings, keys, k1, b).select(*keys, "term", F.col("weight").alias("_dw"), "_part")
    return (qterms.select("query_id", "term", F.col("weight").alias("_qw")).join(p, "term")
            .groupBy("query_id", *keys)
            .agg(F.sum("_part").alias("bm25"), F.sum(F.col("_qw") * F.col("_dw")).alias("cosine")))


def sync_index(index: DataFrame, changes: DataFrame, docs: DataFrame, keys: Sequence[str],
               text: str) -> DataFrame:
    """Refresh a postings index from a change feed instead of rebuilding it.

    ``changes`` holds ``keys, change_type`` rows and ``docs`` the current
    documents; keys with a delete or an update lose their postings and keys
    with an insert or update postimage are embedded again. Untouched
    postings are kept as they are.
    """
    touched = changes.filter(F.col("change_type").isin("delete", "update_postimage", "insert")) \
        .select(*keys).distinct()
    kept = index.join(touched, list(keys), "left_anti")
    fresh = term_vectors(docs.join(
        changes.filter(F.col("change_type").isin("insert", "update_postimage")).select(*keys).distinct(),
        list(keys), "inner"), keys, text)
    return kept.unionByName(fresh.select(*index.columns))
