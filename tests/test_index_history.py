"""Searches as of a time, against an index built anew for each request."""

import pytest
from pyspark.sql import functions as F

from vulnlake.plans import catalog as C
from vulnlake.plans.index_history import index_versions, outdated_answers, search_as_of
from vulnlake.plans.search import KEYS, fused_ranking, keyword_and_cosine_scores, query_terms, search_index, vector_search


def rebuilt(requests, releases, moment):
    """The answers at ``moment`` from an index of what had landed by then."""
    silver = C.CatalogRun(releases.where(F.col("landed_at") <= moment), materialize=True).silver
    scores = keyword_and_cosine_scores(query_terms(requests), search_index(silver), KEYS)
    likely = silver.where("likelihood_of_exploit = 'High' and upper(title) not like '%DEPRECATED%'").select(*KEYS, "title")
    return fused_ranking(scores.join(likely, KEYS), 10).select("query_id", "rank", "score", *KEYS, "title").collect()


def answers(spark, requests, lake):
    postings = spark.read.parquet(f"{lake}/index/postings").drop("batch_id")
    return search_as_of(requests, index_versions(spark, lake), postings)


@pytest.mark.parametrize("search", [search_as_of, outdated_answers])
def test_no_row_per_matching_pair(spark, search):
    entries = [("s", str(i), 1, 0, f"cwe {i}", "High", 2, False, 1, "c") for i in range(30)]
    versions = spark.createDataFrame(entries, "source_id string, weakness_id string, release_id long, step long, title string, likelihood_of_exploit string, "
                                     "length long, gone boolean, commit_seq int, content string").selectExpr(
        "*", "timestamp'2026-01-01' as since", "timestamp'9999-01-01' as until")
    postings = versions.selectExpr("source_id", "weakness_id", "release_id", "step", "'cwe' as term", "1 as tf", "1d as weight")
    requests = spark.range(20).selectExpr("id as query_id", "timestamp'2026-02-01' as asked_at", "'cwe' as query_text")
    found = search(requests, versions, postings)
    assert "Join [term" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.select("query_id").distinct().count() == 20


def test_entries_are_not_copied_for_requests_of_different_times(spark):
    requests = spark.createDataFrame([(i, "2026-01-02", "cwe") for i in range(3)], "query_id long, asked_at string, query_text string")
    changes = spark.createDataFrame([("s", "1", 1, 0, "2026-01-01", "2026-01-03", 1, False, "old"), ("s", "1", 2, 0, "2026-01-03", "9999-01-01", 2, False, "new")],
                                    "source_id string, weakness_id string, release_id long, step long, since string, until string, commit_seq int, gone boolean, content string")
    postings = spark.createDataFrame([("s", "1", release, 0, "cwe", 1) for release in (1, 2)],
                                     "source_id string, weakness_id string, release_id long, step long, term string, tf int")
    times = {name: F.col(name).cast("timestamp") for name in ("since", "until")}
    found = outdated_answers(requests.withColumn("asked_at", F.col("asked_at").cast("timestamp")), changes.withColumns(times), postings)
    assert "Union" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((*r[:4], str(r[4])) for r in found.collect()) == [(i, 1, 0, 1, "2026-01-03 00:00:00") for i in range(3)]
