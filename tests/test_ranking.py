"""Searches at any size: a match of a query and an entry never becomes a row."""

import pytest

from vulnlake.plans import search, semantic

COLUMNS = ["source_id", "weakness_id", "title", "description", "extended_description", "likelihood_of_exploit", "potential_mitigations", "search_text"]


@pytest.mark.parametrize("name", ["vector_search", "hybrid_search", "context_assembly", "vector_search_approx", "routed_search"])
def test_no_row_per_matching_pair(spark, name):
    silver = spark.createDataFrame([("s", str(i), "t", "d", "e", "High", "m", f"cwe {i} input") for i in range(30)], COLUMNS)
    queries = spark.createDataFrame([(i, "cwe input") for i in range(20)], "query_id long, query_text string")
    found = getattr(search, name)(queries, silver)
    assert "Join [term" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.select("query_id").distinct().count() == 20


@pytest.mark.parametrize("name", ["vector_search", "hybrid_search", "context_assembly", "vector_search_approx"])
def test_entries_are_not_copied_for_groups_of_queries(spark, name):
    silver = spark.createDataFrame([("s", str(i), "t", "d", "e", "High", "m", f"cwe {i} input") for i in range(30)], COLUMNS)
    queries = spark.createDataFrame([(i, "cwe input") for i in range(20)], "query_id long, query_text string")
    # Only the queries are dealt out.
    plan = getattr(search, name)(queries, silver)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and "weakness_id" not in plan[plan.index("Exchange"):]


def test_pruned_ranking_equals_the_exact_one(spark):
    # Rare words prove some answers complete; queries of common words need all entries.
    entries = spark.createDataFrame([("s", f"{i:03}", "t", f"cwe input {'check ' * (i % 3)}" + f"rare{i % 15} " * 9) for i in range(300)],
                                    "source_id string, weakness_id string, title string, search_text string")
    queries = spark.createDataFrame([(0, "cwe input"), (1, "rare3"), (2, "cwe rare4 rare4 rare4"), (3, "cwe input check rare5"), (4, "none"), (5, "")],
                                    "query_id long, query_text string")
    exact = sorted(search.vector_search(queries, entries).collect())
    assert len(exact) == 40 and sorted(search.vector_search_approx(queries, entries).collect()) == exact


def test_tiles_of_vectors_do_not_pass_through_the_driver(spark):
    silver = spark.createDataFrame([("s", str(i), "t", f"cwe {i} input") for i in range(30)], "source_id string, weakness_id string, title string, search_text string")
    queries = spark.createDataFrame([(1, "cwe input")], "query_id long, query_text string")
    plan = semantic.semantic_search(queries, silver)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [shard" in plan and "BroadcastHashJoin [shard" not in plan
