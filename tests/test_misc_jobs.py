import json

import numpy as np
import pytest

from vulnlake.models.embedder import HashingEmbedder
from vulnlake.plans import catalog as C
from vulnlake.plans import semantic
from vulnlake.plans.runs import run_status
from vulnlake.plans.semantic import semantic_search
from vulnlake.sinks import silver_table_name, write_snapshot_table
from vulnlake.sources.code_dataset import read_code_dataset


def test_semantic_search_matches_numpy(spark, sf01, monkeypatch):
    silver = C.CatalogRun(spark.read.parquet(f"{sf01}/catalog_releases.parquet")).silver.checkpoint()
    queries = spark.read.parquet(f"{sf01}/search_requests.parquet")
    docs = sorted(silver.select("source_id", "weakness_id", "search_text").collect())
    emb = HashingEmbedder()
    m = emb([d["search_text"] for d in docs])
    got = {}
    for r in semantic_search(queries, silver).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["weakness_id"]))
    for q in queries.filter("query_text is not null").collect():
        s = np.round(emb([q["query_text"]])[0] @ m.T, 6)
        order = sorted((i for i in range(len(docs)) if s[i] > 0), key=lambda i: (-s[i], i))[:10]
        assert [w for _, w in sorted(got.get(q["query_id"], []))] == [docs[i]["weakness_id"] for i in order]
    monkeypatch.setattr(semantic, "TILE_ROWS", 7)
    tiled = {}
    for r in semantic_search(queries, silver).collect():
        tiled.setdefault(r["query_id"], []).append((r["rank"], r["weakness_id"]))
    assert {q: sorted(rows) for q, rows in tiled.items()} == {q: sorted(rows) for q, rows in got.items()}


def test_snapshot_tables(spark, tmp_path):
    with pytest.raises(ValueError):
        silver_table_name("  ")
    assert silver_table_name("cat") == "cat_silver"
    assert silver_table_name("cat", " other ") == "other"
    old = spark.createDataFrame([(1, True)], "weakness_id int, IS_DEPRECATED boolean")
    write_snapshot_table(spark, "snap_t", old, str(tmp_path))
    new = spark.createDataFrame([("1", "x")], "weakness_id string, title string")
    back = write_snapshot_table(spark, "snap_t", new, str(tmp_path), retired=["is_deprecated"])
    assert back.columns == ["weakness_id", "title"] and back.collect()[0]["title"] == "x"
    again = write_snapshot_table(spark, "snap_t", new.withColumn("title", new.title.substr(1, 0)), str(tmp_path))
    assert again.collect()[0]["title"] == ""


def test_run_status_paths(spark):
    tickets = spark.createDataFrame([("t1", "r1"), ("t2", "r2"), ("t3", "r3"), ("t4", None), ("t5", "r5"),
                                     ("t6", "r6")], "ticket_id string, run_id string")
    runs = spark.createDataFrame([("r1", "RUNNING", None, None), ("r2", "TERMINATED", "SUCCESS", None),
                                  ("r3", "TERMINATED", "FAILED", "boom"), ("r5", "SKIPPED", "CANCELED", None),
                                  ("r6", "TERMINATED", "SUCCESS", None)],
                                 "run_id string, life_cycle_state string, result_state string, state_message string")
    tasks = spark.createDataFrame([("r2", "a", "r2a", "TERMINATED", "SUCCESS", None),
                                   ("r2", "b", None, "TERMINATED", "SUCCESS", None)],
                                  "run_id string, task_key string, task_run_id string, life_cycle_state string, "
                                  "result_state string, state_message string")
    outputs = spark.createDataFrame([("r2a", "out-a"), ("r6", "out-6")], "run_id string, notebook_output string")
    got = {r["ticket_id"]: r for r in run_status(tickets, runs, tasks, outputs).collect()}
    assert got["t1"]["status"] == "RUNNING"
    assert got["t2"]["status"] == "SUCCESS"
    ta = {t["task_key"]: t for t in got["t2"]["tasks"]}
    assert ta["a"]["output"] == "out-a" and ta["b"]["error"] == "The task was never started"
    assert (got["t3"]["status"], got["t3"]["reason"]) == ("FAILED", "boom")
    assert got["t4"]["status"] == "NOT_FOUND" and got["t4"]["run_id"] is None
    assert (got["t5"]["status"], got["t5"]["result_state"]) == ("UNKNOWN", "CANCELED")
    assert got["t6"]["result"] == "out-6"


def test_code_dataset_reader(spark, tmp_path):
    path = tmp_path / "ds.jsonl"
    # Made-up code samples for the test, one malformed line included.
    path.write_text("\n".join([json.dumps({"func": "a()", "target": 1}),
                               json.dumps({"func": "b()", "target": 0, "extra": {"k": 1}}),
                               "{not json"]) + "\n")
    inferred = read_code_dataset(spark, str(path))
    assert {"func", "target", "extra", "_corrupt_record"} <= set(inferred.columns)
    given = read_code_dataset(spark, str(path), "func string, target int, _corrupt_record string")
    rows = given.collect()
    assert len(rows) == 3 and sum(r["_corrupt_record"] is not None for r in rows) == 1
    with pytest.raises(ValueError):
        read_code_dataset(spark, " ")
