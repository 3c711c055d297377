"""The windowed catalog replay against a plain sequential re-implementation."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import Window

from vulnlake.functions.catalog import parse_flag
from vulnlake.plans import catalog as C

CONTENT = C.CONTENT


def _deprecated(title):
    return (title or "").strip(" ").upper().startswith("DEPRECATED:")


def _sequential(run, force=False):
    meta = sorted(run.meta.collect(), key=lambda r: (r["source_id"], r["landed_at"], r["release_id"]))
    ext = {r["release_id"]: r["error"] for r in run.extracted.select("release_id", "error").collect()}
    status = {r["release_id"]: r["parse_error"] for r in run.parsed.filter("entry_pos = 0").collect()}
    entries = {}
    for r in run.entries.collect():
        entries.setdefault(r["release_id"], []).append(r)
    outcomes, bronze, counts, silver_counts, feed = {}, {}, {}, {}, []
    state = {}
    for m in meta:
        rid, src, ver = m["release_id"], m["source_id"], m["version_id"]
        s = state.setdefault(src, {"version": None, "bronze": {}, "seq": 0})
        if not force and s["version"] == ver:
            outcomes[rid] = ("skipped", None, None)
            continue
        rows = entries.get(rid, [])
        ids = [r["weakness_id"] for r in rows]
        error = ext.get(rid) or status.get(rid)
        if error is None and ("" in ids or len(set(ids)) < len(ids)):
            error = "bad_key"
        if error:
            outcomes[rid] = ("failed", error, None)
            continue
        s["seq"] += 1
        outcomes[rid] = ("completed", None, len(rows))
        old = s["bronze"]
        new, c = {}, dict(inserted=0, updated=0, deleted=0, unchanged=0, ignored_edits=0)
        for r in rows:
            k = r["weakness_id"]
            incoming = {col: r[col] for col in CONTENT + ["content_history_last_modified"]}
            incoming.update(source_version_id=ver, ingested_at_utc=m["landed_at"])
            if k not in old:
                c["inserted"] += 1
                new[k] = incoming
            elif (old[k]["content_history_last_modified"] or "") != (incoming["content_history_last_modified"] or ""):
                c["updated"] += 1
                new[k] = incoming
            else:
                c["unchanged"] += 1
                if any((old[k][col] or "") != (incoming[col] or "") for col in CONTENT):
                    c["ignored_edits"] += 1
                new[k] = old[k]
        c["deleted"] = len(set(old) - set(new))
        c["bronze_rows"] = len(new)
        counts[rid] = c

        def silver(b):
            return {k: tuple(v[col] for col in CONTENT) for k, v in b.items() if not _deprecated(v["title"])}
        so, sn = silver(old), silver(new)
        ins = set(sn) - set(so)
        dele = set(so) - set(sn)
        upd = {k for k in set(so) & set(sn) if so[k] != sn[k]}
        silver_counts[rid] = dict(inserted=len(ins), deleted=len(dele), updated=len(upd),
                                  unchanged=len(set(so) & set(sn)) - len(upd), silver_rows=len(sn))
        for k in ins:
            feed.append((src, k, "insert", rid, s["seq"], sn[k][0]))
        for k in dele:
            feed.append((src, k, "delete", rid, s["seq"], so[k][0]))
        for k in upd:
            feed.append((src, k, "update_preimage", rid, s["seq"], so[k][0]))
            feed.append((src, k, "update_postimage", rid, s["seq"], sn[k][0]))
        s["bronze"] = new
        s["version"] = ver
    for src, s in state.items():
        for k, v in s["bronze"].items():
            bronze[(src, k)] = v
    return outcomes, bronze, counts, silver_counts, feed


@pytest.mark.parametrize("where", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("force", ["false", "yes"])
def test_replay_equals_sequential_merges(spark, where, force):
    base = os.path.join(os.environ["TEST_DATA_DIR"], where)
    run = C.CatalogRun(spark.read.parquet(f"{base}/catalog_releases.parquet"), force=force)
    outcomes, bronze, counts, silver_counts, feed = _sequential(run, force=parse_flag(force))
    got = {r["release_id"]: (r["outcome"], r["error"], r["entries"])
           for r in C.catalog_sync_outcomes(run).collect()}
    assert got == outcomes
    got_b = {(r["source_id"], r["weakness_id"]): r.asDict() for r in run.bronze.collect()}
    assert set(got_b) == set(bronze)
    for k, v in bronze.items():
        for col, value in v.items():
            assert got_b[k][col] == value, (k, col)
    got_c = {r["release_id"]: {k: r[k] for k in ("inserted", "updated", "deleted", "unchanged",
                                                 "ignored_edits", "bronze_rows")}
             for r in C.bronze_merge_counts(run).collect()}
    assert got_c == counts
    got_s = {r["release_id"]: {k: r[k] for k in ("inserted", "deleted", "updated", "unchanged",
                                                 "silver_rows")}
             for r in C.silver_merge_counts(run).collect()}
    assert got_s == silver_counts
    got_f = sorted(tuple(r) for r in C.silver_change_feed(run).select(
        "source_id", "weakness_id", "change_type", "commit_release_id", "commit_seq", "title").collect())
    assert got_f == sorted(feed)


ORDERED = ["outcomes", "bronze", "silver", "silver_feed", "alerts", "state"]


def data_files(folder):
    return {str(path) for path in folder.rglob("*.parquet") if "rows" in path.parts}


def test_catalog_source_health(spark, sf01):
    run = C.CatalogRun(spark.read.parquet(f"{sf01}/catalog_releases.parquet"))
    health = {r["source_id"]: r for r in C.catalog_source_health(run).collect()}
    outcomes = C.catalog_sync_outcomes(run).collect()
    for src, h in health.items():
        mine = [o for o in outcomes if o["source_id"] == src]
        assert h["releases"] == len(mine)
        assert h["completed"] + h["skipped"] + h["failed"] == len(mine)
        assert h["completed"] == sum(o["outcome"] == "completed" for o in mine)
    bronze = run.bronze.collect()
    assert sum(h["bronze_rows"] for h in health.values()) == len(bronze)
    assert sum(h["silver_rows"] for h in health.values()) == run.silver.count()
