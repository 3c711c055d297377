"""Search operators against plain Python re-computations over the same rows."""

import math
import re
from collections import Counter

import pytest

from vulnlake.plans import catalog as C
from vulnlake.plans import search as S


@pytest.fixture(scope="module")
def setup(spark, sf01):
    silver = C.CatalogRun(spark.read.parquet(f"{sf01}/catalog_releases.parquet"), materialize=True).silver
    silver = silver.checkpoint()
    queries = spark.read.parquet(f"{sf01}/search_requests.parquet")
    docs = {(r["source_id"], r["weakness_id"]): r.asDict() for r in silver.collect()}
    qs = {r["query_id"]: r["query_text"] for r in queries.collect()}
    return silver, queries, docs, qs


def terms(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


def _deprecated(t):
    return (t or "").strip(" ").upper().startswith("DEPRECATED:")


def python_search_text(d):
    title = re.sub(r"(?i)^\s*DEPRECATED:\s*", "", d["title"] or "").strip(" ")
    text = " ".join(["CWE-" + d["weakness_id"], title, d["description"] or "",
                     d["extended_description"] or "", d["potential_mitigations"] or ""])
    return re.sub(r"\s+", " ", text).strip(" ")


def test_silver_search_text(setup):
    _, _, docs, _ = setup
    for d in docs.values():
        assert not _deprecated(d["title"])
        assert d["search_text"] == python_search_text(d)


def vec(text):
    c = Counter(terms(text))
    n = math.sqrt(sum(v * v for v in c.values()))
    return {t: v / n for t, v in c.items()}, c


def exact_rankings(docs, qs):
    dv = {k: vec(d["search_text"])[0] for k, d in docs.items()}
    out = {}
    for qid, text in qs.items():
        if text is None or not terms(text):
            continue
        qv = vec(text)[0]
        scored = []
        for k, v in dv.items():
            s = sum(w * v.get(t, 0.0) for t, w in qv.items())
            if s > 0:
                scored.append((round(s, 6), k))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[qid] = scored
    return out


def test_index_build(setup):
    silver, _, docs, _ = setup
    got = {(r["source_id"], r["weakness_id"], r["term"]): (r["tf"], r["weight"])
           for r in S.search_index(silver).collect()}
    want = {}
    for k, d in docs.items():
        v, c = vec(d["search_text"])
        for t in c:
            want[k + (t,)] = (c[t], v[t])
    assert set(got) == set(want)
    for key, (tf, w) in want.items():
        assert got[key][0] == tf and got[key][1] == pytest.approx(w, abs=1e-12)


def _hits(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["score"], (r["source_id"], r["weakness_id"])))
    return {q: [(s, k) for _, s, k in sorted(v)] for q, v in out.items()}


def test_vector_search_exact(setup):
    silver, queries, docs, qs = setup
    want = {q: v[:10] for q, v in exact_rankings(docs, qs).items() if v}
    got = _hits(S.vector_search(queries, silver))
    assert got.keys() == want.keys()
    for q in want:
        assert [k for _, k in got[q]] == [k for _, k in want[q]], q
        assert [s for s, _ in got[q]] == pytest.approx([s for s, _ in want[q]], abs=1e-9)


def test_vector_search_approx_recall(setup):
    silver, queries, docs, qs = setup
    exact = _hits(S.vector_search(queries, silver))
    approx = _hits(S.vector_search_approx(queries, silver))
    recalls = []
    for q, hits in exact.items():
        got = {k for _, k in approx.get(q, [])}
        recalls.append(len(got & {k for _, k in hits}) / len(hits))
        assert len(approx.get(q, [])) <= 10
    assert sum(recalls) / len(recalls) >= 0.9
    # Scores reported by the approximate search are exact.
    ex = {(q, k): s for q, v in exact_rankings(docs, qs).items() for s, k in v}
    for q, v in approx.items():
        for s, k in v:
            assert s == pytest.approx(ex[(q, k)], abs=1e-9)


def test_vector_search_approx_small_pruning_still_exact(setup):
    silver, queries, _, _ = setup
    exact = _hits(S.vector_search(queries, silver))
    approx = _hits(S.vector_search_approx(queries, silver, max_df_ratio=0.01))
    assert approx == exact


def test_hybrid_search(setup):
    silver, queries, docs, qs = setup
    vec_rank = exact_rankings(docs, qs)
    counts = {k: Counter(terms(d["search_text"])) for k, d in docs.items()}
    n = len(counts)
    avgdl = sum(sum(c.values()) for c in counts.values()) / n
    df = Counter(t for c in counts.values() for t in c)
    want = {}
    for qid, text in qs.items():
        if qid not in vec_rank or not vec_rank[qid]:
            continue
        qt = set(terms(text))
        bm = []
        for k, c in counts.items():
            dl = sum(c.values())
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2
                    / (c[t] + 1.2 * (1 - 0.75 + 0.75 * dl / avgdl)) for t in qt if t in c)
            if s > 0:
                bm.append((round(s, 6), k))
        bm.sort(key=lambda x: (-x[0], x[1]))
        fused = Counter()
        for ranking in (bm, vec_rank[qid]):
            for i, (_, k) in enumerate(ranking, start=1):
                fused[k] += 1.0 / (60 + i)
        top = sorted(((round(v, 9), k) for k, v in fused.items()), key=lambda x: (-x[0], x[1]))[:10]
        want[qid] = top
    got = _hits(S.hybrid_search(queries, silver))
    assert got.keys() == want.keys()
    for q in want:
        assert [k for _, k in got[q]] == [k for _, k in want[q]], q


def test_routed_search(setup):
    silver, queries, docs, qs = setup
    got = {}
    for r in S.routed_search(queries, silver).collect():
        got.setdefault(r["query_id"], []).append((r["route"], r["rank"], r["weakness_id"]))
    hybrid = _hits(S.hybrid_search(queries, silver))
    for qid, text in qs.items():
        m = re.search(r"(?i)CWE-([0-9]+)", text or "")
        if m:
            want = sorted(k for k in docs if k[1] == m.group(1))[:5]
            assert [x[2] for x in sorted(got.get(qid, []), key=lambda x: x[1])] == [k[1] for k in want]
            assert all(x[0] == "id" for x in got.get(qid, []))
        else:
            want = [k for _, k in hybrid.get(qid, []) if not _deprecated(docs[k]["title"])]
            assert [x[2] for x in sorted(got.get(qid, []), key=lambda x: x[1])] == [k[1] for k in want]


def test_context_assembly(setup):
    silver, queries, docs, qs = setup
    vec_rank = exact_rankings(docs, qs)
    got = {r["query_id"]: (r["hits"], r["context"]) for r in S.context_assembly(queries, silver).collect()}
    assert set(got) == set(vec_rank)
    for qid, ranking in vec_rank.items():
        parts = ["### Related CWE Information\n\n"]
        for i, (_, k) in enumerate(ranking[:10], start=1):
            parts.append(f"**Document {i}:**\n")
            for c in S.CONTEXT_COLUMNS:
                v = docs[k][c]
                if v is not None and v.strip():
                    parts.append(f"- {' '.join(w.capitalize() for w in c.split('_'))}: {v}\n")
            parts.append("\n")
        assert got[qid] == (len(ranking[:10]), "".join(parts))


def test_incremental_index_equals_rebuild(spark, sf01):
    from pyspark.sql import functions as F

    from vulnlake.operators.textindex import sync_index
    run = C.CatalogRun(spark.read.parquet(f"{sf01}/catalog_releases.parquet"), materialize=True)
    feed = run.silver_feed
    states = run.states
    index = None
    last = run.completed.agg(F.max("seq")).collect()[0][0]
    for seq in range(1, last + 1):
        docs = (states.filter((F.col("seq") == seq) & run._silver_present())
                .select("source_id", "weakness_id", run._silver_values()["search_text"].alias("search_text")))
        changes = feed.filter(F.col("seq") == seq).select("source_id", "weakness_id", "change_type")
        if index is None:
            index = S.search_index(docs.select("source_id", "weakness_id", "search_text"))
        else:
            index = sync_index(index, changes, docs, ["source_id", "weakness_id"], "search_text")
        index = index.checkpoint()
    assert sorted(index.collect()) == sorted(S.search_index(run.silver).collect())


def test_bm25_alone_equals_combined_pass(setup):
    from vulnlake.operators.textindex import bm25_scores, keyword_and_cosine_scores, query_terms
    silver, queries, _, _ = setup
    qt, index = query_terms(queries), S.search_index(silver)
    alone = {(r["query_id"], r["source_id"], r["weakness_id"]): r["score"]
             for r in bm25_scores(qt, index, S.KEYS).collect()}
    both = {(r["query_id"], r["source_id"], r["weakness_id"]): r["bm25"]
            for r in keyword_and_cosine_scores(qt, index, S.KEYS).collect()}
    assert alone.keys() == both.keys()
    assert all(abs(alone[k] - both[k]) < 1e-12 for k in alone)


def test_index_sink_has_synced_columns(setup, tmp_path):
    silver, _, _, _ = setup
    S.write_index(silver, str(tmp_path / "index"))
    written = silver.sparkSession.read.parquet(str(tmp_path / "index"))
    assert set(written.columns) == {"source_id", "weakness_id", "term", "tf", "weight", "title", "description"}
    assert written.count() == S.search_index(silver).count()
