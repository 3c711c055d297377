import math

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_same, duck
from vulnlake.operators.stats import t_test_p_values
from vulnlake.plans import attribution as A


@pytest.mark.parametrize("name", ["normalized_scores", "top_tokens", "token_importance",
                                  "importance_bands", "score_histogram", "top_token_overlap"])
def test_attribution_matches_sql(spark, sf01, name):
    query = getattr(A, f"{name}_query")
    sql = getattr(A, f"{name.upper()}_SQL")
    assert_same(query(spark, sf01), sql, sf01)


def test_band_edges(spark):
    df = spark.createDataFrame([(1, "a", 0.4), (1, "b", 0.25), (1, "c", 0.41), (1, "d", 0.0)],
                               "request_id long, token string, importance double")
    got = {r["token"]: (r["band"], r["color"]) for r in A.importance_bands(df).collect()}
    assert got == {"a": ("medium", "ffa94d"), "b": ("low", "51cf66"),
                   "c": ("critical", "ff6b6b"), "d": ("low", "51cf66")}


def _frame(sf01):
    return duck(sf01).execute("SELECT * FROM token_attributions").fetchdf()


def test_top_token_overlap_brute_force(spark, sf01):
    df = _frame(sf01)
    want = {}
    for rid, g in df.groupby("request_id"):
        if set(g["method"]) != set(A.METHODS):
            continue
        sets = {}
        for m, gm in g.groupby("method"):
            top = gm.sort_values(["score", "pos"], ascending=[False, True]).head(5)
            sets[m] = set(top["token"])
        s, i, a = sets[A.SALIENCY], sets[A.IG], sets[A.ATTENTION]
        want[rid] = (len(s & i), len(s & a), len(i & a), len(s & i & a), sorted(s & i & a))
    got = {r["request_id"]: (r["sal_ig"], r["sal_attn"], r["ig_attn"], r["all_three"],
                             list(r["shared_tokens"]))
           for r in A.top_token_overlap_query(spark, sf01).collect()}
    assert got == want


def _avg_rank(x):
    return pd.Series(x).rank(method="average").to_numpy()


def _pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if np.std(x) == 0 or np.std(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_method_agreement_brute_force(spark, sf01):
    df = _frame(sf01)
    got = {(r["request_id"], r["method_a"], r["method_b"]): r
           for r in A.method_agreement_query(spark, sf01).collect()}
    n_checked = 0
    for rid, g in df.groupby("request_id"):
        wide = g.pivot_table(index="pos", columns="method", values="score", aggfunc="max")
        if set(wide.columns) != set(A.METHODS):
            continue
        wide = wide.dropna()
        if len(wide) <= 2:
            continue
        spear = []
        for a, b in [(A.SALIENCY, A.IG), (A.SALIENCY, A.ATTENTION), (A.IG, A.ATTENTION)]:
            r = got[(rid, a, b)]
            p = _pearson(wide[a], wide[b])
            s = _pearson(_avg_rank(wide[a]), _avg_rank(wide[b]))
            spear.append(s)
            for value, want in ((r["pearson"], p), (r["spearman"], s)):
                if want is None:
                    assert value is None
                else:
                    assert value == pytest.approx(want, abs=1e-9)
            if p is not None:
                assert r["pearson_p"] == pytest.approx(
                    t_test_p_values(np.array([p]), np.array([len(wide)]))[0], abs=1e-9)
            n_checked += 1
        if None not in spear:
            assert r["mean_spearman"] == pytest.approx(sum(spear) / 3, abs=1e-9)
    assert n_checked > 0
    assert len(got) == n_checked


def test_p_value_against_closed_form():
    # With 3 pairs (one degree of freedom) t is Cauchy: p = 1 - 2*atan(|t|)/pi.
    r = np.array([0.3, -0.8, 0.95])
    t = np.abs(r) * np.sqrt(1 / (1 - r * r))
    want = 1 - 2 * np.arctan(t) / math.pi
    assert np.allclose(t_test_p_values(r, np.array([3, 3, 3])), want, atol=1e-12)
