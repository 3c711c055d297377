"""Model stages with the stand-in adapters and small fake ones built here."""

import numpy as np
import pytest

from vulnlake.models.classifier import StandInClassifier, softmax
from vulnlake.plans import scoring as S
from vulnlake.plans.attribution import ATTENTION, IG, SALIENCY, token_importance

# Made-up code snippets for the test.
CODE = ["const q = 'SELECT * FROM t WHERE id=' + req.query.id;",
        "function add(a, b) { return a + b; }",
        "let x = 1"]


@pytest.fixture(scope="module")
def snippets(spark):
    return spark.createDataFrame(list(enumerate(CODE)), "request_id long, code string")


def _loss(m, x):
    return -np.log(softmax(m.forward(x)[0])[1] + 1e-8)


def test_saliency_matches_finite_differences(spark, snippets):
    m = StandInClassifier()
    got = {}
    for r in S.attribute(snippets, m, methods=[SALIENCY]).collect():
        got.setdefault(r["request_id"], {})[r["pos"]] = r["score"]
    for rid, code in enumerate(CODE):
        x = m.embed(m.tokenize(code))
        num = np.zeros_like(x)
        for i in range(x.shape[0]):
            for j in range(x.shape[1]):
                e = np.zeros_like(x)
                e[i, j] = 1e-6
                num[i, j] = (_loss(m, x + e) - _loss(m, x - e)) / 2e-6
        want = np.linalg.norm(num, axis=1)
        assert [got[rid][p] for p in range(len(want))] == pytest.approx(list(want), rel=1e-5, abs=1e-9)


def test_integrated_gradients_left_riemann_sum(spark, snippets):
    m = StandInClassifier()
    rows = S.attribute(snippets, m, methods=[IG], steps=5, baseline="pad").filter("request_id = 1").collect()
    x = m.embed(m.tokenize(CODE[1]))
    b = m.baseline("pad", len(x))
    grads = sum(m.loss_gradient(b + (k / 5) * (x - b)) for k in range(5)) / 5
    want = np.linalg.norm(grads * (x - b), axis=1)
    got = [r["score"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert got == pytest.approx(list(want), rel=1e-9)


def test_attention_average_and_uniform_fallback(spark, snippets):
    class NoAttention(StandInClassifier):
        def forward(self, x):
            return super().forward(x)[0], None

    rows = S.attribute(snippets, NoAttention(), methods=[ATTENTION]).filter("request_id = 2").collect()
    n = len(rows)
    assert all(r["score"] == pytest.approx(1 / n) for r in rows)
    m = StandInClassifier()
    x = m.embed(m.tokenize(CODE[2]))
    want = m.forward(x)[1].mean(axis=1).mean(axis=0)
    got = [r["score"] for r in sorted(S.attribute(snippets, m, methods=[ATTENTION])
                                      .filter("request_id = 2").collect(), key=lambda r: r["pos"])]
    assert got == pytest.approx(list(want))


def test_label_rules_and_failures(spark):
    class Fixed(StandInClassifier):
        def forward(self, x):
            if len(x) > 4:
                raise RuntimeError("made-up model failure")
            return np.array([0.0, 1.0]) if len(x) == 3 else np.array([2.0, 1.0]), None

    df = spark.createDataFrame([(1, "a"), (2, "a b"), (3, "a b c d e")], "request_id long, code string")
    got = {r["request_id"]: r for r in S.score_snippets(df, Fixed()).collect()}
    assert got[1]["label"] == "VULNERABLE" and got[1]["confidence"] == pytest.approx(softmax(np.array([0., 1.]))[1])
    assert got[2]["label"] == "SAFE" and got[2]["prob_vulnerable"] == pytest.approx(softmax(np.array([2., 1.]))[1])
    assert got[3]["label"] is None and got[3]["error"] == "RuntimeError"

    class OneClass(StandInClassifier):
        def forward(self, x):
            return np.array([3.0]), None

    r = S.score_snippets(df.limit(1), OneClass()).collect()[0]
    assert (r["label"], r["prob_vulnerable"]) == ("SAFE", 1.0)


def test_tokens_marked():
    m = StandInClassifier()
    toks = m.tokenize("x " * 2000 + "averyveryverylongidentifier")
    assert len(toks) == 2007 and toks[0] == "<s>" and toks[-1] == "</s>"
    assert m.tokenize("averyveryverylongidentifier")[2].startswith("##")


@pytest.mark.parametrize("count", [2, 3, 511, 512, 513, 767, 768, 2007])
def test_windows_cover_every_token_within_the_model_input(count):
    cut = S.windows(count, 512)
    assert set(np.concatenate(cut)) == set(range(count))
    assert all(len(w) <= 512 and len(set(w)) == len(w) and w[0] == 0 and w[-1] == count - 1 for w in cut)
    assert (len(cut) == 1) == (count <= 512)


def test_code_past_the_model_input_counts(spark):
    class Spotter(StandInClassifier):
        """Finds code vulnerable where the word "danger" stands."""

        def embed(self, tokens):
            assert len(tokens) <= self.max_length
            return np.array([[float(t == "danger")] for t in tokens])

        def forward(self, x):
            return np.array([1.0, 5.0 * x.max()]), None

        def loss_gradient(self, x):
            return x

    df = spark.createDataFrame([(1, "x " * 1500 + "danger"), (2, "x " * 1500)], "request_id long, code string")
    assert {r["request_id"]: r["label"] for r in S.score_snippets(df, Spotter()).collect()} == {1: "VULNERABLE", 2: "SAFE"}
    scored = S.attribute(df, Spotter(), methods=[SALIENCY])
    assert [tuple(r) for r in scored.where("score > 0").select("request_id", "pos", "token").collect()] == [(1, 1501, "danger")]
    assert scored.where("request_id = 2").count() == 1502


def test_failed_attribution_leaves_an_error_row(spark, snippets):
    class Broken(StandInClassifier):
        def embed(self, tokens):
            if "SELECT" in tokens:
                raise RuntimeError("made-up model failure")
            return super().embed(tokens)

    got = S.attribute(snippets, Broken())
    assert [tuple(r) for r in got.where("error is not null").collect()] == [(0, None, None, None, None, "RuntimeError")]
    assert {r[0] for r in got.where("error is null").select("request_id").collect()} == {1, 2}


def test_code_analysis_report(spark, sf01):
    report = S.code_analysis_query(spark, sf01).collect()
    accepted = S.accepted_snippets(spark.read.parquet(f"{sf01}/intake_requests.parquet")).count()
    assert len(report) == accepted
    for r in report:
        assert r["label"] in ("VULNERABLE", "SAFE")
        assert r["messages"][0]["role"] == "system" and r["messages"][1]["role"] == "user"
        assert "### Related CWE Information" in r["messages"][1]["content"]
        assert r["question"].startswith("Which CWE" if r["label"] == "VULNERABLE" else "Why is")


def test_generation_errors_are_rows(spark):
    # Chat turns made up for the test.
    prompts = spark.createDataFrame(
        [(1, [("system", "s"), ("user", "u")])],
        "request_id long, messages array<struct<role:string,content:string>>")

    def broken(convs, max_tokens, temperature):
        raise TimeoutError("made-up outage")

    r = S.generate_explanations(prompts, broken).collect()[0]
    assert r["answer"] is None and r["error"] == "TimeoutError"
    seen = {}

    def echo(convs, max_tokens, temperature):
        seen.update(max_tokens=max_tokens, temperature=temperature)
        return [c[-1]["content"] for c in convs]

    assert S.generate_explanations(prompts, echo).collect()[0]["answer"] == "u"


def test_one_bad_prompt_leaves_the_others_answered(spark):
    # Chat turns made up for the test.
    prompts = spark.createDataFrame(
        [(i, [("system", "s"), ("user", "bad" if i == 3 else "good")]) for i in range(8)],
        "request_id long, messages array<struct<role:string,content:string>>").coalesce(1)

    def picky(convs, max_tokens, temperature):
        if any(c[-1]["content"] == "bad" for c in convs):
            raise ValueError("made-up failure")
        return ["fine"] * len(convs)

    got = {r["request_id"]: (r["answer"], r["error"]) for r in S.generate_explanations(prompts, picky).collect()}
    assert got == {i: (None, "ValueError") if i == 3 else ("fine", None) for i in range(8)}


def test_single_model_pass_equals_separate_stages(spark, snippets):
    both = S.analyze_snippets(snippets)
    scores = sorted(both.drop("attributions").collect())
    assert scores == sorted(S.score_snippets(snippets).collect())
    attrs = sorted(both.selectExpr("request_id", "inline(attributions)").collect())
    assert attrs == sorted(S.attribute(snippets).drop("error").collect())


def test_importance_of_the_model_pass_equals_that_of_its_attributions(spark, snippets):
    # Code made up for the test: upper case, word pieces, a repeated word, and none at all.
    more = snippets.union(spark.createDataFrame([(7, "Averyverylongname averyverylongname \u00c9T\u00c9 ete"), (8, "")], snippets.schema))
    want = token_importance(S.attribute(more)).select("request_id", "token", "importance", "first_pos")
    analysis = S.CodeAnalysis(more, None)
    assert sorted(analysis.tokens.collect()) == sorted(want.collect())
    # Per-token attributions are not stored or shuffled.
    assert "attributions" not in analysis.model_pass.columns


def test_prompts_and_report_store_and_join_nothing(spark, snippets):
    silver = spark.createDataFrame([("s", str(i), f"title {i}", "d", None, "High", "m", f"cwe {i} code") for i in range(3)],
                                   "source_id string, weakness_id string, title string, description string, extended_description string, "
                                   "likelihood_of_exploit string, potential_mitigations string, search_text string")
    analysis = S.CodeAnalysis(snippets, silver)
    for found in (analysis.prompts, analysis.report()):
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 3
    assert all("- Title: title 0" in r.messages[1].content and r.related[0].title == "title 0" for r in analysis.report().collect())


def test_explanations_keep_further_columns(spark):
    # Chat turns made up for the test.
    prompts = spark.createDataFrame([(1, [("user", "u")], ["79", "9"]), (2, [("user", "v")], [])],
                                    "request_id long, messages array<struct<role:string,content:string>>, context_ids array<string>")
    found = S.generate_explanations(prompts, lambda convs, **_: [c[0]["content"] for c in convs], kept=["context_ids"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, "u", None, ["79", "9"]), (2, "v", None, [])]
