import html as htmlmod
import re

from tests.oracle import duck
from vulnlake.plans import analysis, attribution, intake


def _python_highlight(code, marks):
    out = []
    for line in code.split("\n"):
        line = htmlmod.escape(line, quote=True)
        for _, token, color in sorted(marks):
            span = (f'<span style="background-color: #{color}; color: white; font-weight: bold; '
                    f'padding: 2px 4px; border-radius: 2px;">{htmlmod.escape(token.lower())}</span>')
            line = re.sub(r"\b" + re.escape(token) + r"\b", lambda _m: span, line, flags=re.IGNORECASE)
        out.append(line)
    return "\n".join(out)


def test_highlight_code_matches_python(spark, sf01):
    subs = {r["request_id"]: r["code"] for r in
            intake.script_intake_validation_query(spark, sf01).collect() if r["status"] == "accepted"}
    bands = attribution.importance_bands_query(spark, sf01).collect()
    marks = {}
    for b in bands:
        marks.setdefault(b["request_id"], []).append((b["first_pos"] if "first_pos" in b else 0,
                                                       b["token"], b["color"]))
    imp = {(r["request_id"], r["token"]): r["first_pos"]
           for r in attribution.token_importance_query(spark, sf01).collect()}
    got = {r["request_id"]: r["html"] for r in analysis.highlight_code_query(spark, sf01).collect()}
    expected_ids = {rid for rid in marks if rid in subs}
    assert set(got) == expected_ids
    for rid in expected_ids:
        m = [(imp[(rid, t)], t, c) for _, t, c in marks[rid]]
        assert got[rid] == _python_highlight(subs[rid], m), rid


def test_highlight_handles_special_characters(spark):
    # Code and tokens made up for the test.
    subs = spark.createDataFrame(
        [(1, "accepted", "let $a = b\\c; $A + A_b + a <x>")], "request_id long, status string, code string")
    bands = spark.createDataFrame(
        [(1, "$a", 0.9, "critical", "ff6b6b", 1), (1, "a", 0.3, "medium", "ffa94d", 2)],
        "request_id long, token string, importance double, band string, color string, first_pos int")
    html = analysis.highlight_code(subs, bands.select("request_id", "token", "importance", "first_pos")
                                   ).collect()[0]["html"]
    want = _python_highlight("let $a = b\\c; $A + A_b + a <x>", [(1, "$a", "ff6b6b"), (2, "a", "ffa94d")])
    assert html == want


def test_attribution_summary(spark, sf01):
    rows = {r["request_id"]: r for r in analysis.attribution_summary_query(spark, sf01).collect()}
    con = duck(sf01)
    ids = [x[0] for x in con.execute("SELECT DISTINCT request_id FROM token_attributions").fetchall()]
    assert set(rows) == set(ids)
    counts = dict(con.execute(
        "SELECT request_id, COUNT(DISTINCT pos) FROM token_attributions GROUP BY 1").fetchall())
    imp = {}
    for r in attribution.token_importance_query(spark, sf01).collect():
        imp.setdefault(r["request_id"], []).append(r["importance"])
    top = {(r["request_id"], r["method"]): r for r in
           attribution.top_tokens_query(spark, sf01).filter("rank = 1").collect()}
    for rid, r in rows.items():
        assert r["token_count"] == counts[rid]
        assert r["important_tokens"] == len(imp.get(rid, []))
        if imp.get(rid):
            assert abs(r["mean_importance"] - sum(imp[rid]) / len(imp[rid])) < 1e-12
        for m, short in attribution.SHORT.items():
            t = top.get((rid, m))
            assert r[f"top_token_{short}"] == (t["token"] if t else None)


def test_attribution_drift_brute_force(spark, sf01):
    import datetime as dt
    import statistics
    got = {(r["week_start"], r["method"]): r for r in analysis.attribution_drift_query(spark, sf01).collect()}
    con = duck(sf01)
    norm = {}
    for r in attribution.normalized_scores_query(spark, sf01).collect():
        norm.setdefault((r["request_id"], r["method"]), []).append(r["norm_score"])
    arrivals = dict(con.execute("SELECT request_id, received_at FROM intake_requests").fetchall())
    groups = {}
    for (rid, m), vals in norm.items():
        if rid not in arrivals:
            continue
        t = arrivals[rid].astimezone(dt.timezone.utc).date()
        week = t - dt.timedelta(days=t.weekday())
        groups.setdefault((week, m), []).append(vals)
    assert set(got) == set(groups)
    for k, subs in groups.items():
        r = got[k]
        means = [sum(v) / len(v) for v in subs]
        assert r["submissions"] == len(subs)
        assert abs(r["mean_norm_score"] - sum(means) / len(means)) < 1e-9
        assert abs(r["top_bin_share"] - sum(sum(x >= 0.95 for x in v) for v in subs) / sum(len(v) for v in subs)) < 1e-9
        assert min(means) - 1e-12 <= r["median_norm_score"] <= max(means) + 1e-12
        assert abs(r["mean_positions"] - statistics.mean(len(v) for v in subs)) < 1e-9
