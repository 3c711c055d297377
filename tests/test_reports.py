"""The reliability, billing, service, dataset and risk reports against plain
Python over the same rows."""

import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from vulnlake.plans import analysis, attribution, dataset_quality, runs
from vulnlake.sources.intake import validate_submissions

TABLES = ["sf0.01", "odd"]


@pytest.fixture(params=TABLES)
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet").collect()


def at_least(values, percent):
    values = sorted(v for v in values if v is not None)
    return values[-(-percent * len(values) // 100) - 1] if values else None


def test_scan_service_levels(spark, base):
    requests = spark.read.parquet(f"{base}/intake_requests.parquet")
    accepted = {r.request_id: r.received_at for r in validate_submissions(requests).where("status = 'accepted'").collect()}
    known, tasks, tickets = {r.run_id: r for r in rows(spark, base, "scan_runs")}, defaultdict(list), defaultdict(list)
    for t in rows(spark, base, "scan_run_tasks"):
        tasks[t.run_id].append(t)
    for t in rows(spark, base, "scan_tickets"):
        tickets[t.request_id].append(t)
    days = defaultdict(lambda: (Counter(), []))
    for request, received in accepted.items():
        count, waits = days[received.date()]
        count["submissions"] += 1
        count["without_ticket"] += not tickets[request]
        for ticket in tickets[request]:
            count["tickets"] += 1
            run = known.get(ticket.run_id)
            state = ("not_found" if run is None else "running" if run.life_cycle_state not in runs.FINAL_STATES
                     else {"SUCCESS": "succeeded", "FAILED": "failed"}.get(run.result_state, "unknown"))
            count[state] += 1
            if state == "succeeded":
                given = [(t.task_run_id, t.output) for t in tasks[run.run_id]] or [(0, run.output)]
                count["missing_output"] += any(i is None or o is None or o.error is not None for i, o in given)
                waits.append(run.end_time and (run.end_time - received).total_seconds())
    names = ["submissions", "without_ticket", "tickets", "not_found", "running", "succeeded", "failed", "unknown", "missing_output"]
    want = {day: (*(count[n] for n in names), at_least(waits, 50), at_least(waits, 95)) for day, (count, waits) in days.items()}
    assert {r[0]: r[1:] for r in runs.scan_service_levels_query(spark, base).collect()} == want


def test_code_dataset_quality(spark, base):
    samples, bad = [], 0
    for r in rows(spark, base, "code_dataset_lines"):
        if r.line and r.line.strip():
            try:
                sample = json.loads(r.line)
                label = sample.get("label")
                samples.append((None if label is None else str(label), sample.get("code")))
            except (ValueError, AttributeError):
                bad += 1
    plain = [re.sub(r"[ \t\r\n]+", " ", code or "").strip(" ") for _, code in samples]
    copies, labels = Counter(plain), defaultdict(set)
    for (label, _), code in zip(samples, plain):
        labels[code] |= {label} - {None}
    want = {}
    for label in {label for label, _ in samples}:
        mine = [(given, code) for (other, given), code in zip(samples, plain) if other == label]
        held = [(given, code) for given, code in mine if code]
        chars = [len(given) for given, _ in held]
        want[label] = (len(mine), len(mine) / len(samples), len(mine) - len(held), len({code for _, code in held}),
                       sum(copies[code] > 1 for _, code in held), sum(label is not None and len(labels[code]) > 1 for _, code in held),
                       min(chars, default=None), *(at_least(chars, p) for p in (50, 90, 99)), max(chars, default=None))
    assert {r[0]: r[1:] for r in dataset_quality.code_dataset_quality_query(spark, base).collect()} == want
    lines = spark.read.parquet(f"{base}/code_dataset_lines.parquet")
    assert dataset_quality.parsed_lines(lines).where("not readable").count() == bad


def test_only_whole_objects_are_samples(spark):
    lines = ['{"label": 1} x', "{'label': 1}", "[1]", '"x"', "null", '{"label": 1}, {"label": 2}', '{"label": "a"}', " "]
    found = dataset_quality.parsed_lines(spark.createDataFrame([("f", line) for line in lines], "file_name string, line string"))
    assert [(r.line, r.label) for r in found.where("readable").collect()] == [('{"label": "a"}', "a")]
    assert found.count() == 7


def test_recurring_risk_tokens(spark, base):
    requests = spark.read.parquet(f"{base}/intake_requests.parquet")
    accepted = {r.request_id: r for r in validate_submissions(requests).where("status = 'accepted'").collect()}
    scores = spark.read.parquet(f"{base}/token_attributions.parquet")
    pieces, critical = defaultdict(set), defaultdict(list)
    for r in attribution.importance_bands(attribution.token_importance(scores)).collect():
        if r.request_id in accepted:
            request = accepted[r.request_id]
            workspace = request.workspace_id.strip(" ").strip("/")
            pieces[workspace].add(request.code)
            if r.band == "critical":
                critical[workspace, r.token].append(request)
    want = {}
    for (workspace, token), found in critical.items():
        codes, times = {r.code for r in found}, [r.received_at for r in found]
        if len(codes) > 1:
            want[workspace, token] = (len(codes), len(codes) / len(pieces[workspace]), len({r.machine_id for r in found}), min(times), max(times))
    got = {r[:2]: r[2:] for r in analysis.recurring_risk_tokens_query(spark, base).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k][1], want[k][1]) and got[k][::2] == want[k][::2] for k in want)
