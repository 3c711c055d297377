"""The labelled code dataset against the detector, the search, the catalog and
the workspaces: every report against plain Python over the same rows."""

import json
import os
import re
from collections import defaultdict
from functools import cache

import pytest

from vulnlake.models.classifier import StandInClassifier
from vulnlake.plans import code_copies, detection, search
from vulnlake.plans.catalog import CatalogRun
from vulnlake.plans.scoring import score_snippets
from vulnlake.plans.workspace import stored_workspaces


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


class Picky(StandInClassifier):
    """Fails on some texts, made up for the test."""

    def tokenize(self, code):
        if len(code) % 4 == 0:
            raise RuntimeError("made-up failure")
        return super().tokenize(code)


def landed(spark, base):
    """(line_id, label, code, cwe) of every line that holds an object."""
    found = []
    for r in spark.read.parquet(f"{base}/code_dataset_lines.parquet").collect():
        try:
            sample = json.loads(r.line or "")
            label = sample.get("label")
            found.append((r.line_id, None if label is None else str(label), sample.get("code"), sample.get("cwe")))
        except (ValueError, AttributeError):
            pass
    return found


def plain(code):
    return re.sub(r"[ \t\r\n]+", " ", code or "").strip(" ")


def distinct(samples):
    groups = defaultdict(list)
    for sample in samples:
        if sample[1] in ("0", "1") and plain(sample[2]):
            groups[plain(sample[2])].append(sample)
    return [min(g, key=lambda s: s[0]) for g in groups.values() if len({s[1] for s in g}) == 1]


def test_detector_evaluation(spark, base):
    samples = distinct(landed(spark, base))
    codes = spark.createDataFrame([(i, s[2]) for i, s in enumerate(samples)], "request_id long, code string")
    scores = {r.request_id: r for r in score_snippets(codes, Picky()).collect()}
    groups = defaultdict(list)
    for i, (_, label, code, cwe) in enumerate(samples):
        groups[label, cwe].append(scores[i])
        assert (scores[i].error is not None) == (len(code) % 4 == 0)
    rows = detection.distinct_samples(detection.landed_samples(spark, base))
    found = {r[:2]: r[2:] for r in detection.detector_evaluation(rows, Picky()).collect()}
    assert found.keys() == groups.keys()
    for key, mine in groups.items():
        held = [r.prob_vulnerable for r in mine if r.error is None]
        flagged = sum(p > 0.5 for p in held)
        assert found[key][:3] == (len(mine), len(mine) - len(held), flagged)
        assert found[key][3:] == (pytest.approx((flagged / len(held), sum(held) / len(held))) if held else (None, None))


def test_search_evaluation(spark, base):
    sought = {}
    for line_id, label, code, cwe in distinct(landed(spark, base)):
        named = re.fullmatch(r"(?i:cwe)-([0-9]+)", cwe or "")
        if label == "1" and named:
            sought[line_id] = (code, named[1])
    silver = CatalogRun(spark.read.parquet(f"{base}/catalog_releases.parquet"), materialize=True).silver
    queries = spark.createDataFrame([(i, code) for i, (code, _) in sought.items()], "query_id long, query_text string")
    known = {r.weakness_id for r in silver.collect()}
    want = {}
    for method, run in (("vector", search.vector_search), ("hybrid", search.hybrid_search)):
        ranks = defaultdict(list)
        hits = run(queries, silver).collect()
        for i, (_, weakness) in sought.items():
            ranks[weakness].append(min((h.rank for h in hits if h.query_id == i and h.weakness_id == weakness), default=None))
        for weakness, mine in ranks.items():
            good = [r for r in mine if r]
            want[method, weakness] = (len(mine), weakness in known, len(good), len(good) / len(mine), pytest.approx(sum(1 / r for r in good) / len(mine)))
    assert {r[:2]: r[2:] for r in detection.search_evaluation_query(spark, base).collect()} == want


def test_every_sample_gets_its_catalog_entry(spark, base):
    run = CatalogRun(spark.read.parquet(f"{base}/catalog_releases.parquet"), materialize=True)
    known, entries = {r.weakness_id for r in run.bronze.collect()}, {}
    for r in sorted(run.silver.collect(), key=lambda r: r.source_id):
        entries.setdefault(r.weakness_id, (r.source_id, r.title, r.description, r.likelihood_of_exploit, r.potential_mitigations))
    want = []
    for line_id, label, code, cwe in landed(spark, base):
        named = re.fullmatch(r"(?i:cwe)-([0-9]+)", (cwe or "").strip(" "))
        weakness = named and named[1]
        match = "no_id" if not named else "matched" if weakness in entries else "deprecated" if weakness in known else "unknown_id"
        want.append((line_id, code, label, cwe, weakness, match, *entries.get(weakness, [None] * 5)))
    assert sorted(map(repr, map(tuple, detection.code_dataset_catalog_merge_query(spark, base).collect()))) == sorted(map(repr, want))


@cache
def cut(text, size=3):
    lines = [(i, re.sub(r"[ \t]+", " ", line).strip(" ")) for i, line in enumerate(re.split(r"\r\n|\r|\n", text), 1)]
    lines = [(i, line) for i, line in lines if line]
    first = {}
    for at in range(len(lines) - size + 1):
        first.setdefault(tuple(line for _, line in lines[at:at + size]), lines[at][0])
    return first


def shared(files, samples):
    """(file, sample): number of fragments that only vulnerable code has, first line."""
    safe = {f for label, text in samples.values() if label == "0" for f in cut(text)}
    found = {}
    for path, text in files.items():
        for key, (label, code) in samples.items():
            common = cut(text).keys() & cut(code).keys() - safe
            if label == "1" and common:
                found[path, key] = (len(common), min(cut(text)[f] for f in common))
    return found


def test_copied_code_by_fragments(spark):
    # Made up for the test.
    files = {"copy": "x\n\n  a  b\r\nc\r\rd\ne", "part": "a b\nc", "boiler": "s\nt\nu\nv", "empty": "", "twice": "a b\nc\nd\na b\nc\nd", "case": "A b\nc\nd"}
    samples = {"bad": ("1", "a b\n\tc\nd\ne"), "worse": ("1", "s\nt\nu\na b\nc\nd"), "good": ("0", "s\nt\nu"), "other": (None, "a b\nc\nd")}
    found = code_copies.copied_fragments(spark.createDataFrame(list(files.items()), "digest string, text string"), spark.createDataFrame(
        [(k, text, label) for k, (label, text) in samples.items()], "digest string, text string, label string"))
    want = shared(files, samples)
    assert {r[:2]: r[2:] for r in found.collect()} == want
    assert want["copy", "bad"] == (2, 3) and want["twice", "worse"] == (1, 1) and len(want) == 4


def test_copied_code_in_stored_workspaces(spark, base):
    files = {}
    for r in stored_workspaces(spark, base).current().collect():
        try:
            files[r.path] = bytes(r.content).decode()
        except UnicodeDecodeError:
            pass
    samples = {(i, cwe): (label, code) for i, label, code, cwe in landed(spark, base) if label in ("0", "1") and plain(code)}
    want = {(path, *key): value for (path, key), value in shared(files, samples).items()}
    assert {r[:3]: r[3:] for r in code_copies.copied_vulnerable_code_query(spark, base).collect()} == want
