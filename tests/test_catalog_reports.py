"""The catalog reports against plain Python over the same bronze rows."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from vulnlake.plans import catalog as C

AS_OF, SEOUL = dt.datetime(2027, 1, 1), dt.timedelta(hours=9)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def run(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return C.CatalogRun(spark.read.parquet(f"{base}/catalog_releases.parquet"), materialize=True)


def deprecated(title):
    return (title or "").strip(" ").upper().startswith("DEPRECATED:")


def percent(part, whole, places):
    return float((Decimal(100 * part) / whole).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def by_day(rows, as_of):
    days = defaultdict(list)
    for r in rows:
        if r.ingested_at_utc >= as_of - dt.timedelta(days=30):
            days[r.ingested_at_utc.date(), (r.ingested_at_utc + SEOUL).date()].append(r)
    return days


def test_views_of_single_rows(run):
    rows = {r[:2]: r for r in run.bronze.collect()}
    assert any(deprecated(r.title) for r in rows.values())
    assert {r[:2]: r[2] for r in C.deprecated_flags(run.bronze).collect()} == {k: deprecated(r.title) for k, r in rows.items()}
    plain = {k: " ".join(re.sub(r"(?i)^\s*DEPRECATED:\s*", "", r.title or "").split()) for k, r in rows.items()}
    assert {r[:2]: r[2] for r in C.clean_titles(run.bronze).collect()} == plain
    texts = {k: " ".join(f"CWE-{r.weakness_id} {plain[k]} {r.description or ''} {r.extended_description or ''} {r.potential_mitigations or ''}".split())
             for k, r in rows.items()}
    assert {r[:2]: r[2] for r in C.bronze_search_text(run.bronze).collect()} == texts
    assert {r[:2]: r.search_text for r in run.silver.collect()} == {k: t for k, t in texts.items() if not deprecated(rows[k].title)}


def test_reports_by_day(run):
    rows = run.bronze.collect()
    as_of = max(r.ingested_at_utc for r in rows) + dt.timedelta(days=20)
    days = by_day(rows, as_of)
    assert days and sum(map(len, days.values())) < len(rows)
    trend = {r[:2]: r[2:] for r in C.ingest_trend(run.bronze, as_of).collect()}
    assert trend == {k: (len(v), len({r.source_version_id for r in v}), max(r.ingested_at_utc for r in v),
                         max(r.ingested_at_utc for r in v) + SEOUL) for k, v in days.items()}
    counts = {k: sum(deprecated(r.title) for r in v) for k, v in days.items()}
    assert {r[:2]: r[2:] for r in C.deprecated_ratio(run.bronze, as_of).collect()} == {
        k: (len(v), counts[k], percent(counts[k], len(v), 2)) for k, v in days.items()}
    assert {r[:2]: r[2:] for r in C.search_text_quality(run.bronze, as_of).collect()} == {
        k: (len(v) - counts[k], 0, 0.0) for k, v in days.items() if len(v) > counts[k]}


def test_counts_of_the_layers(run, spark):
    rows = run.bronze.collect()
    silver = sum(not deprecated(r.title) for r in rows)
    assert C.layer_counts(run.bronze, run.silver).collect() == [(AS_OF, AS_OF + SEOUL, len(rows), silver, len(rows) - silver)]
    assert C.silver_validation(run.bronze, run.silver).collect() == [(len(rows), silver, 0, 0)]
    # Made-up faults are counted, not mended.
    bad = spark.createDataFrame([("Deprecated: x", " "), ("\tDEPRECATED: y", None), ("z", "text")], "title string, search_text string")
    assert C.silver_validation(run.bronze.limit(0), bad).collect() == [(0, 3, 1, 2)]
    assert C.layer_counts(run.bronze.limit(0), bad.limit(0)).collect()[0][2:] == (0, 0, 0)


def test_lineage_and_alerts(run):
    meta = {r.release_id: r for r in run.meta.collect()}
    outcomes = {r.release_id: r for r in C.catalog_sync_outcomes(run).collect()}
    assert {r.release_id: r[1:] for r in C.batch_lineage(run).collect()} == {
        i: (r.source_id, r.version_id, meta[i].landed_at, r.entries) for i, r in outcomes.items() if r.outcome == "completed"}
    alerts = {r.release_id: r for r in C.release_failure_alerts(run).collect()}
    assert alerts.keys() == {i for i, r in outcomes.items() if r.outcome == "failed"}
    for i, alert in alerts.items():
        assert (alert.source, alert.component, alert.error_type) == (meta[i].source_id, "catalog_sync", outcomes[i].error)
        assert alert.error_message.strip() and alert.run_id is None and alert.occurred_at_utc == meta[i].landed_at
        assert alert.context == {"release_id": str(i), "file_name": meta[i].file_name}
