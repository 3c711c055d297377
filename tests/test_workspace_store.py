"""The stored workspace files and their scan."""

import hashlib
from datetime import datetime, timezone

from pyspark.sql import functions as F

from vulnlake.models.classifier import StandInClassifier
from vulnlake.plans.intake import workspace_files_current
from vulnlake.plans.scoring import score_snippets
from vulnlake.plans.workspace import WorkspaceStore, vulnerability_lifetimes
from vulnlake.sources.intake import explode_workspace_archives


class Picky(StandInClassifier):
    """Fails on some texts, made up for the test."""

    def tokenize(self, code):
        if hashlib.sha256(code.encode()).digest()[0] % 4 == 0:
            raise RuntimeError("made-up failure")
        return super().tokenize(code)


def test_uploads_in_any_order_give_the_latest_files(spark, sf01, tmp_path):
    requests = spark.read.parquet(f"{sf01}/intake_requests.parquet")
    store = WorkspaceStore(spark, str(tmp_path))
    late = F.col("received_at") > requests.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    for part in (late, ~late, late):
        store.ingest(requests.where(part))
    assert sorted(store.current().collect()) == sorted(workspace_files_current(requests).collect())
    contents = store.contents.read()
    assert contents.count() == contents.select("digest").distinct().count()


def test_scan_gives_each_file_its_finding(spark, odd_dir, tmp_path):
    requests = spark.read.parquet(f"{odd_dir}/intake_requests.parquet")
    store = WorkspaceStore(spark, str(tmp_path))
    store.ingest(requests)
    files = {r.path: r for r in store.current().collect()}
    found = {r.path: r for r in store.scan(Picky()).collect()}
    assert found.keys() == files.keys()
    by_content = {}
    for path, row in found.items():
        content = bytes(files[path].content)
        finding = by_content.setdefault(content, row[3:])
        assert finding == row[3:] and row.request_id == files[path].request_id
        try:
            failed = hashlib.sha256(content.decode().encode()).digest()[0] % 4 == 0
            assert row.error == ("model_failed" if failed else None)
        except UnicodeDecodeError:
            assert row.error == "bad_utf8"
        assert (row.error is None) == (row.label is not None and row.confidence >= 0.5)
    before = {str(p) for p in tmp_path.rglob("*.parquet")}
    store.scan(Picky())
    assert {str(p) for p in tmp_path.rglob("*.parquet")} == before


def test_lifetimes_follow_every_upload(spark, sf01, odd_dir):
    for base in (sf01, odd_dir):
        requests = spark.read.parquet(f"{base}/intake_requests.parquet")
        members = [r for r in explode_workspace_archives(requests).collect() if r.path is not None]
        texts = {}
        for r in members:
            try:
                texts[bytes(r.content)] = bytes(r.content).decode()
            except UnicodeDecodeError:
                pass
        codes = spark.createDataFrame(enumerate(texts.values()), "request_id long, code string")
        scores = {r.request_id: r.prob_vulnerable for r in score_snippets(codes, Picky()).collect()}
        judged = {content: scores[i] for i, content in enumerate(texts)}
        versions = {}
        for r in sorted(members, key=lambda r: (r.received_at, r.member_pos)):
            versions[r.path, r.request_id] = (r.received_at, r.request_id, judged.get(bytes(r.content)))
        want, opened = {}, {}
        for (path, _), (at, request, score) in sorted(versions.items(), key=lambda v: (v[0][0], v[1][:2])):
            if score is None:
                continue
            if score > 0.5:
                first = opened.setdefault(path, (request, at))
                count = want.get((path, first[0]), (0,) * 4)[3]
                want[path, first[0]] = (first[1], None, None, count + 1)
            elif path in opened:
                request_id, start = opened.pop(path)
                want[path, request_id] = (start, request, at, want[path, request_id][3])
        found = {r[:2]: r[2:] for r in vulnerability_lifetimes(requests, Picky()).collect()}
        assert {k: v[:4] for k, v in found.items()} == want
        end = datetime(2027, 1, 1, tzinfo=timezone.utc).timestamp()
        seconds = lambda t: int(t.timestamp()) if t else int(end)
        assert all(v[4] == seconds(v[2]) - int(v[0].timestamp()) for v in found.values())
