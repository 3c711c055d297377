import base64
import datetime as dt
import gzip
import io
import tarfile

from tests.oracle import duck
from vulnlake.plans import intake

REQ_DDL = ("request_id bigint, route string, machine_id string, workspace_id string, "
           "file_name string, print_file string, content_encoding string, "
           "received_at timestamp, body binary")


def _python_judge(r):
    if r["machine_id"] is None:
        return "missing_machine_id", None
    if r["workspace_id"] is None:
        return "missing_workspace_id", None
    if r["file_name"] is None:
        return "missing_file_name", None
    body = bytes(r["body"])
    if (r["content_encoding"] or "").lower() == "base64":
        try:
            body = base64.b64decode(body, validate=True)
        except Exception:
            return "bad_base64", None
    try:
        return None, body.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None


def test_script_validation_brute_force(spark, sf01):
    rows = duck(sf01).execute(
        "SELECT * FROM intake_requests WHERE route = 'monitor/scripts'").fetchdf().to_dict("records")
    got = {r["request_id"]: r for r in intake.script_intake_validation_query(spark, sf01).collect()}
    assert len(got) == len(rows)
    for r in rows:
        reason, code = _python_judge(r)
        g = got[r["request_id"]]
        assert g["reject_reason"] == reason
        assert g["status"] == ("rejected" if reason else "accepted")
        assert g["code"] == code
        assert g["code_chars"] == (len(code) if code is not None else None)
        pf = r["print_file"]
        assert g["print_file"] == (pf is not None and pf.upper() == "TRUE")


def _tar(members, truncate=False):
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as t:
        for name, kind, data in members:
            info = tarfile.TarInfo(name)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                t.addfile(info)
            elif kind == "link":
                info.type = tarfile.SYMTYPE
                info.linkname = "a.js"
                t.addfile(info)
            else:
                info.size = len(data)
                t.addfile(info, io.BytesIO(data))
    blob = gzip.compress(raw.getvalue())
    return blob[: len(blob) // 2] if truncate else blob


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ_DDL)


def test_archive_members_rules(spark):
    # Archives, headers and the .env secret below are made up for the test.
    t0 = dt.datetime(2026, 12, 1)
    archive = _tar([("./a.js", "file", b"A1"), ("/lib/b.js", "file", b"B"), ("lib/", "dir", b""),
                    ("ln.js", "link", b""), (".env", "file", b"SECRET=made-up-for-test"),
                    ("./", "file", b"empty-name"), ("./a.js", "file", b"A2")])
    rows = [
        (1, "monitor/upload", "m", " /ws1/ ", None, None, None, t0, archive),
        (2, "monitor/upload", None, "ws1", None, None, None, t0, archive),
        (3, "monitor/upload", "m", "ws1", None, None, None, t0, b"plain text upload"),
        (4, "monitor/scripts", "m", "ws1", "f.js", None, None, t0, b"x"),
    ]
    got = sorted((r["request_id"], r["member_pos"], r["path"], r["content"], r["size"], r["reason"])
                 for r in intake.workspace_archive_members(_requests(spark, rows)).collect())
    assert got == [
        (1, 1, "workspaces/ws1/a.js", bytearray(b"A1"), 2, None),
        (1, 2, "workspaces/ws1/lib/b.js", bytearray(b"B"), 1, None),
        (1, 3, "workspaces/ws1/env", bytearray(b"SECRET=made-up-for-test"), 23, None),
        (1, 4, "workspaces/ws1/a.js", bytearray(b"A2"), 2, None),
        (2, 0, None, None, None, "missing_machine_id"),
        (3, 0, None, None, None, "not_targz"),
    ]


def test_truncated_archive_reports_bad_member(spark):
    # A deliberately truncated archive, made up for the test.
    big = bytes(range(256)) * 400
    archive = _tar([("a.js", "file", b"ok"), ("b.js", "file", big), ("c.js", "file", big)],
                   truncate=True)
    rows = [(9, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 1), archive)]
    got = intake.workspace_archive_members(_requests(spark, rows)).orderBy("member_pos").collect()
    assert got[0]["path"] == "workspaces/w/a.js"
    assert got[-1]["reason"] == "bad_archive" and got[-1]["path"] is None


def test_files_current_last_write_wins_and_listing(spark):
    a1 = _tar([("a.js", "file", b"old"), ("d/x.js", "file", b"x")])
    a2 = _tar([("a.js", "file", b"new"), ("a.js", "file", b"newest")])
    rows = [(1, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 2), a1),
            (2, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 1), a1),
            (3, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 3), a2)]
    files = intake.workspace_files_current(_requests(spark, rows))
    got = {r["path"]: (bytes(r["content"]), r["request_id"]) for r in files.collect()}
    assert got == {"workspaces/w/a.js": (b"newest", 3), "workspaces/w/d/x.js": (b"x", 1)}
    listing = {r["name"]: r for r in intake.prefix_listing(files, "workspaces/w").collect()}
    assert set(listing) == {"a.js", "d/"}
    assert listing["d/"]["kind"] == "dir" and listing["d/"]["size"] is None
    assert listing["a.js"]["size"] == 6 and listing["a.js"]["total"] == 2


def test_upsert_matches_full_recompute(spark):
    a1 = _tar([("a.js", "file", b"old"), ("b.js", "file", b"b")])
    a2 = _tar([("a.js", "file", b"new")])
    first = [(1, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 1), a1)]
    second = [(2, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 2), a2)]
    stored = intake.workspace_files_current(_requests(spark, first))
    from vulnlake.sources.intake import explode_workspace_archives
    updated = intake.upsert_files(stored, explode_workspace_archives(_requests(spark, second)))
    full = intake.workspace_files_current(_requests(spark, first + second))
    assert sorted(updated.collect()) == sorted(full.collect())


def test_bare_text_upload_as_named_file(spark):
    # Made-up upload bodies for the test.
    rows = [(1, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 1), "let a = 1;".encode()),
            (2, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 1), b"\xff\xfe"),
            (3, "monitor/upload", "m", "w", None, None, None, dt.datetime(2026, 12, 1), _tar([("a.js", "file", b"A")]))]
    got = sorted((r["request_id"], r["path"], r["reason"]) for r in
                 __import__("vulnlake.sources.intake", fromlist=["x"]).explode_workspace_archives(
                     _requests(spark, rows), text_member="work.js").collect())
    assert got == [(1, "workspaces/w/work.js", None), (2, None, "not_targz"), (3, "workspaces/w/a.js", None)]


def test_script_intake_sink_splits_quarantine(spark, sf01, tmp_path):
    requests = spark.read.parquet(f"{sf01}/intake_requests.parquet")
    intake.write_script_intake(requests, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    judged = intake.script_intake_validation(requests)
    assert ok.count() == judged.filter("status = 'accepted'").count()
    assert bad.count() == judged.filter("status = 'rejected'").count()
    assert bad.filter("reject_reason is null").count() == 0 and "code" not in bad.columns
