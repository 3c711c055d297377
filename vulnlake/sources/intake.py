"""Code-monitor intake: validation of script submissions and unpacking of
workspace upload archives.

Header and body checks are column expressions. Archive unpacking needs the
standard-library tar reader, so it runs in ``mapInArrow`` tasks: each task
reads its own requests and streams one row per archive member out in
bounded Arrow batches, so an archive is never gathered on the driver.
"""

from __future__ import annotations

import io
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.workers import ship_package

SCRIPTS_ROUTE = "monitor/scripts"
UPLOAD_ROUTE = "monitor/upload"
GZIP_MAGIC = b"\x1f\x8b"


def decoded_body(body: Column, encoding: Column) -> Column:
    """The body bytes, base64-decoded when the encoding says so (any case);
    NULL when such a body is not valid base64."""
    is_b64 = F.lower(F.coalesce(encoding, F.lit(""))) == "base64"
    return F.when(is_b64, F.try_to_binary(body.cast("string"), F.lit("base64"))).otherwise(body)


def validate_submissions(requests: DataFrame) -> DataFrame:
    """Judge every script submission.

    The first failing check names the reject reason: a missing (NULL)
    machine id, workspace id or file name header, a base64 body that does
    not decode, or a body that is not UTF-8. Accepted rows carry the code
    text and its length in characters.
    """
    scripts = requests.filter(F.col("route") == SCRIPTS_ROUTE)
    is_b64 = F.lower(F.coalesce(F.col("content_encoding"), F.lit(""))) == "base64"
    raw = decoded_body(F.col("body"), F.col("content_encoding"))
    reason = (F.when(F.col("machine_id").isNull(), F.lit("missing_machine_id"))
              .when(F.col("workspace_id").isNull(), F.lit("missing_workspace_id"))
              .when(F.col("file_name").isNull(), F.lit("missing_file_name"))
              .when(is_b64 & raw.isNull(), F.lit("bad_base64"))
              .when(~F.is_valid_utf8(raw.cast("string")), F.lit("bad_utf8")))
    judged = scripts.select("request_id", "machine_id", "workspace_id", "file_name",
                            "received_at", reason.alias("reject_reason"),
                            F.coalesce(F.upper(F.col("print_file")) == "TRUE", F.lit(False)).alias("print_file"),
                            raw.alias("_raw"))
    code = F.when(F.col("reject_reason").isNull(), F.col("_raw").cast("string"))
    return judged.select(
        "request_id", "machine_id", "workspace_id", "file_name",
        F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reject_reason", "print_file", code.alias("code"),
        F.char_length(code).cast("int").alias("code_chars"), "received_at")


def workspace_root(workspace_id: Column) -> Column:
    """``workspaces/<id>`` with the id trimmed of spaces and then of slashes."""
    trimmed = F.btrim(F.btrim(workspace_id, F.lit(" ")), F.lit("/"))
    return F.concat(F.lit("workspaces/"), trimmed)


MEMBER_FIELDS = [("member_pos", pa.int32()), ("member_path", pa.string()),
                 ("content", pa.binary()), ("size", pa.int64()), ("reason", pa.string())]
MEMBER_DDL = "member_pos int, member_path string, content binary, size bigint, reason string"


def clean_member_name(name: str) -> str:
    """Archive member name as stored: trimmed, every leading '.' and '/'
    removed, then trailing '/' removed."""
    return name.strip().lstrip("./").rstrip("/")


# What reading a damaged archive can raise.
UNREADABLE = (tarfile.TarError, OSError, EOFError, ValueError, zlib.error)


def archive_members(request_id: int, body: bytes) -> Iterator[tuple]:
    """Rows ``(request_id, member_pos, member_path, content, size, reason)``
    for one upload body: a single ``not_targz`` row when it is not a gzip
    tar, one row per regular file otherwise, and a ``bad_archive`` row where
    a truncated or corrupt archive stops being readable."""
    if body is None or body[:2] != GZIP_MAGIC:
        yield (request_id, 0, None, None, None, "not_targz")
        return
    try:
        archive = tarfile.open(fileobj=io.BytesIO(body), mode="r:gz")
    except UNREADABLE:
        yield (request_id, 0, None, None, None, "not_targz")
        return
    pos = 0
    with archive:
        while True:
            try:
                member = archive.next()
            except UNREADABLE:
                yield (request_id, pos + 1, None, None, None, "bad_archive")
                return
            if member is None:
                return
            if not member.isreg():
                continue
            path = clean_member_name(member.name)
            if not path:
                continue
            pos += 1
            try:
                handle = archive.extractfile(member)
                content = handle.read() if handle is not None else b""
                if len(content) != member.size:
                    raise EOFError("short member")
            except UNREADABLE:
                yield (request_id, pos, None, None, None, "bad_archive")
                return
            yield (request_id, pos, path, content, len(content), None)


def _unpack_batches(carry: list[str], max_rows: int = 256, max_bytes: int = 64 << 20):
    """Arrow batch function: unpack each body, passing ``carry`` columns
    through by index so their types stay exactly as Spark sent them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("request_id").to_pylist()
            bodies = batch.column("body").to_pylist()
            rows: list[tuple] = []
            size = 0

            def flush():
                idx = pa.array([r[0] for r in rows], type=pa.int64())
                arrays = [batch.column(c).take(idx) for c in carry]
                arrays += [pa.array([r[i + 1] for r in rows], type=t)
                           for i, (_, t) in enumerate(MEMBER_FIELDS)]
                names = carry + [n for n, _ in MEMBER_FIELDS]
                return pa.RecordBatch.from_arrays(arrays, names=names)

            for i, (rid, body) in enumerate(zip(ids, bodies)):
                for row in archive_members(rid, body):
                    rows.append((i,) + row[1:])
                    size += row[4] or 0
                    if len(rows) >= max_rows or size >= max_bytes:
                        yield flush()
                        rows, size = [], 0
            if rows:
                yield flush()

    return run


def unpack_archives(uploads: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per archive member of each ``(request_id, body)`` upload,
    with the ``carry`` columns of its request copied onto every member."""
    ship_package(uploads.sparkSession)
    carry = ["request_id"] + [c for c in (carry or []) if c != "request_id"]
    fields = {f.name: f.dataType.simpleString() for f in uploads.schema.fields}
    ddl = ", ".join(f"{c} {fields[c]}" for c in carry) + ", " + MEMBER_DDL
    return uploads.select(*carry, *([] if "body" in carry else ["body"])).mapInArrow(
        _unpack_batches(carry), ddl)


def explode_workspace_archives(requests: DataFrame, text_member: str | None = None) -> DataFrame:
    """Unpack every upload request into rows at their workspace storage path.

    Requests without a machine id or workspace id header are rejected with
    one ``member_pos`` 0 row. A body without the gzip magic is rejected as
    ``not_targz``, unless ``text_member`` names a file for bare text
    uploads (``work.js`` in the code monitor): a UTF-8 body is then stored
    as that single file. Only gzip bodies enter the Python stage; the header
    checks and path rules stay column expressions.
    """
    uploads = requests.filter(F.col("route") == UPLOAD_ROUTE)
    reason = (F.when(F.col("machine_id").isNull(), F.lit("missing_machine_id"))
              .when(F.col("workspace_id").isNull(), F.lit("missing_workspace_id")))
    judged = uploads.select("request_id", "workspace_id", "received_at", "body",
                            reason.alias("reason"),
                            (F.substring(F.col("body"), 1, 2) == F.lit(GZIP_MAGIC)).alias("_gz"))
    if text_member:
        as_text = (F.col("reason").isNull() & ~F.col("_gz")
                   & F.is_valid_utf8(F.col("body").cast("string")))
        text_rows = judged.filter(as_text).select(
            "request_id", F.lit(1).alias("member_pos"), "workspace_id",
            F.concat(workspace_root(F.col("workspace_id")), F.lit("/" + text_member)).alias("path"),
            F.col("body").alias("content"), F.octet_length("body").cast("bigint").alias("size"),
            F.lit(None).cast("string").alias("reason"), "received_at")
        judged = judged.filter(~as_text)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        "request_id", F.lit(0).alias("member_pos"), "workspace_id",
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("binary").alias("content"),
        F.lit(None).cast("bigint").alias("size"), "reason", "received_at")
    good = judged.filter(F.col("reason").isNull())
    members = unpack_archives(good.drop("_gz"), carry=["request_id", "workspace_id", "received_at"])
    placed = members.select(
        "request_id", "member_pos", "workspace_id",
        F.when(F.col("member_path").isNotNull(),
               F.concat(workspace_root(F.col("workspace_id")), F.lit("/"), F.col("member_path"))).alias("path"),
        "content", "size", "reason", "received_at")
    out = placed.unionByName(rejected)
    return out.unionByName(text_rows) if text_member else out
