"""Content-addressed WARC archives.

An archive has WARC files and a table of headers. The bytes of a payload are
stored once, in the response record of one page; other pages with the same
payload get revisit records that refer to it. Payloads are told apart by
SHA-256, which is checked again when the files are read. The exact headers
that each record had before that are kept in the table, and a join of the two
gives back every original record.

Spark's own text source writes and reads the files: WARC records end with an
empty line, which serves as the line separator. So files appear only when
their task is committed, and any storage that Spark knows will do.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

END = "\r\n\r\n"
RECORD_ID = "<urn:page:%s>"
SHORTEST_REVISIT = 1000


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.lit(value) if isinstance(value, str) else value),
                                 F.lit("")) for name, value in fields))


def _headers(kind: str, length: Column, refers_to: Column | None = None) -> Column:
    """A record's header: the WARC fields, an empty line and the HTTP fields."""
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK"), _lines(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes").cast("string"))), F.lit(END))
    return F.concat(F.lit("WARC/1.1"), _lines(
        ("WARC-Type", kind), ("WARC-Record-ID", F.format_string(RECORD_ID, F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        ("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.format_string(RECORD_ID, refers_to) if refers_to is not None else F.lit(None)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", (length + F.octet_length(http)).cast("string"))), F.lit(END), http)


def write_archive(pages: DataFrame, folder: str, scratch: Scratch) -> None:
    """Archive ``pages`` (page_id, url, html) under ``folder``.

    Null html is an empty payload. Of equal payloads of at least 1000 bytes
    the page with the largest page_id holds the bytes. A row repeated in full
    is one more record, of the same type. A page without id is a response.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.current_timestamp().alias("captured_at"))
    keys = scratch.keep(pages.select("page_id", "digest", "payload_bytes"), "keys")
    long_keys = keys.where(F.col("payload_bytes") >= SHORTEST_REVISIT)
    holders = scratch.keep(long_keys.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", "holder"), "holders")
    revisits = scratch.keep(long_keys.join(holders, "digest").where("page_id != holder")
                            .select("page_id", "digest", "holder").distinct(), "revisits")

    records = pages.join(revisits, ["page_id", "digest"], "left")
    response = F.concat(_headers("response", F.col("payload_bytes")), "payload")
    revisit = _headers("revisit", F.lit(0), F.col("holder").cast("string"))
    (records.select(F.when(F.col("holder").isNull(), response).otherwise(revisit)).write
     .option("lineSep", END).option("compression", "gzip").text(f"{folder}/warc"))
    pages.select("page_id", "digest", _headers("response", F.col("payload_bytes")).alias("header")).write.parquet(f"{folder}/headers")


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC fields and block of each record, from the stretches between empty
    lines. Lengths decide where a block ends, whatever it holds."""
    end, held, fields = END.encode(), bytearray(), None
    for piece in pieces:
        held += piece + end
        while True:
            if fields is None:
                start = re.match(rb"[\r\n]*", held).end()
                at = held.find(end, start)
                if at < 0:
                    break
                lines = held[start:at].decode("utf-8", "replace").split("\r\n")[1:]
                fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
                del held[:at + len(end)]
            length = int(fields.get("content-length", 0))
            if len(held) < length + len(end):
                break
            yield fields, bytes(held[:length])
            del held[:length + len(end)]
            fields = None


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive's WARC files: page_id (text), record_type,
    refers_to, payload (null for revisits), its length and SHA-1, and whether
    it still has the SHA-256 in its header."""
    ship_package(spark)

    def number(value: str | None) -> str | None:
        return value and value.removeprefix("<urn:page:").removesuffix(">") or None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for fields, block in parse_records(piece for batch in batches for piece in batch["value"].to_pylist()):
            payload = block.partition(END.encode())[2] if fields["warc-type"] == "response" else None
            known = payload is not None
            rows.append({
                "page_id": number(fields["warc-record-id"]), "record_type": fields["warc-type"],
                "refers_to": number(fields.get("warc-refers-to")), "payload": payload,
                "payload_bytes": len(payload) if known else None,
                "payload_digest": hashlib.sha1(payload).hexdigest() if known else None,
                "intact": "sha256:" + hashlib.sha256(payload).hexdigest() == fields["warc-payload-digest"] if known else None})
            size += len(block)
            if size > 8_000_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    text, whole = pa.string(), pa.int64()
    schema = pa.schema([("page_id", text), ("record_type", text), ("refers_to", text), ("payload", pa.binary()),
                        ("payload_bytes", whole), ("payload_digest", text), ("intact", pa.bool_())])
    lines = spark.read.option("lineSep", END).text(f"{folder}/warc").select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, "page_id string, record_type string, refers_to string, payload binary, "
                                   "payload_bytes long, payload_digest string, intact boolean")


def resolve(records: DataFrame, *columns: str) -> DataFrame:
    """Records with the payload ``columns`` that revisits lack taken from the
    response they refer to. A payload that is not intact is null."""
    intact = F.col("record_type").eqNullSafe("response") & F.col("intact")
    held = records.select("page_id", "record_type", "refers_to", *(F.when(intact, F.col(c)).alias(c) for c in columns))
    own = held.where("record_type = 'response'")
    asked = held.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    targets = (own.join(asked.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
               .groupBy(F.col("page_id").alias("refers_to")).agg(*(F.max(c).alias(c) for c in columns)))
    return own.unionByName(asked.join(targets, "refers_to", "left"))


def original_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id and the exact bytes that each full response record has."""
    payloads = read_records(spark, folder).where("intact").groupBy(F.sha2("payload", 256).alias("digest")).agg(
        F.max("payload").alias("payload"))
    headers = spark.read.parquet(f"{folder}/headers")
    return headers.join(payloads, "digest").select(
        "page_id", F.concat(F.col("header").cast("binary"), "payload", F.lit(END).cast("binary")).alias("record"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` under the shared folder and report what the archive
    holds: page_id, payload_bytes, payload_digest (SHA-1), record_type and
    refers_to. An empty table gives no rows."""
    spark = pages.sparkSession
    scratch = Scratch(spark, "archive")
    folder = scratch.path("archive")
    write_archive(pages, folder, scratch)
    kind = pages.schema["page_id"].dataType
    records = scratch.keep(read_records(spark, folder).drop("payload"), "records")
    return resolve(records, "payload_bytes", "payload_digest").select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def page_archive_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC files and read back."""
    return archived_pages(read_table(spark, base_dir, "pages"))
