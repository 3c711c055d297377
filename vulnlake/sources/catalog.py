"""Catalog releases: pick the XML member out of each landed zip and parse
its ``Weakness`` entries.

Both steps need Python's zip and XML readers, so they run in
``mapInArrow`` tasks, one release at a time per task and in parallel
across tasks; only the columns each step needs enter Python, and hashing,
lengths and every later rule are Spark expressions.
"""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.session import shuffle_partitions
from vulnlake.workers import ship_package

# Name of the catalog member preferred over any other XML member.
PREFERRED_MEMBER = "cwec_latest.xml"

# Nested sections of an entry: (section, container path, item tag, fields).
# A field is (name, kind, source): kind "attr" reads an attribute, "text" the
# first child's text, "texts" joins the non-empty texts of all such children
# with a newline, and "self" is the item's own text.
SECTIONS = [
    ("alternate_terms", "Alternate_Terms", "Alternate_Term",
     [("term", "text", "Term"), ("description", "text", "Description")]),
    ("potential_mitigations", "Potential_Mitigations", "Mitigation",
     [("mitigation_id", "attr", "Mitigation_ID"), ("phase", "text", "Phase"),
      ("strategy", "text", "Strategy"), ("description", "text", "Description")]),
    ("demonstrative_examples", "Demonstrative_Examples", "Demonstrative_Example",
     [("example_id", "attr", "Demonstrative_Example_ID"), ("intro_text", "text", "Intro_Text"),
      ("body_text", "texts", "Body_Text"), ("example_code", "texts", "Example_Code")]),
    ("observed_examples", "Observed_Examples", "Observed_Example",
     [("reference", "text", "Reference"), ("description", "text", "Description"),
      ("link", "text", "Link")]),
    ("mapping_reasons", "Mapping_Notes/Reasons", "Reason",
     [("type", "attr", "Type"), ("value", "self", "")]),
]


# ---------------------------------------------------------------- extraction

def choose_member(archive: bytes) -> tuple[str | None, bytes | None, str | None]:
    """``(member, xml, error)`` for one zip: the preferred member if present,
    else the first ``.xml`` member (any case) in archive order."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as z:
            names = [n for n in z.namelist() if n.lower().endswith(".xml")]
            if not names:
                return None, None, "no_xml_member"
            member = PREFERRED_MEMBER if PREFERRED_MEMBER in names else names[0]
            return member, z.read(member), None
    except (zipfile.BadZipFile, OSError, EOFError, ValueError, KeyError, NotImplementedError,
            RuntimeError):
        return None, None, "bad_archive"
    except Exception:
        # zlib.error and other codec failures of a corrupt member
        return None, None, "bad_archive"


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch per archive, so a task holds one unpacked document."""
    for batch in batches:
        for release_id, archive in zip(batch.column("release_id"), batch.column("archive")):
            member, xml, error = choose_member(archive.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([release_id.as_py()], pa.int64()), pa.array([member], pa.string()),
                 pa.array([xml], pa.binary()), pa.array([error], pa.string())],
                names=["release_id", "member", "xml", "error"])


def extract_release_xml(releases: DataFrame) -> DataFrame:
    """Per release: chosen member name, its bytes, their length and SHA-256,
    or an error (``bad_archive``, ``no_xml_member``).

    Releases are few and each takes long to parse, so they are dealt out evenly
    first: a table of one file would otherwise be read and parsed by one task."""
    ship_package(releases.sparkSession)
    picked = releases.select("release_id", "archive").repartition(shuffle_partitions(releases.sparkSession)).mapInArrow(
        _extract_batches, "release_id bigint, member string, xml binary, error string")
    return picked.select("release_id", "member", "xml",
                         F.octet_length("xml").cast("bigint").alias("xml_bytes"),
                         F.sha2("xml", 256).alias("xml_sha256"), "error")


# ------------------------------------------------------------------- parsing

@lru_cache(maxsize=4096)
def local_name(name) -> str:
    """A tag or attribute name without its namespace; comments and
    processing instructions have none. Entries repeat the same few names."""
    return name.rpartition("}")[2] if isinstance(name, str) else ""


def children(element: ET.Element, path: str) -> list[ET.Element]:
    """Descendants along a ``/``-separated path of local names."""
    found = [element]
    for step in path.split("/"):
        found = [child for parent in found for child in parent if local_name(child.tag) == step]
    return found


def attribute(element: ET.Element, name: str) -> str:
    return next((value for key, value in element.items() if local_name(key) == name), "")


def words(element: ET.Element) -> str:
    """The words of an element and all its descendants, one space apart."""
    return " ".join(word for piece in element.itertext() for word in piece.split())


def first_words(element: ET.Element, path: str) -> str:
    return next(map(words, children(element, path)), "")


# How each kind of section field reads its value from an item.
FIELD_READERS = {
    "attr": attribute,
    "text": first_words,
    "texts": lambda item, tag: "\n".join(filter(None, map(words, children(item, tag)))),
    "self": lambda item, _: words(item),
}


def section_items(entry: ET.Element) -> list[dict]:
    """The items of the five nested sections in document order, each with its
    position in its section; a missing child or attribute gives ''."""
    return [{"section": section, "item_pos": pos,
             "fields": {name: FIELD_READERS[kind](item, source) for name, kind, source in fields}}
            for section, container, item_tag, fields in SECTIONS
            for pos, item in enumerate(children(entry, f"{container}/{item_tag}"), start=1)]


ITEM_TYPE = pa.struct([("section", pa.string()), ("item_pos", pa.int32()),
                       ("fields", pa.map_(pa.string(), pa.string()))])
PARSED_SCHEMA = pa.schema([
    ("release_id", pa.int64()), ("entry_pos", pa.int32()), ("weakness_id", pa.string()),
    ("title", pa.string()), ("description", pa.string()), ("extended_description", pa.string()),
    ("likelihood_of_exploit", pa.string()), ("modification_dates", pa.list_(pa.string())),
    ("potential_mitigations", pa.string()), ("alternative_terms", pa.string()),
    ("demonstrative_examples", pa.string()), ("selected_observed_examples", pa.string()),
    ("vulnerability_mapping_notes", pa.string()), ("sections", pa.list_(ITEM_TYPE)), ("parse_error", pa.string()),
])
PARSED_DDL = ("release_id bigint, entry_pos int, weakness_id string, title string, "
              "description string, extended_description string, likelihood_of_exploit string, "
              "modification_dates array<string>, potential_mitigations string, alternative_terms string, "
              "demonstrative_examples string, selected_observed_examples string, vulnerability_mapping_notes string, "
              "sections array<struct<section:string,item_pos:int,fields:map<string,string>>>, "
              "parse_error string")


def as_json(value) -> str:
    """JSON with ``, `` and ``: `` separators and non-ASCII text kept."""
    return json.dumps(value, ensure_ascii=False)


def mapping_notes(entry: ET.Element, reasons: list[dict]) -> dict:
    """What an entry says on how to use it; empty if it says nothing."""
    if not children(entry, "Mapping_Notes"):
        return {}
    texts = {name.lower(): first_words(entry, f"Mapping_Notes/{name}") for name in ("Usage", "Rationale", "Comments")}
    return texts | {"reasons": reasons}


def entry_row(entry: ET.Element) -> dict:
    """One ``Weakness`` element as a row, its nested sections also as JSON."""
    items = section_items(entry)
    listed = {section: [item["fields"] for item in items if item["section"] == section] for section, *_ in SECTIONS}
    dates = map(words, children(entry, "Content_History/Modification/Modification_Date"))
    return {"weakness_id": attribute(entry, "ID"), "title": attribute(entry, "Name"),
            "description": first_words(entry, "Description"),
            "extended_description": first_words(entry, "Extended_Description"),
            "likelihood_of_exploit": first_words(entry, "Likelihood_Of_Exploit"),
            "modification_dates": [date for date in dates if date],
            "potential_mitigations": as_json(listed["potential_mitigations"]),
            "alternative_terms": as_json(listed["alternate_terms"]),
            "demonstrative_examples": as_json(listed["demonstrative_examples"]),
            "selected_observed_examples": as_json(listed["observed_examples"]),
            "vulnerability_mapping_notes": as_json(mapping_notes(entry, listed["mapping_reasons"])),
            "sections": [item | {"fields": list(item["fields"].items())} for item in items]}


# The encoding that an XML declaration names, for documents whose declaration
# is readable as ASCII.
DECLARED_ENCODING = re.compile(rb"""^(?:\xef\xbb\xbf)?(<\?xml[^>]*?)\s+encoding\s*=\s*["']([A-Za-z0-9._-]+)["']([^>]*>)""")


def document_root(xml: bytes) -> ET.Element | None:
    """The root element, or None for a document that can't be read: one that is
    not well-formed, or whose bytes don't follow the encoding it declares. The
    XML parser knows few encodings itself; Python decodes the others."""
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None
    except (ValueError, LookupError):
        declared = DECLARED_ENCODING.match(xml)
    try:
        return ET.fromstring(xml[declared.end():].decode(declared[2].decode())) if declared else None
    except (ET.ParseError, ValueError, LookupError):
        return None


def document_rows(xml: bytes) -> Iterator[dict]:
    """One row per ``Weakness`` element at any depth, in document order, then
    a status row (``entry_pos`` 0) whose ``parse_error`` is ``bad_xml``,
    ``no_entries`` or NULL. Only documents that are not well-formed, or in an
    unknown encoding, are ``bad_xml``; the parser itself refuses entities that
    expand out of proportion."""
    root = document_root(xml)
    if root is None:
        yield {"entry_pos": 0, "parse_error": "bad_xml"}
        return
    pos = 0
    for pos, entry in enumerate((e for e in root.iter() if local_name(e.tag) == "Weakness"), start=1):
        yield {"entry_pos": pos} | entry_row(entry)
    yield {"entry_pos": 0, "parse_error": None if pos else "no_entries"}


def _parse_batches(batches: Iterator[pa.RecordBatch], max_rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            document = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            error = document.get("error")
            rows = iter([{"entry_pos": 0, "parse_error": error}]) if error else document_rows(document["xml"])
            while block := [{"release_id": document["release_id"]} | row for row in islice(rows, max_rows)]:
                yield pa.RecordBatch.from_pylist(block, schema=PARSED_SCHEMA)


def latest_modification(dates: Column) -> Column:
    """The greatest text that reads as year-month-day, zero-padded; if none
    reads, the greatest text; '' for an empty array."""
    readable = F.filter(dates, lambda text: text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"))
    latest = F.array_max(F.transform(readable, lambda text: text.try_cast("date")))
    return F.coalesce(latest.cast("string"), F.array_max(dates), F.lit(""))


def parse_entries(documents: DataFrame) -> DataFrame:
    """Parse ``(release_id, xml[, error])`` documents into entry rows plus
    one status row per document (``entry_pos`` 0). A document that already
    carries an extraction ``error`` keeps it as its status."""
    ship_package(documents.sparkSession)
    cols = ["release_id", "xml"] + (["error"] if "error" in documents.columns else [])
    parsed = documents.select(*cols).mapInArrow(_parse_batches, PARSED_DDL)
    modified = F.when(F.col("entry_pos") > 0, latest_modification(F.col("modification_dates")))
    return parsed.select("release_id", "entry_pos", "weakness_id", "title", "description", "extended_description",
                         "likelihood_of_exploit", modified.alias("content_history_last_modified"),
                         "potential_mitigations", "alternative_terms", "demonstrative_examples",
                         "selected_observed_examples", "vulnerability_mapping_notes", "sections", "parse_error")
