"""Column rules of the weakness catalog: release versions, deprecation,
clean titles and the search text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title is deprecated when, trimmed of spaces and upper-cased, it starts
# with this marker.
DEPRECATED_MARKER = "DEPRECATED:"
# One leading deprecation marker (any case) with the white space around it.
DEPRECATED_PREFIX_REGEX = r"(?i)^\s*DEPRECATED:\s*"
# Words that make a text value true (trimmed, any case).
TRUE_WORDS = ["1", "true", "t", "yes", "y"]


def version_id(etag: Column, last_modified: Column) -> Column:
    """First 16 hex digits of SHA-256 over ``<etag without quotes>|<last modified>``."""
    seed = F.concat(F.btrim(F.coalesce(etag, F.lit("")), F.lit('"')), F.lit("|"),
                    F.coalesce(last_modified, F.lit("")))
    return F.substring(F.sha2(seed, 256), 1, 16)


def parse_flag(value: str | None) -> bool:
    """A text flag as a boolean: 1, true, t, yes or y (trimmed, any case)."""
    return (value or "").strip().lower() in TRUE_WORDS


def is_deprecated(title: Column) -> Column:
    """Title (NULL as '') trimmed of spaces, upper-cased, starts with the marker.
    Only U+0020 is trimmed, so a tab before the marker keeps the row."""
    return F.upper(F.trim(F.coalesce(title, F.lit("")))).startswith(DEPRECATED_MARKER)


def strip_deprecated_prefix(title: Column) -> Column:
    """Title (NULL as '') without one leading marker, trimmed of spaces."""
    return F.trim(F.regexp_replace(F.coalesce(title, F.lit("")), DEPRECATED_PREFIX_REGEX, ""))


def clean_title(title: Column) -> Column:
    """Title without one leading marker, white space runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(strip_deprecated_prefix(title), r"\s+", " "))


def search_text(weakness_id: Column, title: Column, description: Column,
                extended_description: Column, potential_mitigations: Column) -> Column:
    """``CWE-<id>``, clean title, description, extended description and the
    mitigations JSON joined by spaces, white space collapsed and trimmed."""
    text = F.concat_ws(" ", F.concat(F.lit("CWE-"), F.coalesce(weakness_id, F.lit(""))),
                       strip_deprecated_prefix(title),
                       F.coalesce(description, F.lit("")),
                       F.coalesce(extended_description, F.lit("")),
                       F.coalesce(potential_mitigations, F.lit("")))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def mask_uri(uri: Column) -> Column:
    """An http(s) URI without its query and fragment (which may hold
    access tokens); other schemes and plain paths stay as they are."""
    return F.when(uri.rlike(r"^https?://"), F.regexp_replace(uri, r"^([^?#]*)[?#].*$", "$1")).otherwise(uri)
