"""Text helpers: Unicode-aware trimming and URL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is ASCII-only unless the UNICODE_CHARACTER_CLASS flag (?U) is on.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (``trim`` strips only spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def last_path_segment(url: Column) -> Column:
    """Text after the last '/', or the segment before it when the URL ends with '/'."""
    trimmed = F.regexp_replace(url, r"/$", "")
    return F.substring_index(trimmed, "/", -1)
