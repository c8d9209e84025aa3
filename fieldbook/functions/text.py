"""Text expressions: Unicode-aware trimming and blank handling.

``F.trim`` strips only ASCII spaces; form answers carry tabs, no-break spaces and other
Unicode white space, so trimming here uses Java's Unicode ``\\s`` class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def blank_to_null(c) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = utrim(c)
    return F.when(t != "", t)


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(utrim(c) == "", F.lit(True))


def file_name(path) -> Column:
    """Text after the last slash of a path."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def ends_with_ci(c, suffix: str) -> Column:
    """Suffix test without case."""
    return F.lower(col_of(c)).endswith(suffix.lower())
