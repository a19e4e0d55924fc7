"""Text cleaning for user-entered fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java regex with Unicode character classes).
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines, NBSP)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_WS, "")


def clean(c: Column | str) -> Column:
    """Stripped text, with a blank value as NULL."""
    return F.nullif(strip(c), F.lit(""))
