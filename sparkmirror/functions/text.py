"""Canonical text forms for dirty telemetry values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind (blanks, tabs, Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean(c: Column) -> Column:
    """``c`` with surrounding white space removed."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lower_clean(c: Column) -> Column:
    """Trimmed, lower-case ``c``."""
    return F.lower(clean(c))


def upper_clean(c: Column) -> Column:
    """Trimmed, upper-case ``c``."""
    return F.upper(clean(c))
