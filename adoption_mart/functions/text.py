"""Text helpers shared by the name checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c: Column) -> Column:
    """``c`` without leading and trailing white space (any Unicode blank,
    tabs included; ``trim`` alone removes only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold(c: Column) -> Column:
    """Blank-stripped and lower-cased (Unicode-aware), for matching names
    that differ only by case or surrounding blanks."""
    return F.lower(strip_blanks(c))
