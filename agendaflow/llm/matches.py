"""Regular-expression matches inside a text column, with what lies between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def rewritten(text: Column, pattern: str, substitute) -> Column:
    """``text`` with ``substitute(match)`` in place of every match."""
    between = F.split(text, pattern, -1)
    parts = F.zip_with(between, F.transform(matches(text, pattern), substitute),
                       lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))))
    return F.array_join(parts, "")
