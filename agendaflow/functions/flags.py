"""Flag and code comparisons that ignore case and trailing spaces.

The queue tables come from a database whose string equality ignores
trailing spaces and case, so ``'s '`` and ``'S'`` are the same flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column) -> Column:
    """Canonical form of a flag or code: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(c))


def flag_is(c: Column, value: str, null_as: str | None = None) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces; NULL reads as ``null_as``."""
    source = c if null_as is None else F.coalesce(c, F.lit(null_as))
    return norm(source) == F.lit(value.upper())


def flag_not(c: Column, value: str, null_as: str) -> Column:
    """``c`` (NULL read as ``null_as``) differs from ``value``; never NULL."""
    return ~flag_is(c, value, null_as)


def is_welcome_type(message_type: Column) -> Column:
    """The outbox row is a welcome (booking notice) row."""
    return F.coalesce(norm(message_type) == F.lit("AGENDAINICIO"), F.lit(False))


def phone_long_enough(phone: Column) -> Column:
    """Stored phone has 10 or more characters, trailing spaces not counted; NULL fails."""
    return F.coalesce(F.length(F.rtrim(phone)) >= 10, F.lit(False))
