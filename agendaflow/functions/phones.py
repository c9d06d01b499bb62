"""Contact phone derivation: choose the phone, strip the country code, build the dial number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a stored phone before it is used.
PHONE_PUNCTUATION = " -()+./"


def clean_phone(c: Column) -> Column:
    """NULL becomes ''; spaces and ``-()+./`` are removed; everything else stays."""
    return F.translate(F.coalesce(c, F.lit("")), PHONE_PUNCTUATION, "")


def raw_phone(landline: Column, mobile: Column) -> Column:
    """The cleaned landline when it keeps 10+ characters, else the cleaned mobile."""
    land = clean_phone(landline)
    return F.when(F.length(land) >= 10, land).otherwise(clean_phone(mobile))


def national_phone(raw: Column) -> Column:
    """Drops a leading ``55`` from numbers longer than 11, keeping at most 20 characters."""
    return F.when(
        (F.length(raw) > 11) & raw.startswith("55"), F.substring(raw, 3, 20)
    ).otherwise(raw)


def dial_number(phone: Column, ninth_digit: Column) -> Column:
    """``'55'`` + digits of the national phone; optionally drops a mobile's ninth digit.

    With ``ninth_digit`` on, ``55`` + two-digit area code + ``9`` + eight digits
    loses that ``9``.
    """
    digits = F.regexp_replace(F.concat(F.lit("55"), F.coalesce(phone, F.lit(""))), r"[^0-9]", "")
    shortened = F.regexp_replace(digits, r"^(55[0-9]{2})9([0-9]{8})$", "$1$2")
    return F.when(F.coalesce(ninth_digit, F.lit(True)), shortened).otherwise(digits)
