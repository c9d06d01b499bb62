"""JSON values with the coercion rules of a JavaScript settings reader.

Settings documents, request payloads and ticket bodies are stored as JSON
text. They are parsed into Spark ``VARIANT`` values, whose type is known per
value, so a string ``"true"`` is never mistaken for a boolean and an absent
key is told apart from a JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing Unicode white space, as JavaScript's trim() sees it.
UNICODE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def parse(text: Column) -> Column:
    """Variant of ``text``, or NULL when it is not JSON (the empty string included)."""
    return F.try_parse_json(text)


def member(v: Column, key: str) -> Column:
    """Value under ``key`` of an object variant; SQL NULL when absent or not an object."""
    path = "$." + key if _simple(key) else "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(v, path, "variant")


def _simple(key: str) -> bool:
    return key.isidentifier()


def vtype(v: Column) -> Column:
    """Type name of a variant value: VOID, BOOLEAN, STRING, BIGINT, DECIMAL(..), OBJECT<..>, ..."""
    return F.schema_of_variant(v)


def is_null_json(v: Column) -> Column:
    return vtype(v) == F.lit("VOID")


def is_bool(v: Column) -> Column:
    return vtype(v) == F.lit("BOOLEAN")


def is_string(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return vtype(v).startswith("ARRAY")


def is_number(v: Column) -> Column:
    t = vtype(v)
    return (
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
        | t.startswith("DECIMAL")
    )


def is_integer_number(v: Column) -> Column:
    """A JSON number with no fractional part (``8.0`` counts as an integer)."""
    as_dec = F.try_variant_get(v, "$", "decimal(38,10)")
    return is_number(v) & (as_dec == F.floor(as_dec))


def as_bool(v: Column) -> Column:
    return F.try_variant_get(v, "$", "boolean")


def as_string(v: Column) -> Column:
    """The text of a JSON string value (NULL for other types)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def compact(v: Column) -> Column:
    """Compact JSON text of a variant value (NULL when the value is absent)."""
    return F.to_json(v)


def parsed_sql(text: str) -> str:
    """SQL for the variant of ``text``; NULL also when more text follows its first JSON value."""
    items = f"try_parse_json(concat('[', {text}, ']'))"
    return (f"CASE WHEN try_variant_get({items}, '$[1]', 'variant') IS NULL "
            f"THEN try_variant_get({items}, '$[0]', 'variant') END")


def member_text_sql(text: str, *keys: str) -> str:
    """SQL for the compact JSON text under a path of keys in an object's JSON text.

    Nested members keep their stored order, which variants lose. A repeated
    key gives its last value. Use it for objects and arrays: strings come
    without quotes.
    """
    for key in keys:
        text = (f"try_element_at(filter(map_entries(from_json({text}, 'map<string,string>')), "
                f"member -> member.key = {key}), -1).value")
    return text


def compact_sql(v: str, text: str) -> str:
    """SQL for the compact JSON of variant ``v``; ``text`` gives it where it is an object or array.

    Numbers are written without a fraction of zeros, ``100`` for ``1e2``.
    """
    kind = f"schema_of_variant({v})"
    quoted = r'"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'

    def plain(json: str) -> str:
        return f"regexp_replace({json}, '({quoted})|(?<=[0-9])[.]0+(?![0-9Ee])', '$1')"

    return (f"CASE WHEN {kind} LIKE 'OBJECT%' OR {kind} LIKE 'ARRAY%' THEN {plain(text)} "
            f"WHEN {kind} IN ('STRING', 'BOOLEAN', 'VOID') THEN to_json({v}) "
            f"ELSE {plain(f'to_json({v})')} END")


def quoted(s: Column) -> Column:
    """A string as a JSON literal, ``null`` for NULL."""
    wrapped = F.to_json(F.struct(s.alias("v")))
    return F.when(s.isNull(), F.lit("null")).otherwise(F.substring(wrapped, F.lit(6), F.length(wrapped) - 6))


def instant_text(ts: Column) -> Column:
    """An instant in UTC, cut to milliseconds, like ``2026-04-15T13:30:00.000Z``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)")
    text = (epoch + F.make_dt_interval(secs=seconds)).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 3), 3, "0"), F.lit("Z"))


def plain_number_sql(text: str, kind: str) -> str:
    """SQL for the ``text`` of a value, where doubles from 1e-6 to below 1e21 are written without an exponent."""
    size = f"abs(try_cast({text} AS DOUBLE))"
    return (f"CASE WHEN {kind} = 'DOUBLE' AND {text} LIKE '%E%' AND {size} >= 1e-6 AND {size} < 1e21 "
            f"THEN CAST(CAST({text} AS DECIMAL(38,16)) AS STRING) ELSE {text} END")


def number_text(v: Column) -> Column:
    """A JSON number written the way JavaScript prints it (``8.90`` -> ``8.9``, ``8.0`` -> ``8``)."""
    s = F.try_variant_get(v, "$", "string")
    stripped = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(s.contains(".") & ~F.upper(s).contains("E"), stripped).otherwise(s)


def js_string(v: Column) -> Column:
    """``String(value)`` of a JavaScript value held in a variant."""
    return (
        F.when(is_string(v), F.try_variant_get(v, "$", "string"))
        .when(is_bool(v), F.when(as_bool(v), F.lit("true")).otherwise(F.lit("false")))
        .when(is_number(v), number_text(v))
        .when(is_null_json(v), F.lit("null"))
        .when(is_object(v), F.lit("[object Object]"))
        .when(
            is_array(v),
            F.array_join(F.try_variant_get(v, "$", "array<string>"), ",", ""),
        )
    )


def js_falsy(v: Column) -> Column:
    """JavaScript falsiness of a present value: null, false, 0 and '' are falsy."""
    return (
        is_null_json(v)
        | (is_bool(v) & ~F.coalesce(as_bool(v), F.lit(True)))
        | (is_number(v) & (F.try_variant_get(v, "$", "double") == 0))
        | (is_string(v) & (F.try_variant_get(v, "$", "string") == ""))
    )


def js_trim(s: Column) -> Column:
    """Removes leading and trailing Unicode white space (tabs, NBSP, BOM, line breaks)."""
    return F.regexp_replace(s, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def leading_int(s: Column) -> Column:
    """``parseInt(s, 10)``: optional sign and digits after leading white space; NULL if none."""
    digits = F.regexp_extract(s, rf"^{UNICODE_SPACE}*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
