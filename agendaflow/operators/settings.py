"""Tenant settings: coercion to typed fields, sections, validation, patches and diffs.

Each tenant stores one flat JSON settings document. These operators treat
all tenants' documents as one table, so every job reads the settings of
every tenant with a single narrow projection and joins them to its rows by
``tenant_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agendaflow.functions import jsonvals as J


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # text | bool | int | date
    default: object
    section: str
    section_key: str
    lo: int | None = None
    hi: int | None = None


# The 30 settings fields in storage order, with their defaults, ranges and the
# (section, key) under which the admin sections show them.
FIELDS: tuple[Field, ...] = (
    Field("clientName", "text", "", "client", "name"),
    Field("clientCode", "text", "", "client", "code"),
    Field("templateNewSchedule", "text", "", "templates", "newSchedule"),
    Field("templateReminder", "text", "", "templates", "reminder"),
    Field("partnerbotUrl", "text", "", "integration", "partnerbotUrl"),
    Field("showticketUrl", "text", "", "integration", "showticketUrl"),
    Field("partnerbotAuthToken", "text", "", "integration", "partnerbotAuthToken"),
    Field("useTicketOpenForIsClosed", "bool", False, "integration", "useTicketOpenForIsClosed"),
    Field("normalizeBrazilMobileNinthDigit", "bool", True, "integration",
          "normalizeBrazilMobileNinthDigit"),
    Field("businessHoursStart", "int", 8, "businessHours", "start", 0, 23),
    Field("businessHoursEnd", "int", 17, "businessHours", "end", 0, 23),
    Field("messagingStartDate", "date", "", "businessHours", "messagingStartDate"),
    Field("outboundSendStartDate", "date", "", "businessHours", "outboundSendStartDate"),
    Field("skipPastAppointmentTime", "bool", False, "businessHours", "skipPastAppointmentTime"),
    Field("queueProducerEnabled", "bool", False, "queueProducer", "enabled"),
    Field("queueProducerLookaheadDays", "int", 7, "queueProducer", "lookaheadDays", 0, 365),
    Field("queueProducerLimit", "int", 50, "queueProducer", "limit", 1, 500),
    Field("paused", "bool", True, "safety", "paused"),
    Field("testModeEnabled", "bool", True, "safety", "testModeEnabled"),
    Field("testPatientNameFilter", "text", "TESTE", "safety", "testPatientNameFilter"),
    Field("syncAgendaWhatsappStatus", "bool", False, "safety", "syncAgendaWhatsappStatus"),
    Field("sendIntervalSeconds", "int", 10, "safety", "sendIntervalSeconds", 0, 300),
    Field("partnerbotIsClosed", "bool", False, "payload", "partnerbotIsClosed"),
    Field("includeProcedure", "bool", False, "payload", "includeProcedure"),
    Field("includeCompany", "bool", False, "payload", "includeCompany"),
    Field("includeUnit", "bool", False, "payload", "includeUnit"),
    Field("includeConfirmationButton", "bool", False, "payload", "includeConfirmationButton"),
    Field("defaultUnitAddress", "text", "", "payload", "defaultUnitAddress"),
    Field("formatTurnSchedule", "bool", False, "payload", "formatTurnSchedule"),
    Field("useAgendaUnitAddress", "bool", False, "payload", "useAgendaUnitAddress"),
)

FIELD_NAMES = [f.name for f in FIELDS]
FIELD_BY_NAME = {f.name: f for f in FIELDS}
SECTIONS = ("client", "templates", "integration", "businessHours", "queueProducer", "safety",
            "payload")
SECTION_FIELDS = {s: [f for f in FIELDS if f.section == s] for s in SECTIONS}
LEGACY_SECTION = "legacy"
MALFORMED = "malformed_document"

_SPARK_TYPES = {"text": T.StringType(), "bool": T.BooleanType(), "int": T.IntegerType(),
                "date": T.StringType()}


def field_type(f: Field) -> T.DataType:
    return _SPARK_TYPES[f.kind]


def default_value(f: Field) -> Column:
    return F.lit(f.default).cast(field_type(f))


# Spark SQL text of the coercion. Settings are coerced in a long layout, one
# row per (tenant, field), so a single small generic expression serves all 30
# fields and stays inside whole-stage code generation.
_NUMBER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
_SPACE = r"[\\s\\p{Z}\\x{FEFF}]"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _default_text(f: Field) -> str:
    if isinstance(f.default, bool):
        return "true" if f.default else "false"
    return str(f.default)


def field_rows_sql() -> str:
    """Generator of one row per settings field: name, kind, default text, range, position."""
    items = []
    for i, f in enumerate(FIELDS):
        lo = "CAST(NULL AS BIGINT)" if f.lo is None else f"CAST({f.lo} AS BIGINT)"
        hi = "CAST(NULL AS BIGINT)" if f.hi is None else f"CAST({f.hi} AS BIGINT)"
        items.append(
            f"named_struct('fname', {_sql_string(f.name)}, 'fkind', {_sql_string(f.kind)}, "
            f"'fdefault', {_sql_string(_default_text(f))}, 'flo', {lo}, 'fhi', {hi}, "
            f"'fpos', {i})"
        )
    return "inline(array(" + ", ".join(items) + "))"


def member_sql(doc: str) -> str:
    """Value of field ``fname`` in object variant ``doc`` (SQL NULL when absent)."""
    branches = " ".join(
        f"WHEN {_sql_string(f.name)} THEN try_variant_get({doc}, '$.{f.name}', 'variant')"
        for f in FIELDS
    )
    return f"CASE fname {branches} END"


def describe_value(df: DataFrame, v: str, keep: list[str]) -> DataFrame:
    """Adds the type ``k``, the text ``s`` and the JavaScript text ``t`` of variant column ``v``."""
    described = df.selectExpr(
        *keep,
        f"schema_of_variant({v}) AS k",
        f"{J.plain_number_sql(f"try_variant_get({v}, '$', 'string')", f'schema_of_variant({v})')} AS s",
        f"CASE WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN "
        f"array_join(try_variant_get({v}, '$', 'array<string>'), ',', '') END AS a",
    )
    js_text = (
        "CASE WHEN k IN ('STRING', 'BOOLEAN') THEN s "
        f"WHEN k IN {_NUMBER_KINDS} OR k LIKE 'DECIMAL%' THEN "
        "CASE WHEN s LIKE '%.%' AND upper(s) NOT LIKE '%E%' THEN "
        "regexp_replace(regexp_replace(s, '([.][0-9]*?)0+$', '$1'), '[.]$', '') ELSE s END "
        "WHEN k = 'VOID' THEN 'null' "
        "WHEN k LIKE 'OBJECT%' THEN '[object Object]' "
        "WHEN k LIKE 'ARRAY%' THEN a END"
    )
    return described.selectExpr(*keep, "k", "s", f"{js_text} AS t")


# Coercion of one field value, given fkind/fdefault/flo/fhi and the value's k/s/t.
# Booleans: missing, null or '' give the default; booleans are themselves;
# anything else is true only if its text lower-cased is 'true'. Integers:
# leading sign and digits of the text; none or out of range gives the default.
# Dates: trimmed text when shaped dddd-dd-dd, else ''. Text: falsy values
# (null, false, 0, '') give '' (the test filter gives its default).
_EMPTY = "(k IS NULL OR k = 'VOID' OR (k = 'STRING' AND s = ''))"
_LEADING_INT = f"try_cast(nullif(regexp_extract(t, '^{_SPACE}*([+-]?[0-9]+)', 1), '') AS BIGINT)"
_TRIMMED = f"regexp_replace(t, '^{_SPACE}+|{_SPACE}+$', '')"
_FALSY = ("(k = 'VOID' OR (k = 'BOOLEAN' AND s = 'false') OR (k = 'STRING' AND s = '') "
          f"OR ((k IN {_NUMBER_KINDS} OR k LIKE 'DECIMAL%') AND try_cast(s AS DOUBLE) = 0))")
COERCE_SQL = (
    "CASE fkind "
    f"WHEN 'bool' THEN CASE WHEN {_EMPTY} THEN fdefault WHEN k = 'BOOLEAN' THEN s "
    "ELSE CAST(coalesce(lower(t) = 'true', false) AS STRING) END "
    f"WHEN 'int' THEN CASE WHEN {_LEADING_INT} BETWEEN flo AND fhi "
    f"THEN CAST({_LEADING_INT} AS STRING) ELSE fdefault END "
    f"WHEN 'date' THEN CASE WHEN {_EMPTY} THEN '' "
    f"WHEN {_TRIMMED} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN {_TRIMMED} ELSE '' END "
    f"ELSE CASE WHEN k IS NULL THEN fdefault WHEN {_FALSY} THEN "
    "CASE WHEN fname = 'testPatientNameFilter' THEN fdefault ELSE '' END ELSE t END END"
)


def coerce_long(df: DataFrame, v: str, keep: list[str]) -> DataFrame:
    """Adds ``value``: the coerced field value as text, for rows carrying field metadata.

    ``df`` has the field columns of ``field_rows_sql`` and a variant column
    ``v`` holding the field's raw value (SQL NULL when absent).
    """
    meta = ["fname", "fkind", "fdefault", "flo", "fhi", "fpos"]
    described = describe_value(df, v, keep + meta)
    return described.selectExpr(*keep, *meta, f"{COERCE_SQL} AS value")


def typed_field(f: Field, text_col: str) -> str:
    """SQL that casts a coerced field text back to the field's type."""
    if f.kind == "bool":
        return f"CAST({text_col} AS BOOLEAN)"
    if f.kind == "int":
        return f"CAST({text_col} AS INT)"
    return text_col


def widen(long: DataFrame, keys: list[str], extra_aggs: list[str] | None = None) -> DataFrame:
    """Pivots coerced (key, fname, value) rows back to one typed row per key."""
    aggs = [
        F.expr(f"{typed_field(f, f'max(CASE WHEN fname = {_sql_string(f.name)} THEN value END)')}")
        .alias(f.name)
        for f in FIELDS
    ]
    return long.groupBy(*keys).agg(*aggs, *[F.expr(e) for e in (extra_aggs or [])])


def normalize_settings(raw_settings: DataFrame) -> DataFrame:
    """One typed settings row per stored document.

    A document that is not JSON (the empty text included) gives
    ``error = 'malformed_document'`` and NULL fields; a JSON value that is
    not an object gives every default.
    """
    parsed = raw_settings.selectExpr("tenant_id", f"{J.parsed_sql('document')} AS _doc")
    long = parsed.selectExpr("tenant_id", "_doc", field_rows_sql())
    long = long.selectExpr("tenant_id", "_doc IS NULL AS _bad", "fname", "fkind", "fdefault",
                           "flo", "fhi", "fpos", f"{member_sql('_doc')} AS _v")
    coerced = coerce_long(long, "_v", ["tenant_id", "_bad"])
    wide = widen(coerced, ["tenant_id"], ["bool_or(_bad) AS _bad"])
    return wide.selectExpr(
        "tenant_id",
        *[f"CASE WHEN NOT _bad THEN {f.name} END AS {f.name}" for f in FIELDS],
        f"CASE WHEN _bad THEN '{MALFORMED}' END AS error",
    )


def defaults_row() -> list[Column]:
    return [default_value(f).alias(f.name) for f in FIELDS]


def attach_settings(df: DataFrame, settings: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Gives every row its tenant's settings; tenants with no stored document get defaults.

    Rows of tenants whose document is malformed are dropped (their cycle
    stops) unless ``keep_malformed`` is set, in which case their fields stay
    NULL and ``error`` is kept. The settings table holds one small row per
    tenant, so the join is broadcast by the optimizer's size check.
    """
    s = settings.select("tenant_id", *[F.col(n).alias("_s_" + n) for n in FIELD_NAMES],
                        F.col("error").alias("_s_error"), F.lit(True).alias("_s_stored"))
    joined = df.join(s, "tenant_id", "left")
    stored = F.coalesce(F.col("_s_stored"), F.lit(False))
    malformed = F.col("_s_error").isNotNull()
    if not keep_malformed:
        joined = joined.filter(~malformed)
    cols = [
        F.when(stored, F.col("_s_" + f.name)).otherwise(default_value(f)).alias(f.name)
        for f in FIELDS
    ]
    return joined.select(*[c for c in df.columns], *cols,
                         F.col("_s_error").alias("settings_error"),
                         stored.alias("settings_stored"))


def tenant_settings(tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Settings of each tenant in ``tenants`` (a one-column ``tenant_id`` frame), defaults filled.

    Malformed tenants are kept with NULL fields and ``settings_error`` set.
    """
    return attach_settings(tenants, settings, keep_malformed=True)
