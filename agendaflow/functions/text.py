"""Text cleaning and message fields: names, dates, shifts, addresses, links, name filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendaflow.functions.jsonvals import js_trim

# Label appended to a time when patients are seen in order of arrival.
ARRIVAL_ORDER = "Por Ordem de Chegada"
# Shift names by starting hour: 0-11, 12-17, 18 and later.
SHIFT_MORNING, SHIFT_AFTERNOON, SHIFT_EVENING = "Manhã", "Tarde", "Noite"
# Placeholder for an empty message field.
EMPTY_FIELD = "-"
# Street-address fallback used when no unit address is known: street, number or S/N,
# district and state.
NO_NUMBER = "S/N"


def clean(c: Column) -> Column:
    """CR, LF and '"' become one space each; Unicode white space is trimmed; NULL or '' gives '-'."""
    spaced = F.regexp_replace(c, "[\\r\\n\"]", " ")
    trimmed = js_trim(spaced)
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(EMPTY_FIELD))


def display_name(patient_name: Column, queued_name: Column) -> Column:
    """The queued name when the view's name is blank; a NULL view name stays NULL."""
    return F.when(F.rtrim(patient_name) == "", queued_name).otherwise(patient_name)


def date_text(ts: Column) -> Column:
    """Day-first date text, ``dd/MM/yyyy``."""
    return F.date_format(ts, "dd/MM/yyyy")


def shift_time(time_text: Column, fixed_time_flag: Column, enabled: Column) -> Column:
    """Time shown in a message; for arrival-order appointments, the shift and the arrival label."""
    t = clean(time_text)
    fixed = fixed_time_flag.isNull() | fixed_time_flag.isin("", "S", "s")
    lead = F.regexp_extract(t, r"^([0-9]{1,2})", 1)
    hour = F.when(lead != "", lead.cast("int"))
    shift = (
        F.when(hour <= 11, F.lit(SHIFT_MORNING))
        .when(hour <= 17, F.lit(SHIFT_AFTERNOON))
        .otherwise(F.lit(SHIFT_EVENING))
    )
    arrival = F.when(
        hour.isNotNull(), F.concat_ws(" - ", t, shift, F.lit(ARRIVAL_ORDER))
    ).otherwise(F.lit(ARRIVAL_ORDER))
    return F.when(~F.coalesce(enabled, F.lit(False)) | fixed, t).otherwise(arrival)


def street_address(street: str, number: str, district: str, state: str) -> Column:
    """``'<street>, <number or S/N> - <district> - <state>'`` from fixed address parts."""
    return F.lit(f"{street}, {number or NO_NUMBER} - {district} - {state}")


def first_address(candidates: list[Column]) -> Column:
    """Cleaned first non-NULL, non-empty address among ``candidates``."""
    return clean(F.coalesce(*[F.nullif(c, F.lit("")) for c in candidates]))


def name_filter_pattern(filter_text: Column) -> Column:
    """LIKE pattern ``%filter%`` where only ``%`` and ``_`` are wildcards."""
    escaped = F.replace(filter_text, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def matches_filter(name: Column, filter_text: Column) -> Column:
    """``name`` contains the filter, case ignored; NULL names never match."""
    return F.coalesce(F.ilike(name, name_filter_pattern(filter_text)), F.lit(False))


def confirmation_link(appointment_id: Column, as_of: Column) -> Column:
    """Padded standard Base64 of ``'<appointment_id>-<yyyy-MM-dd HH:mm:ss>'``."""
    token = F.concat(appointment_id.cast("string"), F.lit("-"),
                     F.date_format(as_of, "yyyy-MM-dd HH:mm:ss"))
    return F.base64(F.encode(token, "UTF-8"))


def clock_time(time_text: Column) -> Column:
    """``HH:mm`` of a text that reads ``H:mm`` or ``H:mm:ss`` between spaces, NULL for any other."""
    pattern = r"^ *([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])? *$"
    return F.when(time_text.rlike(pattern), F.concat_ws(
        ":", F.lpad(F.regexp_extract(time_text, pattern, 1), 2, "0"), F.regexp_extract(time_text, pattern, 2)))


def day_first_date(text: Column) -> Column:
    """The date of a ``dd/MM/yyyy`` text, NULL where it is none."""
    pattern = "^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"))


def appointment_instant(appointment_ts: Column, time_text: Column) -> Column:
    """Day plus the trimmed time text when it reads ``H:mm`` or ``H:mm:ss`` (hour 0-23).

    Any other text falls back to ``appointment_ts``.
    """
    t = F.trim(time_text)
    pattern = r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$"
    h = F.regexp_extract(t, pattern, 1)
    m = F.regexp_extract(t, pattern, 2)
    s = F.regexp_extract(t, pattern, 4)
    ok = t.rlike(pattern) & (h.cast("int") <= 23)
    day = F.to_date(appointment_ts)
    parsed = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), h.cast("int"), m.cast("int"),
        F.when(s == "", F.lit(0)).otherwise(s.cast("int")).cast("decimal(8,6)"),
    )
    return F.when(F.coalesce(ok, F.lit(False)), parsed).otherwise(appointment_ts)
