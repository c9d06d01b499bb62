"""Upkeep of the queue and the delivery log: retries, archiving, outdated notices and redaction."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendaflow.functions import flags as FL
from agendaflow.functions import jsonvals as J
from agendaflow.functions import text as TX
from agendaflow.operators.delivery import body_texts, unrecorded_deliveries
from agendaflow.operators.queue import as_of_literal, within_days

KEY = ["tenant_id", "appointment_id"]
MESSAGE = ["tenant_id", "message_id"]
MIN_PHONE_DIGITS = 8


def retry_failed(outbox: DataFrame, appointments: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """The next outbox, in which failed messages that can still arrive in time are open again.

    ``outbox`` is the queue snapshot. A message is retried while its
    appointment is not over by days, if its phone can be dialled and no
    attempt reached the patient. Retrying the result again changes nothing.
    """
    unfinished = FL.flag_not(F.col("sent_flag"), "S", "N") | FL.flag_not(F.col("reminded_flag"), "S", "N")
    digits = F.length(F.regexp_replace("phone", "[^0-9]", ""))
    failed = outbox.filter(F.col("has_error") & unfinished & FL.phone_long_enough(F.col("phone"))
                           & (digits >= MIN_PHONE_DIGITS))
    upcoming = appointments.filter(within_days(as_of, 0, None)).select(*KEY)
    retried = failed.join(upcoming, KEY, "left_semi").join(
        unrecorded_deliveries(failed, outcomes), MESSAGE, "left_anti").select(*MESSAGE, F.lit(True).alias("_retried"))
    marked = outbox.join(retried, MESSAGE, "left").withColumn("retried", F.coalesce("_retried", F.lit(False)))
    return marked.withColumn("has_error", F.col("has_error") & ~F.col("retried")).select(*outbox.columns, "retried")


def archive_split(outbox: DataFrame, appointments: DataFrame, as_of) -> DataFrame:
    """The queue snapshot with each message's ``last_day`` and whether it is ``archived``.

    Messages of appointments that are over can go: no selection looks back.
    Each tenant's newest message stays, so that new ids keep rising, and so do
    messages whose appointment is missing, since it may return.
    """
    days = appointments.filter(F.col("appointment_id").isNotNull()).groupBy(*KEY).agg(
        F.to_date(F.max("appointment_ts")).alias("last_day"), F.lit(0).alias("_spread"))
    newest = outbox.groupBy("tenant_id").agg(F.max("message_id").alias("_newest"))
    # A tenant's messages without an appointment match nothing; the third key keeps them out of a single task.
    spread = F.when(F.col("appointment_id").isNull(), F.hash("message_id")).otherwise(F.lit(0))
    joined = outbox.withColumn("_spread", spread).join(days, [*KEY, "_spread"], "left").join(newest, "tenant_id")
    over = F.coalesce(F.col("last_day") < F.to_date(as_of_literal(as_of)), F.lit(False))
    return joined.select(*outbox.columns, "last_day", (over & (F.col("message_id") < F.col("_newest"))).alias("archived"))


def outdated_notices(outbox: DataFrame, outcomes: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """Appointments whose last delivered message names another day or time than they have now.

    ``current`` holds one row per appointment. Only messages that name a date
    count, and only appointments whose told or new day is still to come. Times
    that cannot be read are never held to differ.
    """
    texts = body_texts(F.expr(J.parsed_sql("payload")))
    told = outcomes.filter("ok").select(
        *MESSAGE, "stage", "sent_at", "payload", TX.day_first_date(F.get(texts, 1)).alias("told_day"),
        TX.clock_time(F.substring_index(F.get(texts, 2), " - ", 1)).alias("told_time"))
    messages = outbox.filter(F.col("appointment_id").isNotNull()).select(*MESSAGE, "appointment_id")
    last = told.filter(F.col("told_day").isNotNull()).join(messages, MESSAGE).groupBy(*KEY).agg(
        F.max(F.struct("sent_at", "message_id", "stage", "payload", "told_day", "told_time")).alias("_last"))
    now = current.select(*KEY, F.to_date("appointment_ts").alias("new_day"), TX.clock_time(F.col("time_text")).alias("new_time"))
    today = F.to_date(as_of_literal(as_of))
    return last.join(now, KEY).select(
        *KEY, "_last.message_id", "_last.stage", F.col("_last.sent_at").alias("delivered_at"), "_last.told_day", "new_day",
        "_last.told_time", "new_time",
    ).filter(((F.col("told_day") != F.col("new_day")) | F.coalesce(F.col("told_time") != F.col("new_time"), F.lit(False)))
             & (F.greatest("told_day", "new_day") >= today))


def _number(text: str) -> int | float | None:
    value = float(text)
    if math.isinf(value):
        return None
    return int(value) if value.is_integer() and abs(value) < 1e21 else value


def _no_constant(text: str):
    raise ValueError(f"{text} is not JSON")


def _members(value, key: str) -> list:
    found = value.get(key) if isinstance(value, dict) else None
    return found if isinstance(found, list) else []


def redacted_payload(payload: str) -> str:
    """A payload without numbers and message texts, as compact JSON in its stored order.

    Anything but a JSON object becomes ``{}``.
    """
    try:
        body = json.loads(payload, parse_float=_number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return "{}"
    if not isinstance(body, dict):
        return "{}"
    data = body.get("templateData")
    template = data.get("template") if isinstance(data, dict) else None
    parameters = [p for component in _members(template, "components") for p in _members(component, "parameters")]
    for holder, key in [(body, "number"), (data, "to"), *[(p, "text") for p in parameters]]:
        if isinstance(holder, dict) and key in holder:
            holder[key] = ""
    text = json.dumps(body, ensure_ascii=False, separators=(",", ":"))
    # Halves of a character pair have no UTF-8 form and stay escaped.
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def redact(outcomes: DataFrame) -> DataFrame:
    """The delivery log without patients' names, numbers and message texts; reports on templates stay the same.

    Runs of seven or more digits in errors, which quote dial numbers, become
    one ``#``. Payloads pass through Python in Arrow batches, because Spark's
    JSON functions lose the order or the types of members.
    """
    def rewritten(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for payloads in batches:
            yield payloads.map(redacted_payload, na_action="ignore")

    hide = F.pandas_udf(rewritten, "string")
    return outcomes.withColumns({"payload": hide("payload"), "error": F.regexp_replace("error", "[0-9]{7,}", "#")})
