"""Delivery outcomes: deciding attempts, merges into the queue, reports and dispatch."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agendaflow.functions import flags as FL
from agendaflow.functions import jsonvals as J
from agendaflow.sources.snapshots import written

CLINIC_ZONE = "America/Sao_Paulo"
OUTCOME_KEY = ["tenant_id", "message_id", "stage"]


def deciding_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per (tenant, message, stage): the latest ``sent_at``, a failure among ties.

    Exact repeats count once. The reduction is a ``max`` over a struct, so
    it aggregates partially before the shuffle even for a message with many
    attempts.
    """
    best = F.max(F.struct(
        F.col("sent_at"), (~F.col("ok")).alias("failed"),
        F.coalesce(F.col("error"), F.lit("")).alias("_e"), F.col("error"), F.col("payload")))
    return outcomes.groupBy(*OUTCOME_KEY).agg(best.alias("_b")).select(
        *OUTCOME_KEY, F.col("_b.sent_at").alias("sent_at"), (~F.col("_b.failed")).alias("ok"),
        F.col("_b.error").alias("error"), F.col("_b.payload").alias("payload"))


def outcome_flags(outcomes: DataFrame) -> DataFrame:
    """Per (tenant, message): the deciding result of each stage (NULL when absent)."""
    # The latest attempt decides, a failure among ties; payloads need not move for that.
    last = [F.max(F.when(F.col("stage") == stage, F.struct("sent_at", (~F.col("ok")).alias("failed")))).alias(stage)
            for stage in ("welcome", "reminder")]
    return outcomes.groupBy("tenant_id", "message_id").agg(*last).select(
        "tenant_id", "message_id", (~F.col("welcome.failed")).alias("welcome_ok"),
        (~F.col("reminder.failed")).alias("reminder_ok"))


def apply_outcomes(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next outbox snapshot after merging outcomes, one row per outbox message.

    Welcome first, then reminder: a delivered welcome sets ``sent_flag``; a
    delivered reminder sets both flags; a failure sets ``has_error`` and
    keeps the flags. Rows without outcomes are unchanged; outcomes of
    unknown messages are ignored. Applying the same outcomes twice gives the
    same snapshot.
    """
    flags = outcome_flags(outcomes)
    joined = outbox.join(flags, ["tenant_id", "message_id"], "left")
    w_ok, r_ok = F.col("welcome_ok"), F.col("reminder_ok")
    w_delivered, r_delivered = F.coalesce(w_ok, F.lit(False)), F.coalesce(r_ok, F.lit(False))
    sent = F.when(w_delivered | r_delivered, F.lit("S")).otherwise(F.col("sent_flag"))
    reminded = F.when(r_delivered, F.lit("S")).otherwise(F.col("reminded_flag"))
    has_error = (
        F.when(r_ok.isNotNull(), ~r_ok)
        .when(w_ok.isNotNull(), ~w_ok)
        .otherwise(F.col("has_error"))
    )
    exprs = {"sent_flag": sent, "reminded_flag": reminded, "has_error": has_error}
    return joined.select(*[exprs.get(c, F.col(c)).alias(c) for c in outbox.columns])


def message_state(sent_flag, reminded_flag, has_error):
    """'reminded', 'welcomed', 'error' or 'pending' for a queue row."""
    return (
        F.when(FL.flag_is(reminded_flag, "S"), F.lit("reminded"))
        .when(FL.flag_is(sent_flag, "S"), F.lit("welcomed"))
        .when(has_error, F.lit("error"))
        .otherwise(F.lit("pending"))
    )


def delivered_appointments(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(tenant, appointment) pairs with a message whose deciding outcome of a stage is ok."""
    ok_msgs = outcome_flags(outcomes).filter("welcome_ok OR reminder_ok").select("tenant_id", "message_id")
    return (
        outbox.filter(F.col("appointment_id").isNotNull())
        .select("tenant_id", "message_id", "appointment_id")
        .join(ok_msgs, ["tenant_id", "message_id"], "left_semi")
        .select("tenant_id", "appointment_id")
        .distinct()
    )


def sync_status(status: DataFrame, delivered: DataFrame, enabled_tenants: DataFrame) -> DataFrame:
    """Next appointment_status: ``notified_flag = 'S'`` for delivered appointments of opted-in tenants."""
    marks = delivered.join(enabled_tenants, "tenant_id", "left_semi").withColumn(
        "_delivered", F.lit(True))
    joined = status.join(marks, ["tenant_id", "appointment_id"], "left")
    return joined.select(
        "tenant_id", "appointment_id", "unit_id",
        F.when(F.col("_delivered"), F.lit("S")).otherwise(F.col("notified_flag")).alias(
            "notified_flag"))


def failure_rates(outcomes: DataFrame) -> DataFrame:
    """Attempts, messages, delivered, failed and failure rate per tenant and stage."""
    distinct = outcomes.distinct()
    attempts = distinct.groupBy("tenant_id", "stage").agg(F.count(F.lit(1)).alias("attempts"))
    decided = deciding_outcomes(distinct).groupBy("tenant_id", "stage").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("ok").alias("delivered"))
    return attempts.join(decided, ["tenant_id", "stage"]).select(
        "tenant_id", "stage", "attempts", "messages", "delivered",
        (F.col("messages") - F.col("delivered")).alias("failed"),
        ((F.col("messages") - F.col("delivered")) / F.col("messages")).alias("failure_rate"))


def duplicate_deliveries(outcomes: DataFrame) -> DataFrame:
    """Messages with successful deliveries at two or more distinct times, per stage."""
    ok = outcomes.filter("ok").distinct()
    return ok.groupBy(*OUTCOME_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("sent_at").alias("_times"),
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"),
    ).filter(F.col("_times") >= 2).drop("_times")


def body_texts(payload: Column) -> Column:
    """The body parameters of a parsed payload, an empty array without any."""
    components = F.try_variant_get(payload, "$.templateData.template.components", "array<variant>")
    body = F.get(F.filter(components, lambda c: F.try_variant_get(c, "$.type", "string") == "body"),
                 0)
    params = F.try_variant_get(body, "$.parameters", "array<variant>")
    return F.coalesce(F.transform(params, lambda x: F.try_variant_get(x, "$.text", "string")),
                      F.array().cast("array<string>"))


def failure_report(outcomes: DataFrame) -> DataFrame:
    """Failed attempts with a summary of the payload each carried."""
    failed = outcomes.filter(~F.col("ok")).distinct()
    p = F.expr(J.parsed_sql("payload"))
    texts = body_texts(p)
    return failed.select(
        "tenant_id", "message_id", "stage", "sent_at", "error",
        F.coalesce(F.try_variant_get(p, "$.templateData.template.name", "string"),
                   F.lit("-")).alias("template"),
        F.coalesce(F.try_variant_get(p, "$.number", "string"), F.lit("-")).alias("number"),
        F.try_variant_get(p, "$.isClosed", "string").alias("is_closed"),
        F.size(texts).cast("int").alias("parameter_count"),
        texts.alias("parameters"),
    )


def message_timeline(outbox_next: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per queue message: its attempts in time order and its resulting state."""
    attempts = outcomes.distinct().groupBy("tenant_id", "message_id").agg(
        F.sort_array(F.collect_list(F.struct("sent_at", "stage", "ok", "error"))).alias("_a"))
    joined = outbox_next.join(attempts, ["tenant_id", "message_id"], "left")
    ordered = F.coalesce(F.col("_a"), F.array().cast(
        "array<struct<sent_at:timestamp,stage:string,ok:boolean,error:string>>"))
    structs = F.transform(ordered, lambda a: F.struct(
        a["stage"].alias("stage"), a["ok"].alias("ok"), a["sent_at"].alias("sent_at"),
        a["error"].alias("error")))
    return joined.select(
        "tenant_id", "message_id", "appointment_id", "queued_at", structs.alias("attempts"),
        F.size(structs).cast("int").alias("attempt_count"),
        message_state(F.col("sent_flag"), F.col("reminded_flag"), F.col("has_error")).alias("state"))


OUTCOME_SCHEMA = T.StructType([
    T.StructField("tenant_id", T.LongType()), T.StructField("message_id", T.LongType()),
    T.StructField("stage", T.StringType()), T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

Transport = Callable[[dict], tuple[bool, str | None]]


def dispatch(messages: DataFrame, make_transport: Callable[[], Transport],
             sleep: Callable[[float], None] | None = None) -> DataFrame:
    """Posts each payload through a transport and returns one written outcome row per message.

    ``make_transport`` is called once per task on the executor and returns a
    function taking a row dict (tenant_id, message_id, stage, payload, key) and
    returning ``(ok, error)``. An exception becomes a failed outcome with its
    message, so one failure never stops the batch.

    One task sends all messages of a tenant in slot order. With ``sleep``, such
    as ``time.sleep``, it waits the tenant's ``sendIntervalSeconds`` after each;
    other tenants of the task send meanwhile. Messages are sent when this is
    called, and reading the outcomes never sends again. Only a task that Spark
    runs twice does; the ``key`` of a message stays the same then, for
    providers that refuse keys they know.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport, free_at = make_transport(), {}
        for pdf in batches:
            oks, errors, times = [], [], []
            for row in pdf.to_dict("records"):
                tenant, pause = row["tenant_id"], row.pop("pause")
                wait = free_at.get(tenant, 0) - time.monotonic()
                if sleep and wait > 0:
                    sleep(wait)
                try:
                    ok, err = transport(row)
                except Exception as exc:
                    # A failed send is an outcome, not a job failure.
                    ok, err = False, str(exc)
                oks.append(bool(ok))
                errors.append(None if ok else err)
                times.append(pd.Timestamp.now(tz="UTC"))
                free_at[tenant] = time.monotonic() + pause
            yield pd.DataFrame({
                "tenant_id": pdf["tenant_id"], "message_id": pdf["message_id"],
                "stage": pdf["stage"], "ok": oks, "error": errors, "payload": pdf["payload"],
                "sent_at": times,
            })

    rows = messages.select("tenant_id", "message_id", "stage", "payload", F.concat_ws(
        ":", "tenant_id", "message_id", "stage").alias("key"), F.col("sendIntervalSeconds").alias("pause"),
        "not_before", "slot").repartition("tenant_id").sortWithinPartitions("not_before", "tenant_id", "slot")
    return written(rows.drop("not_before", "slot").mapInPandas(send, OUTCOME_SCHEMA))


def template_usage(outcomes: DataFrame) -> DataFrame:
    """Messages built and delivered per tenant, local day of the attempt and template name.

    A message counts once for each day and template, whatever its attempts; a
    payload without a readable template name counts under '-'.
    """
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(CLINIC_ZONE), F.to_utc_timestamp(
        "sent_at", F.current_timezone()).cast("timestamp_ntz")))
    name = F.try_variant_get(F.expr(J.parsed_sql("payload")), "$.templateData.template.name", "variant")
    text = F.when(F.schema_of_variant(name) == "STRING", F.variant_get(name, "$", "string"))
    messages = outcomes.filter(F.col("payload").isNotNull()).groupBy(
        "tenant_id", day.alias("day"), F.coalesce(F.nullif(text, F.lit("")), F.lit("-")).alias("template"),
        "message_id", "stage").agg(F.max("ok").alias("ok"))
    return messages.groupBy("tenant_id", "day", "template").agg(
        F.count(F.lit(1)).alias("built"), F.count_if("ok").alias("delivered"))


def unrecorded_deliveries(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Messages with a successful attempt whose stage the outbox does not flag as done."""
    ok = outcomes.filter(F.col("ok") & F.col("stage").isin("welcome", "reminder")).groupBy(*OUTCOME_KEY).agg(
        F.min("sent_at").alias("delivered_at"))
    flag = F.when(F.col("stage") == "welcome", F.col("sent_flag")).otherwise(F.col("reminded_flag"))
    return outbox.join(ok, ["tenant_id", "message_id"]).filter(~flag.eqNullSafe("S")).select(
        *OUTCOME_KEY, "appointment_id", F.when(F.col("has_error"), "error").otherwise("open").alias("state"),
        "delivered_at")
