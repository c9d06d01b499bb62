"""Jobs that turn due queue rows into messages: parameters, payloads, tickets, gates, slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.functions import phones as PH
from agendaflow.operators import gates as G
from agendaflow.operators import payloads as PL
from agendaflow.operators import producer as P
from agendaflow.operators import queue as Q
from agendaflow.operators import tickets as TK
from agendaflow.operators.settings import FIELD_NAMES, attach_settings
from agendaflow.plans.common import DEFAULT_AS_OF, Run

BATCH_FIELDS = ["tenant_id", "rank", "message_id", "appointment_id", "phone", "number",
                "display_name", "date_text", "time_text", "professional", "specialty",
                "fixed_time_flag", "company_name", "unit_address", "link"]


def batch_rows(q: DataFrame, stage: str, n: int | None) -> DataFrame:
    """Welcome or reminder batch rows with their message fields and tenant settings."""
    ranked = Q.welcome_batch(q, n) if stage == PL.WELCOME_STAGE else Q.reminder_batch(q, n)
    return ranked.select(
        "tenant_id", F.col("rank").cast("int").alias("rank"), "message_id", "appointment_id",
        "phone", "number", "display_name", "date_text",
        F.col("v_time_text").alias("time_text"), F.col("v_professional").alias("professional"),
        F.col("v_specialty").alias("specialty"),
        F.col("v_fixed_time_flag").alias("fixed_time_flag"),
        F.col("resolved_company").alias("company_name"),
        F.col("v_unit_address").alias("unit_address"), "link", *FIELD_NAMES)


def routed_rows(run: Run, n: int | None, stages: tuple[str, ...] = (PL.WELCOME_STAGE, PL.REMINDER_STAGE),
                clinic_address: tuple[str, str, str, str] = PL.NO_ADDRESS) -> DataFrame:
    """Batch rows of tenants that can run the stage, with parameters and dial number.

    Welcomes need the welcome template; reminders use theirs or fall back
    to the welcome template.
    """
    welcome, reminder = F.col("templateNewSchedule") != "", F.col("templateReminder") != ""
    parts = {PL.WELCOME_STAGE: (Q.WELCOME_DAYS, welcome), PL.REMINDER_STAGE: (Q.REMINDER_DAYS, reminder | welcome)}
    rows = [PL.with_parameters(batch_rows(run.queue(days=parts[stage][0]), stage, n), stage, clinic_address).filter(
        parts[stage][1]) for stage in stages]
    return reduce(DataFrame.unionByName, rows)


def template_parameters(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int | None = 20,
                        clinic_address: tuple[str, str, str, str] = PL.NO_ADDRESS) -> DataFrame:
    """Ordered, cleaned body parameters of every due welcome and reminder, one row per item."""
    q = Run(spark, source_dir, as_of).queue(days=Q.DUE_DAYS)
    rows = PL.with_parameters(batch_rows(q, PL.WELCOME_STAGE, n), PL.WELCOME_STAGE).unionByName(
        PL.with_parameters(batch_rows(q, PL.REMINDER_STAGE, n), PL.REMINDER_STAGE, clinic_address))
    return PL.explode_parameters(rows)


def ticket_status_frame(run: Run) -> DataFrame:
    return TK.ticket_status(run.tables.ticket_responses,
                            lambda df: attach_settings(df, run.settings, keep_malformed=True))


def deciding_lookups(run: Run) -> DataFrame:
    return TK.deciding_lookups(run.tables.ticket_responses)


def enveloped(rows: DataFrame) -> DataFrame:
    """Adds ``template``, ``shape`` and the JSON ``payload`` to routed rows with a resolved ``is_closed``."""
    own = (F.col("stage") == PL.REMINDER_STAGE) & (F.col("templateReminder") != "")
    template = F.when(own, F.col("templateReminder")).otherwise(F.col("templateNewSchedule"))
    link = F.when(own & F.col("includeConfirmationButton"),
                  F.coalesce(F.nullif(F.col("link"), F.lit("")), F.lit("-")))
    return rows.withColumns({
        "template": template,
        "shape": F.when(own, F.lit(PL.SHAPE_REMINDER)).otherwise(F.lit(PL.SHAPE_FALLBACK)),
        "payload": PL.envelope(F.col("dial"), F.col("is_closed"), template, F.col("parameters"), link)})


def payload_rows(run: Run, n: int | None, stage: str,
                 clinic_address: tuple[str, str, str, str] = PL.NO_ADDRESS) -> DataFrame:
    """Due rows of a stage that can be sent, with their settings and envelope."""
    rows = PL.resolve_is_closed(routed_rows(run, n, (stage,), clinic_address), deciding_lookups(run))
    return enveloped(rows.filter((F.length("dial") >= 10) & F.col("sendable")))


def welcome_payloads(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     n: int | None = 20) -> DataFrame:
    """JSON envelope of every due welcome of tenants with a welcome template."""
    rows = payload_rows(Run(spark, source_dir, as_of), n, PL.WELCOME_STAGE)
    return rows.select("tenant_id", "rank", "message_id", F.col("dial").alias("number"), "is_closed", "template",
                       "payload")


def reminder_payloads(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int | None = 20,
                      clinic_address: tuple[str, str, str, str] = PL.NO_ADDRESS) -> DataFrame:
    """JSON envelope of every due reminder; welcome template as fallback, optional button."""
    rows = payload_rows(Run(spark, source_dir, as_of), n, PL.REMINDER_STAGE, clinic_address)
    return rows.select("tenant_id", "rank", "message_id", F.col("dial").alias("number"), "is_closed", "template",
                       "shape", "payload")


def invalid_number_outcomes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            n: int | None = 20) -> DataFrame:
    """Due messages whose dial number is too short, as failed outcomes that are never sent."""
    return PL.invalid_numbers(routed_rows(Run(spark, source_dir, as_of), n))


def lookup_error_outcomes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          n: int | None = 20) -> DataFrame:
    """Due messages whose ticket lookup failed, as failed outcomes, so that later cycles leave them out."""
    run = Run(spark, source_dir, as_of)
    return PL.lookup_errors(PL.resolve_is_closed(routed_rows(run, n), deciding_lookups(run)))


def classify_ticket_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-ticket decision for each distinct stored lookup body."""
    return TK.classify_ticket_responses(Run(spark, source_dir).tables.ticket_responses)


def ticket_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """``is_closed`` or a lookup error per tenant and dial number."""
    return ticket_status_frame(Run(spark, source_dir))


def tenants_frame(run: Run) -> DataFrame:
    """Every tenant in raw_settings or outbox, with settings (defaults when none stored)."""
    t = run.tables
    tenants = t.raw_settings.select("tenant_id").unionByName(t.outbox.select("tenant_id")).distinct()
    return attach_settings(tenants, run.settings, keep_malformed=True)


def local_time(instant, zone: str) -> F.Column:
    """Wall-clock time in ``zone`` of a UTC instant given as text or datetime."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit(str(instant)).cast("timestamp_ntz"))


def utc_instant(as_of, zone: str = G.DEFAULT_ZONE) -> str:
    """UTC text of a local wall-clock ``as_of`` in ``zone``."""
    import datetime
    from zoneinfo import ZoneInfo

    local = datetime.datetime.fromisoformat(str(as_of)).replace(tzinfo=ZoneInfo(zone))
    return local.astimezone(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def send_window_gate(spark: SparkSession, source_dir: str, instant=None,
                     zone: str = G.DEFAULT_ZONE) -> DataFrame:
    """Gate of every tenant at a UTC ``instant``: paused, outside hours, embargoed or open.

    Without ``instant``, the default local run time is used.
    """
    run = Run(spark, source_dir)
    instant = instant if instant is not None else utc_instant(DEFAULT_AS_OF, zone)
    gated = G.with_gate(tenants_frame(run), local_time(instant, zone))
    return gated.select("tenant_id", "local_ts", "gate", "producer_runs", "sends_run")


def tenant_gates(run: Run, as_of) -> DataFrame:
    """Every tenant with its settings and its gate at local time ``as_of``."""
    return G.with_gate(tenants_frame(run), Q.as_of_literal(as_of))


def send_slots(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
               n: int | None = 20) -> DataFrame:
    """Earliest send time of every message selected in a cycle, one pause apart per tenant."""
    run = Run(spark, source_dir, as_of)
    rows = routed_rows(run, n)
    open_tenants = tenant_gates(run, as_of).filter(F.col("gate") == G.OPEN).select("tenant_id")
    rows = rows.join(open_tenants, "tenant_id", "left_semi")
    return G.send_slots(rows, Q.as_of_literal(as_of)).select(
        "tenant_id", "slot", "stage", "rank", "message_id", "not_before")


def route_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Template and message shape per tenant and stage."""
    run = Run(spark, source_dir)
    return G.route_templates(run.settings.filter(F.col("error").isNull()))


def summarized(gated: DataFrame, created: DataFrame, welcomes: DataFrame, reminders: DataFrame,
               n: int | None = 20) -> DataFrame:
    """Per tenant of ``gated``, the rows created and selected in one cycle, and what limits it.

    Rows count only where the tenant's gate, producer and templates let that step run.
    """
    joined = gated
    for rows, name in ((created, "_created"), (welcomes, "_w"), (reminders, "_r")):
        joined = joined.join(rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias(name)), "tenant_id", "left")
    welcome_tpl = F.coalesce(F.col("templateNewSchedule"), F.lit("")) != ""
    reminder_tpl = F.coalesce(F.col("templateReminder"), F.lit("")) != ""
    is_open = F.col("gate") == G.OPEN

    def counted(name: str, runs) -> F.Column:
        return F.when(runs, F.coalesce(F.col(name), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    w_n, r_n = counted("_w", is_open & welcome_tpl), counted("_r", is_open & (welcome_tpl | reminder_tpl))
    notes = F.concat_ws(
        "; ",
        F.when(~welcome_tpl, F.lit("welcome_template_missing")),
        F.when(~welcome_tpl & ~reminder_tpl, F.lit("reminder_template_missing")),
        F.when(welcome_tpl & ~reminder_tpl, F.lit("reminder_fallback")),
    )
    return joined.select(
        "tenant_id", "gate",
        counted("_created", F.col("producer_runs") & F.coalesce(F.col("queueProducerEnabled"), F.lit(False))).alias("created"),
        w_n.alias("welcomes_selected"), r_n.alias("reminders_selected"),
        F.coalesce(w_n == F.lit(n), F.lit(False)).alias("welcome_batch_full"),
        F.coalesce(r_n == F.lit(n), F.lit(False)).alias("reminder_batch_full"), notes.alias("notes"))


def cycle_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, what one delivery cycle would do at ``as_of``."""
    run = Run(spark, source_dir, as_of)
    t = run.tables
    frame = P.producer_frame(P.upcoming(t.appointments, as_of), t.outbox, run.settings, as_of)
    return summarized(tenant_gates(run, as_of), P.new_outbox_rows(frame, as_of),
                      Q.welcome_batch(run.queue(days=Q.WELCOME_DAYS), 20),
                      Q.reminder_batch(run.queue(days=Q.REMINDER_DAYS), 20))


def missing_ticket_lookups(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dial numbers of due messages needing a ticket lookup that has no stored response."""
    run = Run(spark, source_dir, as_of)
    q = run.queue(days=Q.DUE_DAYS).filter("useTicketOpenForIsClosed")
    due = Q.welcome_rows(q).select("tenant_id", "phone", "normalizeBrazilMobileNinthDigit").unionAll(
        Q.reminder_rows(q).select("tenant_id", "phone", "normalizeBrazilMobileNinthDigit"))
    rows = due.select("tenant_id", PH.dial_number(F.col("phone"), F.col("normalizeBrazilMobileNinthDigit")).alias(
        "number")).filter(F.length("number") >= 10)
    known = run.tables.ticket_responses.select("tenant_id", "number").distinct()
    return rows.join(known, ["tenant_id", "number"], "left_anti").groupBy("tenant_id", "number").agg(
        F.count(F.lit(1)).alias("messages"))


def test_cohort_preview(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, welcomes, reminders and producer candidates with test mode forced on."""
    run = Run(spark, source_dir, as_of)
    forced = {"testModeEnabled": True}
    q = run.queue(forced, Q.DUE_DAYS)
    welcomes = Q.welcome_rows(q).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("welcomes"))
    reminders = Q.reminder_rows(q).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("reminders"))
    frame = P.producer_frame(P.upcoming(run.tables.appointments, as_of), run.tables.outbox, run.settings, as_of,
                             {"testModeEnabled": True, "queueProducerEnabled": True})
    candidates = frame.filter(F.col("reason") == P.ELIGIBLE).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("candidates"))
    tenants = run.settings.filter(F.col("error").isNull()).select(
        "tenant_id", F.col("testPatientNameFilter").alias("filter"))
    out = tenants.join(candidates, "tenant_id", "left").join(welcomes, "tenant_id", "left").join(
        reminders, "tenant_id", "left")
    return out.select("tenant_id", "filter",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("candidates", "welcomes", "reminders")])
