"""Jobs over delivery outcomes, notices and the booking feed, and the full delivery cycle."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators import analytics as AN
from agendaflow.operators import delivery as D
from agendaflow.operators import gates as G
from agendaflow.operators import ingest as I
from agendaflow.operators import payloads as PL
from agendaflow.operators import producer as P
from agendaflow.operators import queue as Q
from agendaflow.operators import throttle as TH
from agendaflow.operators.settings import attach_settings
from agendaflow.plans import messaging_jobs as MJ
from agendaflow.plans.common import DEFAULT_AS_OF, Run
from agendaflow.sources.snapshots import written


def apply_delivery_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next queue snapshot after merging delivery outcomes."""
    t = Run(spark, source_dir).tables
    return D.apply_outcomes(I.ingest_outbox(t.outbox), t.outcomes)


def sync_appointment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next appointment_status: delivered appointments flagged for opted-in tenants."""
    run = Run(spark, source_dir)
    return synced(run, run.tables.outbox, run.tables.outcomes)


def delivery_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts, delivered and failed messages and the failure rate per tenant and stage."""
    return D.failure_rates(Run(spark, source_dir).tables.outcomes)


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return D.duplicate_deliveries(Run(spark, source_dir).tables.outcomes)


def failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead-letter table of failed attempts with a summary of their payloads."""
    return D.failure_report(Run(spark, source_dir).tables.outcomes)


def message_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per queue message, its attempts in time order and its resulting state."""
    t = Run(spark, source_dir).tables
    nxt = D.apply_outcomes(I.ingest_outbox(t.outbox), t.outcomes)
    return D.message_timeline(nxt, t.outcomes)


def delivery_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of queue-to-delivery delay per tenant and stage."""
    t = Run(spark, source_dir).tables
    return AN.delivery_latency_quantiles(I.ingest_outbox(t.outbox), t.outcomes)


def reach_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reachable dial numbers per tenant and appointment month."""
    run = Run(spark, source_dir)
    rows = attach_settings(run.tables.appointments, run.settings, keep_malformed=True)
    return AN.reach_estimate(rows)


def booking_lead_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of booking lead time in days, per tenant."""
    return AN.booking_lead_quantiles(Run(spark, source_dir).tables.bookings)


def phone_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phones holding a large share of a tenant's appointments."""
    return AN.phone_heavy_hitters(Run(spark, source_dir).tables.appointments)


def rescheduled_after_welcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments rescheduled in the booking feed after their welcome was sent."""
    t = Run(spark, source_dir).tables
    return AN.rescheduled_after_welcome(t.bookings, I.ingest_outbox(t.outbox))


def throttle_notices(spark: SparkSession, source_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Gate notices kept by the rate limit, per tenant and kind."""
    import datetime

    return TH.throttle(Run(spark, source_dir).tables.notices,
                       datetime.timedelta(seconds=gap_seconds))


def notice_volume_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raised and kept gate notices per tenant, kind and hour."""
    notices = Run(spark, source_dir).tables.notices
    return TH.notice_volume(notices, TH.throttle(notices))


def check_transport():
    """Offline transport: accepts an envelope that parses and names a number and a template.

    It sends nothing; plug a real provider client in its place for live runs.
    """
    def send(row: dict) -> tuple[bool, str | None]:
        try:
            body = json.loads(row["payload"])
        except (TypeError, ValueError) as exc:
            return False, f"invalid payload: {exc}"
        template = body.get("templateData", {}).get("template", {}).get("name")
        if not body.get("number") or not template:
            return False, json.dumps({"error": "missing number or template"})
        return True, None

    return send


def dispatch_messages(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      make_transport=check_transport, sleep=None) -> DataFrame:
    """Posts every built payload of tenants with an open gate; one written outcome per message.

    Messages are sent once, when this is called, welcomes first and in slot order.
    """
    run = Run(spark, source_dir, as_of)
    stages = [MJ.payload_rows(run, 20, stage) for stage in (PL.WELCOME_STAGE, PL.REMINDER_STAGE)]
    sending = MJ.tenant_gates(run, as_of).filter("sends_run").select("tenant_id")
    rows = stages[0].unionByName(stages[1]).join(sending, "tenant_id", "left_semi")
    return D.dispatch(G.send_slots(one_each(rows), Q.as_of_literal(as_of)), make_transport, sleep)


def one_each(rows: DataFrame) -> DataFrame:
    """One row per message and stage: an appointment with several view rows is still one message."""
    return rows.dropDuplicates(["tenant_id", "message_id", "stage"])


@dataclass
class DeliveryPass:
    """The tables that a delivery pass leaves, its outcomes and what it did for each tenant."""

    outbox: DataFrame
    appointment_status: DataFrame
    outcomes: DataFrame
    summary: DataFrame


def delivered(run: Run, make_transport=check_transport, n: int | None = 20, sleep=None) -> DeliveryPass:
    """One delivery pass over the run's tables.

    Tenants whose gate lets the producer run get their new rows first. Then,
    for tenants whose gate is open, welcomes are sent and merged, and
    reminders are chosen from the queue that the welcomes left. Short numbers
    and failed ticket lookups count as failed without being sent. Delivered
    appointments are flagged for tenants that want it. The summary counts the
    rows of this very pass.
    """
    t = run.tables
    gates = MJ.tenant_gates(run, run.as_of)
    frame = P.producer_frame(P.upcoming(t.appointments, run.as_of), t.outbox, run.settings, run.as_of)
    created = written(P.new_outbox_rows(frame, run.as_of).join(
        gates.filter("producer_runs").select("tenant_id"), "tenant_id", "left_semi"))
    outbox = written(P.append_outbox(t.outbox, created))
    sending = gates.filter("sends_run").select("tenant_id")
    lookups = MJ.deciding_lookups(run)
    selected, outcomes = [], []
    for stage in (PL.WELCOME_STAGE, PL.REMINDER_STAGE):
        due = MJ.routed_rows(run.replaced(outbox=outbox), n, (stage,)).join(sending, "tenant_id", "left_semi")
        selected.append(written(PL.resolve_is_closed(due, lookups)))
        due = one_each(selected[-1])
        failed = PL.invalid_numbers(due).unionByName(PL.lookup_errors(due)).select(
            "tenant_id", "message_id", "stage", "ok", "error", F.lit(None).cast("string").alias("payload"),
            F.current_timestamp().alias("sent_at"))
        proper = due.filter((F.length("dial") >= 10) & F.col("sendable") & F.col("lookup_error").isNull())
        sent = D.dispatch(G.send_slots(MJ.enveloped(proper), Q.as_of_literal(run.as_of)), make_transport, sleep)
        outcomes.append(written(sent.unionByName(failed)))
        outbox = written(D.apply_outcomes(outbox, outcomes[-1]))
    every = outcomes[0].unionByName(outcomes[1])
    counts = every.groupBy("tenant_id").agg(*[
        F.count_if((F.col("stage") == stage) & (F.col("ok") == ok)).alias(f"{stage}s_{name}")
        for stage in (PL.WELCOME_STAGE, PL.REMINDER_STAGE) for ok, name in ((True, "sent"), (False, "failed"))])
    summary = MJ.summarized(gates, created, *selected, n).join(counts, "tenant_id", "left").fillna(
        0, [name for name in counts.columns if name != "tenant_id"])
    return DeliveryPass(outbox, synced(run, outbox, every), every, summary)


def synced(run: Run, outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next appointment_status: delivered appointments flagged for opted-in tenants."""
    enabled = run.settings.filter(F.coalesce(F.col("syncAgendaWhatsappStatus"), F.lit(False)))
    return D.sync_status(run.tables.appointment_status, D.delivered_appointments(outbox, outcomes),
                         enabled.select("tenant_id"))


def delivery_cycle(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   make_transport=check_transport) -> DataFrame:
    """One delivery pass per tenant: rows created and selected, sent and failed counts per stage."""
    run = Run(spark, source_dir, as_of)
    return delivered(run.replaced(outbox=I.ingest_outbox(run.tables.outbox)), make_transport).summary


def template_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages built and delivered per tenant, local day and template."""
    return D.template_usage(Run(spark, source_dir).tables.outcomes)


def unrecorded_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered messages that the outbox does not show as sent."""
    t = Run(spark, source_dir).tables
    return D.unrecorded_deliveries(I.ingest_outbox(t.outbox), t.outcomes)
