"""Jobs over the appointment view and the queue: ingest, contacts, producer, health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators import contacts as C
from agendaflow.operators import ingest as I
from agendaflow.operators import producer as P
from agendaflow.operators import quality as QL
from agendaflow.operators import queue as Q
from agendaflow.operators.settings import attach_settings
from agendaflow.plans.common import DEFAULT_AS_OF, Run


def ingest_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment snapshot: one unchanged view row per (tenant, appointment) without conflicts."""
    return I.ingest_appointments(Run(spark, source_dir).tables.appointments)


def appointments_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """View rows with no id or belonging to an appointment with conflicting rows, with the reason."""
    return I.appointments_quarantine(Run(spark, source_dir).tables.appointments)


def ingest_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue snapshot: one normalized row per (tenant, message) without conflicting copies."""
    return I.ingest_outbox(Run(spark, source_dir).tables.outbox)


def outbox_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of message ids that have conflicting rows."""
    return I.outbox_quarantine(Run(spark, source_dir).tables.outbox)


def save_enqueued(spark: SparkSession, source_dir: str, target: str, as_of=DEFAULT_AS_OF) -> int:
    """Writes the next outbox to the new folder ``target`` and returns how many rows the producer created.

    The rows are counted while they are written, so nothing is read twice.
    """
    created = Observation()
    new_rows = enqueue_appointments(spark, source_dir, as_of).observe(created, F.count(F.lit(1)).alias("rows"))
    P.append_outbox(Run(spark, source_dir, as_of).tables.outbox, new_rows).write.parquet(target)
    return created.get["rows"]


def contact_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """National contact phone, reachability and dial number of every appointment contact pair."""
    run = Run(spark, source_dir)
    return C.contact_phones(run.tables.appointments,
                            lambda df: attach_settings(df, run.settings, keep_malformed=True))


def enqueue_appointments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         limited: bool = True, company: str | None = None) -> DataFrame:
    """Welcome rows the producer creates for each enabled tenant, up to its limit."""
    run = Run(spark, source_dir, as_of)
    t = run.tables
    frame = P.producer_frame(P.upcoming(t.appointments, as_of), t.outbox, run.settings, as_of)
    frame = P.of_candidate_company(frame, t.companies, company)
    return P.new_outbox_rows(frame, as_of, limited)


def enqueued_outbox(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The next outbox: the current one plus the producer's rows with new message ids."""
    run = Run(spark, source_dir, as_of)
    new_rows = enqueue_appointments(spark, source_dir, as_of)
    return P.append_outbox(run.tables.outbox, new_rows)


def enqueued_count(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows the producer creates per tenant, 0 for tenants with none."""
    run = Run(spark, source_dir, as_of)
    tenants = run.tables.raw_settings.select("tenant_id").unionByName(
        run.tables.outbox.select("tenant_id")).distinct()
    return P.created_per_tenant(enqueue_appointments(spark, source_dir, as_of), tenants)


def producer_exclusions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """View rows per tenant by the first producer rule they fail, or ``eligible``."""
    run = Run(spark, source_dir, as_of)
    frame = P.producer_frame(run.tables.appointments, run.tables.outbox, run.settings, as_of)
    return P.exclusions(frame, run.tables.appointments, run.settings)


def latest_reminder_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per appointment, the one outbox row the reminder selection would consider."""
    return QL.latest_reminder_candidates(Run(spark, source_dir).tables.outbox)


def orphan_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbox rows whose appointment is missing from the view."""
    t = Run(spark, source_dir).tables
    return QL.orphan_messages(t.outbox, t.appointments)


def shared_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reachable phones shared by several patients of a tenant."""
    return QL.shared_phones(Run(spark, source_dir).tables.appointments)


def unnotified_late_bookings(spark: SparkSession, source_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Appointments due today or tomorrow that have no outbox row."""
    t = Run(spark, source_dir, as_of).tables
    return QL.unnotified_late_bookings(I.ingest_appointments(t.appointments), t.outbox, as_of)


def hidden_reminders(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Due appointments whose usable reminder row is hidden behind a newer unusable one."""
    t = Run(spark, source_dir, as_of).tables
    return QL.hidden_reminders(t.outbox, t.appointments, as_of)


def reminder_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant and day, appointments queued, welcomed, reminded and never queued."""
    t = Run(spark, source_dir).tables
    return QL.reminder_coverage(I.ingest_appointments(t.appointments), t.outbox)


def queue_backlog_by_day(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open queue rows per tenant, appointment day and queue class."""
    q = Run(spark, source_dir, as_of).queue()
    return QL.queue_backlog_by_day(Q.queue_classification(q))


def duplicate_welcome_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments with more than one welcome row in the queue snapshot."""
    return QL.duplicate_welcome_rows(I.ingest_outbox(Run(spark, source_dir).tables.outbox))


def attendance_by_notice(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How often patients attended past appointments, by the notice that they were given."""
    t = Run(spark, source_dir, as_of).tables
    return QL.attendance_by_notice(I.ingest_appointments(t.appointments), I.ingest_outbox(t.outbox), as_of)


def company_rollout_preview(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Queue candidates, welcomes and reminders that each company of a tenant would have on its own."""
    run = Run(spark, source_dir, as_of)
    t = run.tables
    stored = run.settings.filter("error IS NULL").select("tenant_id")
    candidates = P.with_company_name(P.producer_frame(
        P.upcoming(t.appointments, as_of), t.outbox, run.settings, as_of).filter(F.col("reason") == P.ELIGIBLE),
        t.companies)
    return QL.rows_by_company({
        "candidates": candidates.select("tenant_id", F.col("candidate_company").alias("name")),
        "welcomes": Q.welcome_rows(run.queue(days=Q.WELCOME_DAYS)).select(
            "tenant_id", F.col("resolved_company").alias("name")),
        "reminders": Q.reminder_rows(run.queue(days=Q.REMINDER_DAYS)).select(
            "tenant_id", F.col("resolved_company").alias("name")),
    }).join(stored, "tenant_id", "left_semi")
