"""Jobs that keep the queue, the delivery log and the settings in order.

Each writes its result once, to the new folder ``target`` or to one in the
session's shared folder, and returns it as read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators import audit as A
from agendaflow.operators import ingest as I
from agendaflow.operators import settings as S
from agendaflow.operators import upkeep as U
from agendaflow.plans.common import DEFAULT_AS_OF, Run
from agendaflow.sources.snapshots import written
from agendaflow.streaming.jobs import initial_appointments, upsert_bookings


def retry_failed_messages(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          target: str | None = None) -> DataFrame:
    """The next outbox, with failed messages open again that can still reach the patient in time."""
    t = Run(spark, source_dir, as_of).tables
    return written(U.retry_failed(I.ingest_outbox(t.outbox), t.appointments, t.outcomes, as_of), target)


def archive_outbox(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Which messages no later cycle needs.

    The messages are written with all their columns: ``archived=true`` in the
    target holds those to put away, ``archived=false`` the next outbox.
    """
    t = Run(spark, source_dir, as_of).tables
    split = written(U.archive_split(I.ingest_outbox(t.outbox), t.appointments, as_of), target, split_by="archived")
    return split.select("tenant_id", "message_id", "appointment_id", "last_day", "archived")


def redact_outcomes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The delivery log without patients' names, numbers and message texts."""
    return written(U.redact(Run(spark, source_dir).tables.outcomes), target)


def outdated_notices(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Appointments that moved after their last delivered message; nothing is written."""
    run = Run(spark, source_dir, as_of)
    t = run.tables
    current = upsert_bookings(initial_appointments(run), t.bookings)
    return U.outdated_notices(I.ingest_outbox(t.outbox), t.outcomes, current, as_of)


def restore_settings_version(spark: SparkSession, source_dir: str, version: int = 1, as_of=DEFAULT_AS_OF,
                             editor: str = "admin", target: str | None = None) -> DataFrame:
    """Every tenant's settings as of an earlier version, and how many changes that undoes.

    The target gets two tables: ``settings``, and ``change_log`` with one more
    rollback event for each tenant that has changes to undo.
    """
    run = Run(spark, source_dir, as_of)
    lines = run.tables.change_log_lines
    tenants = run.tables.raw_settings.select("tenant_id").unionByName(lines.select("tenant_id")).distinct()
    restored = written(A.restore_version(A.read_change_log(lines, numbered=False), S.tenant_settings(
        tenants, run.settings), version), target and f"{target}/settings")
    written(A.append_rollbacks(lines, restored.filter("undone > 0"), F.lit(str(as_of)).cast("timestamp"), editor),
            target and f"{target}/change_log")
    return restored.drop("section", "reverted_event", "changes")
