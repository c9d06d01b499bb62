"""Jobs compared with independent DuckDB statements over the same tables."""

import datetime
import os

import duckdb
import pytest

from agendaflow.plans import delivery_jobs, outbox_jobs, upkeep_jobs
from agendaflow.plans.oracle import ORACLE_SQL

JOBS = {
    "latest_reminder_candidates": outbox_jobs.latest_reminder_candidates,
    "orphan_messages": outbox_jobs.orphan_messages,
    "duplicate_welcome_rows": outbox_jobs.duplicate_welcome_rows,
    "delivery_failure_rates": delivery_jobs.delivery_failure_rates,
    "duplicate_deliveries": delivery_jobs.duplicate_deliveries,
    "shared_phones": outbox_jobs.shared_phones,
    "reminder_coverage": outbox_jobs.reminder_coverage,
    "rescheduled_after_welcome": delivery_jobs.rescheduled_after_welcome,
    "unnotified_late_bookings": outbox_jobs.unnotified_late_bookings,
    "hidden_reminders": outbox_jobs.hidden_reminders,
    "ingest_appointments": outbox_jobs.ingest_appointments,
    "ingest_outbox": outbox_jobs.ingest_outbox,
    "retry_failed_messages": upkeep_jobs.retry_failed_messages,
    "archive_outbox": upkeep_jobs.archive_outbox,
    "outdated_notices": upkeep_jobs.outdated_notices,
}
TABLES = ["appointments", "outbox", "appointment_status", "companies", "outcomes", "bookings",
          "raw_settings", "notices", "ticket_responses", "settings_requests", "change_log_lines"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(
            datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.exists(folder):
        pytest.skip(f"{folder} missing")
    got = sorted((tuple(_norm(x) for x in r) for r in JOBS[name](spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(folder, ORACLE_SQL[name])), key=repr)
    assert got == want
