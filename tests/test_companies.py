"""Producer, attendance and company reports: scans, hand-written rows and the company filter."""

import datetime
from agendaflow.plans import outbox_jobs


def test_every_view_row_has_one_reason(spark, data_root):
    folder = f"{data_root}/odd"
    rows = spark.read.parquet(f"{folder}/appointments.parquet")
    reasons = outbox_jobs.producer_exclusions(spark, folder).collect()
    assert sum(r.view_rows for r in reasons) == rows.count()
    no_id = sum(r.view_rows for r in reasons if r.reason == "no_id")
    assert no_id == rows.filter("appointment_id IS NULL").count()
    eligible = sum(r.view_rows for r in reasons if r.reason == "eligible")
    assert eligible >= outbox_jobs.enqueue_appointments(spark, folder, limited=False).count()
