"""When each appointment's reminder falls due, from all versions of its booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendaflow.operators.queue import as_of_literal

APPOINTMENT = ["tenant_id", "appointment_id"]


def due_reminders(bookings: DataFrame, as_of) -> DataFrame:
    """One row per appointment whose reminder fell due up to ``as_of``, with the earliest such time.

    A version of a booking is in force from its ``changed_at`` until the next
    one's. Its reminder is due from the start of the day before the appointment
    until the end of the appointment's day, as far as it is in force then.
    Repeated versions count once, and their order of arrival does not matter.
    """
    versions = bookings.select(*APPOINTMENT, "booking_id", "changed_at", "appointment_ts").distinct()
    later = Window.partitionBy(*APPOINTMENT).orderBy("changed_at", "booking_id")
    day = F.date_trunc("day", "appointment_ts").cast("timestamp_ntz")
    one_day = F.expr("INTERVAL 1 DAY")
    begins = F.greatest("changed_at", day - one_day)
    ends = F.least(F.lead("changed_at").over(later), day + one_day)
    due = versions.select(*APPOINTMENT, "booking_id", "appointment_ts", begins.alias("due_at"), ends.alias("ends")).filter(
        (F.col("due_at") < F.col("ends")) & (F.col("due_at") <= as_of_literal(as_of)))
    return due.groupBy(*APPOINTMENT).agg(F.min(F.struct("due_at", "booking_id", "appointment_ts")).alias("first")).select(
        *APPOINTMENT, "first.*")
