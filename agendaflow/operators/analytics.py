"""Planning metrics: reach, booking lead times, heavy-hitter phones, latencies, reschedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendaflow.functions import flags as FL
from agendaflow.functions import phones as PH
from agendaflow.operators.contacts import with_contact_phone

# Relative standard deviation of the distinct-count sketch; estimates stay
# well inside a 5% error at every group size.
REACH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01
CLINIC_ZONE = "America/Sao_Paulo"


def reach_estimate(appointments_cfg: DataFrame) -> DataFrame:
    """Estimated distinct reachable dial numbers and exact appointments per tenant and month."""
    rows = with_contact_phone(appointments_cfg).filter("reachable").withColumn(
        "number", PH.dial_number(F.col("phone"), F.col("normalizeBrazilMobileNinthDigit")))
    rows = rows.select("tenant_id", F.date_format("appointment_ts", "yyyy-MM").alias("month"), "number",
                       "appointment_id")
    month = ["tenant_id", "month"]
    # Apart, so that there is one sketch for each month and not for each appointment.
    numbers = rows.groupBy(*month).agg(F.approx_count_distinct("number", REACH_RSD).cast("double").alias("numbers"))
    appointments = rows.groupBy(*month).agg(F.count_distinct("appointment_id").alias("appointments"))
    return numbers.join(appointments, month)


def winning_bookings(bookings: DataFrame) -> DataFrame:
    """The current version of each booked appointment: latest change, ties to the highest booking id."""
    best = F.max_by(F.struct(*[c for c in bookings.columns]),
                    F.struct("changed_at", "booking_id"))
    return bookings.groupBy("tenant_id", "appointment_id").agg(best.alias("_w")).select("_w.*")


def booking_lead_quantiles(bookings: DataFrame) -> DataFrame:
    """Approximate quantiles of days booked ahead, per tenant."""
    won = winning_bookings(bookings.select(
        "tenant_id", "appointment_id", "booking_id", "changed_at", "appointment_ts"))
    lead = F.expr("timestampdiff(MICROSECOND, changed_at, appointment_ts)") / F.lit(86_400e6)
    q = F.percentile_approx(lead, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return won.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("versions"), q.alias("_q")).select(
        "tenant_id", "versions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def phone_heavy_hitters(appointments: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Phones holding at least ``min_share`` of a tenant's appointments with a reachable phone.

    Distinct (tenant, phone, appointment) pairs are counted with partial
    aggregation, so a placeholder phone shared by a third of all rows is
    split over many tasks; the shares are exact.
    """
    pairs = with_contact_phone(appointments).filter(
        F.col("reachable") & F.col("appointment_id").isNotNull()).select(
        "tenant_id", "phone", "appointment_id").distinct()
    per_phone = pairs.groupBy("tenant_id", "phone").agg(F.count(F.lit(1)).alias("_n"))
    per_tenant = pairs.select("tenant_id", "appointment_id").distinct().groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("_total"))
    return per_phone.join(per_tenant, "tenant_id").select(
        "tenant_id", "phone", (F.col("_n") / F.col("_total")).alias("share")).filter(
        F.col("share") >= min_share)


def delivery_latency_quantiles(outbox: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Approximate quantiles of seconds from queueing to first delivery, per tenant and stage."""
    first_ok = outcomes.filter("ok").groupBy("tenant_id", "message_id", "stage").agg(
        F.min("sent_at").alias("_first"))
    queued = outbox.select("tenant_id", "message_id", F.make_timestamp(
        F.year("queued_at"), F.month("queued_at"), F.dayofmonth("queued_at"), F.hour("queued_at"),
        F.minute("queued_at"), F.expr("extract(SECOND FROM queued_at)"),
        F.lit(CLINIC_ZONE)).alias("_queued"))
    delay = (F.unix_micros("_first") - F.unix_micros("_queued")) / F.lit(1e6)
    rows = queued.join(first_ok, ["tenant_id", "message_id"]).withColumn("delay", delay)
    q = F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("tenant_id", "stage").agg(
        F.count(F.lit(1)).alias("delivered"), q.alias("_q")).select(
        "tenant_id", "stage", "delivered", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def rescheduled_after_welcome(bookings: DataFrame, outbox: DataFrame) -> DataFrame:
    """Appointments whose day changed in the booking feed after a welcome was sent."""
    versions = bookings.select("tenant_id", "appointment_id", "changed_at", "booking_id",
                               F.to_date("appointment_ts").alias("day")).distinct()
    order = F.struct("changed_at", "booking_id")
    per_appt = versions.groupBy("tenant_id", "appointment_id").agg(
        F.min_by("day", order).alias("first_day"), F.max_by("day", order).alias("current_day"),
        F.count_distinct("day").alias("days"))
    sent = outbox.filter(FL.is_welcome_type(F.col("message_type")) & FL.flag_is(
        F.col("sent_flag"), "S")).groupBy("tenant_id", "appointment_id").agg(
        F.max("message_id").alias("welcome_message_id"))
    return per_appt.filter(F.col("days") >= 2).join(sent, ["tenant_id", "appointment_id"]).select(
        "tenant_id", "appointment_id", "first_day", "current_day", "days", "welcome_message_id")
