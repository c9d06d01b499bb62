"""Queue selection: which outbox rows are due as welcomes or reminders at a given time.

All selections share one enriched frame: distinct outbox rows, each joined
to the distinct rows of its appointment in the view, to the unit and owner
company names and to its tenant's settings. The outbox and the view are
both hash-partitioned on ``(tenant_id, appointment_id)`` once; de-duplication,
the latest-reminder window and the join all reuse that partitioning, so the
frame costs one shuffle per input table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendaflow.functions import flags as FL
from agendaflow.functions import text as TX
from agendaflow.operators.ranking import id_block, top_n
from agendaflow.operators.settings import attach_settings

KEY = ["tenant_id", "appointment_id"]
VIEW_DETAIL = [
    "patient_name", "landline", "mobile", "appointment_ts", "time_text", "blocked_flag",
    "fixed_time_flag", "company_id", "company_name", "unit_address", "patient_id", "visit_id",
    "professional", "procedure_name", "specialty",
]

WELCOME, WELCOME_NO_TEMPLATE = "welcome", "welcome_no_template"
REMINDER, REMINDER_FALLBACK, REMINDER_NO_TEMPLATE = (
    "reminder", "reminder_fallback", "reminder_no_template")
NOT_DUE = "not_due"
# First and last day of the appointments that each batch is about, counted from the run's day.
WELCOME_DAYS, REMINDER_DAYS = (2, None), (0, 1)
DUE_DAYS = (0, None)  # of either


def as_of_literal(as_of) -> Column:
    """The local wall-clock instant of a run as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(str(as_of)).cast("timestamp_ntz")


def within_days(as_of, first: int | None, last: int | None) -> Column:
    """Whether an appointment lies on the ``first`` to ``last`` day after ``as_of``, in literal bounds.

    Without one of them, that side is open.
    """
    midnight = datetime.datetime.combine(datetime.datetime.fromisoformat(str(as_of)).date(), datetime.time())
    day = F.col("appointment_ts")
    known = day.isNotNull()
    after = known if first is None else day >= as_of_literal(midnight + datetime.timedelta(days=first))
    return after if last is None else after & (day < as_of_literal(midnight + datetime.timedelta(days=last + 1)))


def company_key(name: Column) -> Column:
    """A company name without its case and outer spaces, by which names are compared."""
    return F.upper(F.trim(name))


def of_company(rows: DataFrame, name: Column, company: str | None) -> DataFrame:
    """Rows of one company, whatever the case and outer spaces of its name; all rows without one."""
    return rows if company is None else rows.filter(company_key(name) == company_key(F.lit(company)))


def distinct_outbox(outbox: DataFrame) -> DataFrame:
    """Outbox rows with an appointment, exact copies once, partitioned by appointment.

    Rows sharing (tenant, message) are copies of one queue row, so the copies
    are dropped by key. Keying on (tenant, appointment, message) keeps the
    hash partitioning on (tenant, appointment) that the join and the
    reminder window reuse, and lets the scan read only the columns a job
    needs.
    """
    return (
        outbox.filter(F.col("appointment_id").isNotNull())
        .repartition(*KEY)
        .dropDuplicates([*KEY, "message_id"])
    )


def distinct_view(appointments: DataFrame) -> DataFrame:
    """Distinct view rows with an id, numbered per appointment in binary column order.

    ``view_row`` tells apart the rows of an appointment that the view fans out
    (for example one per unit address).
    """
    view = appointments.filter(F.col("appointment_id").isNotNull()).repartition(*KEY).distinct()
    order = [F.col(c).asc_nulls_first() for c in VIEW_DETAIL]
    return view.withColumn(
        "view_row", F.row_number().over(Window.partitionBy(*KEY).orderBy(*order))
    )


def mark_reminder_candidates(outbox_d: DataFrame) -> DataFrame:
    """Adds ``reminder_candidates`` and ``latest_candidate`` per appointment.

    A candidate is error-free and not reminded (NULL as 'N'), and its
    appointment has no reminded row at all, errored or not. The latest
    candidate is the one with the highest ``message_id``.
    """
    w = Window.partitionBy(*KEY)
    reminded = FL.flag_is(F.col("reminded_flag"), "S", "N")
    any_reminded = F.max(reminded.cast("int")).over(w) == 1
    candidate = ~F.col("has_error") & ~reminded & ~any_reminded
    latest = F.max(F.when(candidate, F.col("message_id"))).over(w)
    return (
        outbox_d.withColumn("_candidate", candidate)
        .withColumn("reminder_candidates", F.count(F.when(candidate, 1)).over(w))
        .withColumn("latest_candidate", F.col("_candidate") & (F.col("message_id") == latest))
        .drop("_candidate")
    )


def company_names(df: DataFrame, appointment_status: DataFrame, companies: DataFrame) -> DataFrame:
    """Adds ``resolved_company``: the view's name, else the unit's, else the owner's.

    An empty string counts as a name. ``appointment_status`` has one row per
    appointment; ``companies`` is a small dimension joined in two roles.
    """
    status = appointment_status.select(*KEY, "unit_id").dropDuplicates(KEY)
    unit = companies.select(F.col("company_id").alias("_unit_id"),
                            F.col("company_name").alias("_unit_name"))
    owner = companies.select(F.col("company_id").alias("_owner_id"),
                             F.col("company_name").alias("_owner_name"))
    out = (
        df.join(status, KEY, "left")
        .join(unit, F.col("unit_id") == F.col("_unit_id"), "left")
        .join(owner, F.col("v_company_id") == F.col("_owner_id"), "left")
    )
    return out.withColumn(
        "resolved_company",
        F.coalesce(F.col("v_company_name"), F.col("_unit_name"), F.col("_owner_name")),
    ).drop("_unit_id", "_unit_name", "_owner_id", "_owner_name")


def queue_frame(outbox: DataFrame, appointments: DataFrame, appointment_status: DataFrame,
                companies: DataFrame, settings: DataFrame, as_of,
                settings_override: dict | None = None,
                days: tuple[int, int | None] | None = None) -> DataFrame:
    """Every distinct error-free outbox row joined to each distinct row of its appointment.

    Carries the tenant settings and the due-state predicates
    ``welcome_due``, ``reminder_due``, ``open_row``, ``start_ok`` and the
    test-cohort tests. ``settings_override`` forces setting values (for
    example test mode on) for what-if reports. ``days`` keeps appointments of a
    first to a last day after ``as_of`` (None: no last day), already in their scan.
    """
    ts = as_of_literal(as_of)
    d = F.to_date(ts)
    if days:
        appointments = appointments.filter(within_days(as_of, *days))
    ob = mark_reminder_candidates(distinct_outbox(outbox)).filter(~F.col("has_error"))
    ob = ob.select(*KEY, "message_id", "message_type", "sent_flag", "reminded_flag", "has_error",
                   "phone", "queued_name", "queued_at", "latest_candidate")
    view = distinct_view(appointments).select(
        *KEY, "view_row", *[F.col(c).alias("v_" + c) for c in VIEW_DETAIL]
    )
    joined = ob.join(view, KEY)
    joined = company_names(joined, appointment_status, companies)
    joined = attach_settings(joined, settings)
    for name, value in (settings_override or {}).items():
        joined = joined.withColumn(name, F.lit(value))

    day = F.to_date("v_appointment_ts")
    phone_ok = FL.phone_long_enough(F.col("phone"))
    start = F.col("messagingStartDate")
    start_ok = (start == "") | (F.date_format(day, "yyyy-MM-dd") >= start)
    welcome_due = (
        FL.flag_not(F.col("sent_flag"), "S", "N")
        & FL.is_welcome_type(F.col("message_type"))
        & phone_ok
        & (day > F.date_add(d, 1))
        & start_ok
    )
    instant = TX.appointment_instant(F.col("v_appointment_ts"), F.col("v_time_text"))
    reminder_due = (
        F.col("latest_candidate")
        & phone_ok
        & day.between(d, F.date_add(d, 1))
        & (FL.flag_not(F.col("sent_flag"), "N", "S") | (day == d))
        & start_ok
        & (~F.col("skipPastAppointmentTime") | (instant >= ts))
    )
    test_off = ~F.col("testModeEnabled")
    flt = F.col("testPatientNameFilter")
    cohort_patient = test_off | TX.matches_filter(F.col("v_patient_name"), flt)
    cohort_either = cohort_patient | TX.matches_filter(F.col("queued_name"), flt)
    open_row = FL.flag_not(F.col("sent_flag"), "S", "N") | FL.flag_not(
        F.col("reminded_flag"), "S", "N")
    welcome_tpl = F.col("templateNewSchedule") != ""
    reminder_tpl = F.col("templateReminder") != ""
    queue_class = (
        F.when(welcome_due, F.when(welcome_tpl, F.lit(WELCOME)).otherwise(F.lit(WELCOME_NO_TEMPLATE)))
        .when(reminder_due, F.when(reminder_tpl, F.lit(REMINDER))
              .when(welcome_tpl, F.lit(REMINDER_FALLBACK))
              .otherwise(F.lit(REMINDER_NO_TEMPLATE)))
        .otherwise(F.lit(NOT_DUE))
    )
    return joined.select(
        "*",
        day.alias("day"),
        welcome_due.alias("welcome_due"),
        reminder_due.alias("reminder_due"),
        start_ok.alias("start_ok"),
        cohort_patient.alias("cohort_patient"),
        cohort_either.alias("cohort_either"),
        open_row.alias("open_row"),
        queue_class.alias("queue_class"),
        F.concat(F.lit("55"), F.col("phone")).alias("number"),
        TX.display_name(F.col("v_patient_name"), F.col("queued_name")).alias("display_name"),
        TX.date_text(F.col("v_appointment_ts")).alias("date_text"),
        TX.confirmation_link(F.col("appointment_id"), ts).alias("link"),
    )


def _batch_order() -> list[Column]:
    # appointment_ts then message_id, as the selection defines; the view columns
    # make the order total when an appointment has several view rows.
    return [F.col("v_appointment_ts").asc(), F.col("message_id").asc(),
            F.col("view_row").asc()]


def _batch_buckets() -> list[Column]:
    return [F.col("v_appointment_ts"), id_block("message_id")]


def welcome_rows(q: DataFrame) -> DataFrame:
    """Rows due as welcomes (booking notices), test cohort applied."""
    return q.filter(F.col("welcome_due") & F.col("cohort_either"))


def reminder_rows(q: DataFrame) -> DataFrame:
    """Rows due as reminders today or tomorrow, one per appointment, test cohort applied."""
    return q.filter(F.col("reminder_due") & F.col("cohort_either"))


def welcome_columns() -> list:
    return [
    "tenant_id", "rank", "message_id", "appointment_id", "message_type", "number",
    "display_name", "date_text", F.col("v_time_text").alias("time_text"),
    F.col("v_professional").alias("professional"), F.col("v_specialty").alias("specialty"),
    F.col("v_fixed_time_flag").alias("fixed_time_flag"),
    F.col("resolved_company").alias("company_name"),
    F.col("v_unit_address").alias("unit_address"), "link",
]

def reminder_columns() -> list:
    return [
    "tenant_id", "rank", "message_id", "appointment_id", "number", "display_name", "date_text",
    F.col("v_time_text").alias("time_text"), F.col("v_professional").alias("professional"),
    F.col("v_specialty").alias("specialty"), F.col("v_fixed_time_flag").alias("fixed_time_flag"),
    F.col("resolved_company").alias("company_name"), "link",
]


def welcome_batch(q: DataFrame, n: int | None = 20) -> DataFrame:
    """Next ``n`` welcomes per tenant by appointment time, then message id."""
    return top_n(welcome_rows(q), ["tenant_id"], _batch_order(), n, buckets=_batch_buckets())


def reminder_batch(q: DataFrame, n: int | None = 20) -> DataFrame:
    """Next ``n`` reminders per tenant by appointment time, then message id."""
    return top_n(reminder_rows(q), ["tenant_id"], _batch_order(), n, buckets=_batch_buckets())


def classified_rows(q: DataFrame) -> DataFrame:
    """Open rows of the queue report: error-free, not fully sent, on or after the start date,
    and in test mode only patients whose view name matches the filter."""
    return q.filter(F.col("open_row") & F.col("start_ok") & F.col("cohort_patient"))


def pending_queue(q: DataFrame, n: int | None = 100) -> DataFrame:
    """First ``n`` actionable rows per tenant, by appointment time, time text and message id."""
    rows = classified_rows(q).filter(F.col("queue_class") != NOT_DUE)
    order = [F.col("v_appointment_ts").asc(), F.col("v_time_text").asc_nulls_first(),
             F.col("message_id").asc(), F.col("view_row").asc()]
    buckets = [F.col("v_appointment_ts"), F.col("v_time_text"), id_block("message_id")]
    return top_n(rows, ["tenant_id"], order, n, buckets=buckets)


def pending_columns() -> list:
    return [
    "tenant_id", "rank", "message_id", "appointment_id", "message_type", "display_name", "phone",
    F.coalesce(F.col("sent_flag"), F.lit("N")).alias("sent_flag"),
    F.coalesce(F.col("reminded_flag"), F.lit("N")).alias("reminded_flag"),
    "has_error", "date_text", F.col("v_time_text").alias("time_text"),
    F.col("v_professional").alias("professional"), F.col("v_specialty").alias("specialty"),
    F.col("v_fixed_time_flag").alias("fixed_time_flag"),
    F.col("resolved_company").alias("company_name"),
    F.coalesce(F.col("v_unit_address"), F.lit("")).alias("unit_address"), "queue_class",
]


def queue_classification(q: DataFrame) -> DataFrame:
    """Every open row with its class, rows not yet due labelled ``not_due``."""
    return classified_rows(q).select(
        "tenant_id", "message_id", F.col("view_row").cast("int").alias("view_row"),
        "appointment_id", F.col("v_appointment_ts").alias("appointment_ts"), "queue_class",
    )
