"""Streaming jobs. Each reads its feed table as a file stream and keeps a snapshot current.

Micro-batch logic is order-independent (the winner of a key is decided by
the data, not by arrival), so the final snapshot is the same however the
feed is split into batches, stopped or restarted. Registered runs use an
available-now trigger and return the final snapshot.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators import audit as A
from agendaflow.operators import ingest as I
from agendaflow.operators import requests as R
from agendaflow.operators import throttle as TH
from agendaflow.operators.due import due_reminders
from agendaflow.plans.common import DEFAULT_AS_OF, Run
from agendaflow.plans.delivery_jobs import check_transport, delivered
from agendaflow.sources.tables import APPOINTMENT_COLUMNS, SCHEMAS
from agendaflow.streaming import partitions as PT
from agendaflow.streaming import state as ST

CURRENT_COLUMNS = APPOINTMENT_COLUMNS + ["changed_at", "booking_id"]


def feed(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table of ``source_dir`` read as a stream of new files.

    The table may be one file, a folder of part files or several of either
    whose names begin with the table's; with none of them this fails.
    """
    path = f"{source_dir}/{table}*.parquet"
    spark.read.schema(SCHEMAS[table]).parquet(path)  # lists the files, and fails if there are none
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def upsert_bookings(current: DataFrame, bookings: DataFrame) -> DataFrame:
    """Current appointments after a batch of booking versions.

    The latest ``changed_at`` wins, ties to the highest ``booking_id``;
    snapshot rows (no change time) lose to any booking version, and a late
    older version never replaces a newer one.
    """
    incoming = bookings.select(*CURRENT_COLUMNS).distinct()
    both = current.select(*CURRENT_COLUMNS).unionByName(incoming)
    order = F.struct(F.col("changed_at").isNotNull(), "changed_at", "booking_id")
    best = F.max_by(F.struct(*CURRENT_COLUMNS), order)
    return both.groupBy("tenant_id", "appointment_id").agg(best.alias("_w")).select("_w.*")


def initial_appointments(run: Run) -> DataFrame:
    return I.ingest_appointments(run.tables.appointments).select(
        *APPOINTMENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("booking_id"))


def stream_bookings_upsert(spark: SparkSession, source_dir: str, feed_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Current appointments kept up to date from the booking feed read as a stream.

    ``feed_dir`` holds the feed files (``bookings*.parquet``); by default the
    source folder itself.
    """
    run = Run(spark, source_dir)
    root = ST.job_root(spark, "bookings_upsert", feed_dir or source_dir)
    table = os.path.join(root, "appointments")
    schema = initial_appointments(run).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = ST.latest(spark, table, schema)
        base = prev if prev is not None else initial_appointments(run)
        ST.commit(spark, table, batch_id, upsert_bookings(base, batch))

    ST.run_available_now(feed(spark, feed_dir or source_dir, "bookings", max_files), process,
                         os.path.join(root, "checkpoint"))
    final = ST.latest(spark, table, schema)
    return final if final is not None else initial_appointments(run)


def stream_outcomes_merge(spark: SparkSession, source_dir: str, feed_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Queue flags after merging delivery outcomes that arrive as a stream.

    Each batch writes only the parts of the queue that its messages lie in. A
    late older outcome never overrides a newer one, and a redelivered row applies once.
    """
    run = Run(spark, source_dir)
    root = ST.job_root(spark, "outcomes_merge", feed_dir or source_dir)
    outbox = I.ingest_outbox(run.tables.outbox)

    def process(batch: DataFrame, batch_id: int) -> None:
        PT.merge_outcomes(spark, root, batch_id, outbox, batch)

    ST.run_available_now(feed(spark, feed_dir or source_dir, "outcomes", max_files), process,
                         os.path.join(root, "checkpoint"))
    return PT.merged_outbox(spark, root, outbox).select(
        "tenant_id", "message_id", "sent_flag", "reminded_flag", "has_error")


def stream_settings_requests(spark: SparkSession, source_dir: str, feed_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Tenant settings kept current as settings requests arrive as a stream.

    All distinct requests seen so far are the state; each batch re-applies
    them in ``seq`` order, so a request arriving late still lands in its
    place and a redelivered one applies once. After each batch the settings
    and the change log with all events so far are written as snapshots.
    """
    run = Run(spark, source_dir)
    root = ST.job_root(spark, "settings_requests", feed_dir or source_dir)
    seen_root = os.path.join(root, "requests")
    schema = SCHEMAS["settings_requests"]

    def tenants(seen: DataFrame) -> DataFrame:
        return run.tables.raw_settings.select("tenant_id").unionByName(seen.select("tenant_id")).distinct()

    def applied(seen: DataFrame) -> DataFrame:
        return R.apply_requests(seen, run.settings, tenants(seen))

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = ST.latest(spark, seen_root, schema)
        rows = batch.select(*schema.fieldNames())
        if prev is not None:
            rows = prev.unionByName(rows)
        ST.commit(spark, seen_root, batch_id, rows.distinct())
        seen = ST.latest(spark, seen_root, schema)
        ST.commit(spark, os.path.join(root, "settings"), batch_id, applied(seen))
        ST.commit(spark, os.path.join(root, "change_log"), batch_id, A.append_events(
            run.tables.change_log_lines, R.change_events(seen, run.settings, tenants(seen))))

    ST.run_available_now(feed(spark, feed_dir or source_dir, "settings_requests", max_files),
                         process, os.path.join(root, "checkpoint"))
    none = applied(spark.createDataFrame([], schema))
    final = ST.latest(spark, os.path.join(root, "settings"), none.schema)
    return (none if final is None else final).select("tenant_id", "applied", "last_seq", "paused", "templateNewSchedule",
                          "templateReminder")


def limited_notices(batch: DataFrame, last: DataFrame | None, gap: datetime.timedelta) -> DataFrame:
    """Notices of ``batch`` that the rate limit keeps after the notices in ``last``, the last kept one of each key.

    A notice no more than ``gap`` after the last kept one of its key, or older, is dropped.
    """
    if last is not None:
        before = last.select(F.col("tenant_id").alias("_tenant"), F.col("kind").alias("_kind"), F.col("ts").alias("_last"))
        same = F.col("tenant_id").eqNullSafe(F.col("_tenant")) & F.col("kind").eqNullSafe(F.col("_kind"))
        batch = batch.join(before, same, "left").filter(
            F.col("_last").isNull() | (F.col("ts") > F.col("_last") + F.lit(gap)))
    return TH.throttle(batch, gap)


def stream_throttle_notices(spark: SparkSession, source_dir: str, feed_dir: str | None = None,
                            gap_seconds: int = 3600, max_files: int | None = None) -> DataFrame:
    """Gate notices kept by the rate limit, computed as they arrive in a stream.

    Each batch is limited in time chunks spread over all tasks; only the last
    kept notice of each (tenant, kind) is carried to the next batch.
    """
    root = ST.job_root(spark, "limited_notices", feed_dir or source_dir, gap=gap_seconds)
    kept_root, last_root = os.path.join(root, "kept"), os.path.join(root, "last")
    gap = datetime.timedelta(seconds=gap_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        last = ST.latest(spark, last_root, TH.KEPT)
        ST.append(spark, kept_root, batch_id, limited_notices(batch, last, gap))
        kept = ST.latest(spark, kept_root, TH.KEPT)
        if last is not None:
            kept = kept.unionByName(last)
        newest = F.max_by(F.struct(*TH.KEPT.fieldNames()), "ts")
        ST.commit(spark, last_root, batch_id, kept.groupBy(*TH.KEY).agg(newest.alias("_n")).select("_n.*"))

    ST.run_available_now(feed(spark, feed_dir or source_dir, "notices", max_files), process,
                         os.path.join(root, "checkpoint"))
    return ST.appended(spark, kept_root, TH.KEPT)


def stream_outbox(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                  feed_dir: str | None = None, max_files: int | None = None,
                  make_transport=check_transport, clock=None, seconds: float = 10,
                  batches: int | None = None) -> DataFrame:
    """Keeps the outbox current as bookings arrive: each batch upserts the appointments and runs a
    delivery cycle on the outbox that the batch before left. Returns the outbox snapshot.

    With a ``clock``, a function that tells the local time, the job goes on for
    so many ``batches`` or until it is stopped. It runs a cycle every ``seconds``
    at the clock's time, also when no booking arrives. Without one, it takes what
    is there and stops. A batch that fails after sending is run again; its
    messages have the same keys then.
    """
    run = Run(spark, source_dir, as_of)
    root = ST.job_root(spark, "outbox", feed_dir or source_dir, as_of="clock" if clock else as_of)
    appt_root = os.path.join(root, "appointments")
    status_root = os.path.join(root, "appointment_status")
    outbox_root = os.path.join(root, "outbox")
    appt_schema = initial_appointments(run).schema
    first_outbox = I.ingest_outbox(run.tables.outbox)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in ST.committed_batches(spark, outbox_root):
            return
        prev = ST.latest(spark, appt_root, appt_schema)
        arrived = batch.filter("booking_id IS NOT NULL")
        if prev is None or not arrived.isEmpty():
            ST.commit(spark, appt_root, batch_id, upsert_bookings(
                prev if prev is not None else initial_appointments(run), arrived))
        now = Run(spark, source_dir, clock() if clock else as_of).replaced(
            appointments=ST.latest(spark, appt_root, appt_schema).select(*APPOINTMENT_COLUMNS),
            appointment_status=_or(ST.latest(spark, status_root, SCHEMAS["appointment_status"]),
                                   run.tables.appointment_status),
            outbox=_or(ST.latest(spark, outbox_root, first_outbox.schema), first_outbox))
        done = delivered(now, make_transport)
        ST.commit(spark, status_root, batch_id, done.appointment_status)
        ST.commit(spark, outbox_root, batch_id, done.outbox)

    bookings, checkpoint = feed(spark, feed_dir or source_dir, "bookings", max_files), os.path.join(root, "checkpoint")
    if clock:
        ST.run_live(ST.with_heartbeat(bookings), process, checkpoint, seconds, batches)
    else:
        ST.run_available_now(bookings, process, checkpoint)
    return _or(ST.latest(spark, outbox_root, first_outbox.schema), first_outbox)


def _or(found: DataFrame | None, other: DataFrame) -> DataFrame:
    return other if found is None else found


RELEASED = "tenant_id long, appointment_id long, due_at timestamp_ntz, booking_id long, appointment_ts timestamp_ntz"


def stream_due_reminders(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, feed_dir: str | None = None,
                         max_files: int | None = None, release=None, clock=None, seconds: float = 10,
                         batches: int | None = None) -> DataFrame:
    """Each appointment whose reminder fell due up to ``as_of``, from the booking feed read as a stream.

    Every version of a booking is kept, so one that arrives late takes its
    place among the others, and the result is the same in whatever order and
    batches they come. With a ``clock``, the job goes on like ``stream_outbox``
    and hands ``release`` the reminders that fell due since the last batch, at
    most one for an appointment, also when no booking arrives.
    """
    root = ST.job_root(spark, "due_reminders", feed_dir or source_dir)
    checkpoint = os.path.join(root, "checkpoint-live" if clock else "checkpoint")
    seen_root, released_root = os.path.join(root, "live" if clock else "seen"), os.path.join(root, "released")
    schema = SCHEMAS["bookings"]

    def keep(batch: DataFrame, batch_id: int) -> None:
        ST.append(spark, seen_root, batch_id, batch.filter("booking_id IS NOT NULL"))

    def keep_and_release(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        now = clock()
        due = due_reminders(ST.appended(spark, seen_root, schema), now)
        before = ST.appended(spark, released_root, RELEASED)
        new = due.join(before, ["tenant_id", "appointment_id"], "left_anti")
        ST.append(spark, released_root, batch_id, new)
        if release:
            release(ST.latest(spark, released_root, RELEASED))

    bookings = feed(spark, feed_dir or source_dir, "bookings", max_files)
    if clock:
        ST.run_live(ST.with_heartbeat(bookings), keep_and_release, checkpoint, seconds, batches)
        return ST.appended(spark, released_root, RELEASED)
    ST.run_available_now(bookings, keep, checkpoint)
    return due_reminders(ST.appended(spark, seen_root, schema), as_of)
