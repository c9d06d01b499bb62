"""Streams: time passing without input, restarts, parameters and the disk they use."""

import datetime
import os

from pyspark.sql import functions as F

from agendaflow.operators import delivery as D
from agendaflow.operators.due import due_reminders
from agendaflow.plans import outbox_jobs
from agendaflow.sources.tables import SCHEMAS
from agendaflow.streaming import jobs as SJ
from agendaflow.streaming import partitions as PT
from agendaflow.streaming import state as ST


def at(text):
    return datetime.datetime.fromisoformat(text)


def booked(spark, versions):
    """Made-up bookings from (tenant, appointment, booking, changed, day)."""
    rows = [(t, b, a, at(changed), at(day)) for t, a, b, changed, day in versions]
    few = spark.createDataFrame(rows, "tenant_id long, booking_id long, appointment_id long, changed_at timestamp_ntz, "
                                      "appointment_ts timestamp_ntz")
    return few.select(*[F.col(f.name) if f.name in few.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS["bookings"]])


VERSIONS = [
    (1, 1, 1, "2026-04-01T08:00", "2026-04-10T09:00"),  # due the day before
    (1, 2, 2, "2026-04-10T07:00", "2026-04-10T09:00"),  # booked on the day itself
    (1, 3, 3, "2026-04-01T08:00", "2026-04-05T09:00"), (1, 3, 4, "2026-04-03T23:00", "2026-04-20T09:00"),  # moved in time
    (1, 4, 5, "2026-04-01T08:00", "2026-04-05T09:00"), (1, 4, 6, "2026-04-04T01:00", "2026-04-20T09:00"),  # moved too late
    (1, 5, 7, "2026-04-12T08:00", "2026-04-10T09:00"),  # booked after its day
    (1, 6, 8, "2026-04-01T08:00", "2026-04-02T09:00"), (1, 6, 9, "2026-04-01T08:00", "2026-04-09T09:00"),  # same time
    (2, 1, 1, "2026-04-01T08:00", "2026-04-12T09:00"),
]


def minute_by_minute(versions, as_of):
    """The same from asking at every hour which version is in force."""
    found, now = {}, at("2026-04-01T00:00")
    while now <= at(as_of):
        for key in {v[:2] for v in versions} - set(found):
            known = sorted((at(v[3]), v[2], at(v[4])) for v in versions if v[:2] == key and at(v[3]) <= now)
            if known and 0 <= (known[-1][2].date() - now.date()).days <= 1:
                found[key] = (now, known[-1][1])
        now += datetime.timedelta(hours=1)
    return found


def test_due_times_equal_asking_every_hour(spark):
    bookings = booked(spark, VERSIONS + VERSIONS[:3])
    before = set()
    for as_of in ("2026-04-04T00:00", "2026-04-09T00:00", "2026-04-11T00:00", "2026-04-30T00:00"):
        rows = due_reminders(bookings, as_of).collect()
        got = {(row.tenant_id, row.appointment_id): (row.due_at, row.booking_id) for row in rows}
        assert got == minute_by_minute(VERSIONS, as_of) and before <= set(got)
        before = set(got)


def test_stopped_and_resumed_stream_gives_the_same_reminders(spark, tmp_path, sf001):
    every = spark.read.parquet(f"{sf001}/bookings.parquet")
    for part in range(3):
        every.filter(F.col("booking_id") % 3 == part).coalesce(1).write.parquet(str(tmp_path / f"bookings{part}.parquet"))
        got = SJ.stream_due_reminders(spark, str(tmp_path), max_files=1)
    want = due_reminders(every, SJ.DEFAULT_AS_OF)
    assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_reminders_fall_due_while_no_booking_arrives(spark, tmp_path):
    booked(spark, VERSIONS).write.parquet(str(tmp_path / "bookings.parquet"))
    times, released = iter(["2026-04-02 00:00:00", "2026-04-10 12:00:00", "2026-04-30 00:00:00"]), []
    SJ.stream_due_reminders(spark, str(tmp_path), clock=lambda: next(times), seconds=1, batches=3,
                            release=lambda new: released.append({(r.tenant_id, r.appointment_id) for r in new.collect()}))
    assert released == [set(), {(1, 1), (1, 2), (1, 4), (1, 6)}, {(1, 3), (2, 1)}]


def test_another_gap_gives_another_answer(spark, tmp_path):
    rows = [(1, i, "paused", at("2026-04-15T08:00") + datetime.timedelta(minutes=20 * i)) for i in range(7)]
    spark.createDataFrame(rows, SCHEMAS["notices"]).write.parquet(str(tmp_path / "notices.parquet"))
    kept = [SJ.stream_throttle_notices(spark, str(tmp_path), gap_seconds=gap).count() for gap in (60, 3600, 60)]
    assert kept == [7, 2, 7]


def same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_outcomes_in_parts_give_the_queue_of_one_merge(spark, sf001, tmp_path):
    os.symlink(f"{sf001}/outbox.parquet", tmp_path / "outbox.parquet")
    outcomes = spark.read.parquet(f"{sf001}/outcomes.parquet")
    for part in range(3):  # each with attempts older than those before
        outcomes.filter(F.pmod(F.xxhash64("sent_at"), F.lit(3)) == part).coalesce(1).write.parquet(
            str(tmp_path / f"outcomes{part}.parquet"))
        got = SJ.stream_outcomes_merge(spark, str(tmp_path), max_files=1)
    want = D.apply_outcomes(SJ.I.ingest_outbox(spark.read.parquet(f"{sf001}/outbox.parquet")), outcomes)
    assert same(got, want.select(got.columns))


def test_a_merge_writes_only_the_parts_that_it_changes(spark, sf001, tmp_path):
    outbox = SJ.I.ingest_outbox(spark.read.parquet(f"{sf001}/outbox.parquet"))
    outcomes = spark.read.parquet(f"{sf001}/outcomes.parquet")
    tenants = [row.tenant_id for row in outcomes.select("tenant_id").distinct().orderBy("tenant_id").collect()]
    PT.merge_outcomes(spark, str(tmp_path), 0, outbox, outcomes)
    files = {path: path.stat().st_mtime_ns for path in (tmp_path / "outbox").rglob("*.parquet")}
    PT.merge_outcomes(spark, str(tmp_path), 1, outbox, outcomes.filter(F.col("tenant_id") == tenants[0]).limit(1))
    assert {path: path.stat().st_mtime_ns for path in files} == files
    assert [name for name in os.listdir(tmp_path / "outbox/batch=1") if "=" in name] == [f"tenant_id={tenants[0]}"]
    assert same(PT.merged_outbox(spark, str(tmp_path), outbox), D.apply_outcomes(outbox, outcomes))


def test_created_rows_are_counted_while_they_are_written(spark, sf001, tmp_path):
    created = outbox_jobs.save_enqueued(spark, sf001, str(tmp_path / "next"))
    assert created == outbox_jobs.enqueued_count(spark, sf001).agg(F.sum("created")).first()[0] > 0
    assert same(spark.read.parquet(str(tmp_path / "next")), outbox_jobs.enqueued_outbox(spark, sf001))


def test_replaced_snapshots_are_removed(spark, tmp_path):
    for batch in range(10):
        ST.commit(spark, str(tmp_path / "table"), batch, spark.range(batch))
    assert sorted(os.listdir(tmp_path / "table")) == ["batch=8", "batch=9"]
    assert ST.latest(spark, str(tmp_path / "table"), "id long").count() == 9


def test_delivery_goes_on_while_no_booking_arrives(spark, data_root):
    times = iter(["2026-04-15 03:00:00", "2026-04-15 10:30:00"])  # before and within sending hours
    outbox = SJ.stream_outbox(spark, f"{data_root}/odd", clock=lambda: next(times), seconds=1, batches=2)
    first = SJ.I.ingest_outbox(spark.read.parquet(f"{data_root}/odd/outbox.parquet"))
    sent = "sent_flag = 'S' OR reminded_flag = 'S' OR has_error"
    assert outbox.filter(sent).count() > first.filter(sent).count()
