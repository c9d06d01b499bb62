"""Laws between jobs: disjoint batches, an idempotent producer, streams equal to batch."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from agendaflow.operators import queue as Q
from agendaflow.plans import delivery_jobs, outbox_jobs
from agendaflow.plans.common import DEFAULT_AS_OF, Run
from agendaflow.streaming import jobs as SJ


def test_classes_equal_batches_without_test_mode(spark, sf001):
    run = Run(spark, sf001)
    forced = {"testModeEnabled": False, "templateNewSchedule": "w", "templateReminder": "r"}
    q = run.queue(forced)
    classes = Q.queue_classification(q).filter(F.col("queue_class").isin("welcome", "reminder"))
    batches = Q.welcome_batch(q, None).unionByName(Q.reminder_batch(q, None), allowMissingColumns=True)
    got = classes.select("tenant_id", "message_id", "view_row")
    want = batches.select("tenant_id", "message_id", "view_row")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_eligible_count_equals_unlimited_producer(spark, sf001):
    ex = outbox_jobs.producer_exclusions(spark, sf001)
    run = Run(spark, sf001)
    enabled = run.settings.filter("queueProducerEnabled").select("tenant_id")
    eligible = ex.filter("reason = 'eligible'").join(enabled, "tenant_id", "left_semi").agg(
        F.sum("view_rows")).first()[0] or 0
    assert eligible == outbox_jobs.enqueue_appointments(spark, sf001, limited=False).count()


def test_outcome_merge_is_idempotent(spark, sf001):
    from agendaflow.operators import delivery as D
    from agendaflow.operators import ingest as I

    t = Run(spark, sf001).tables
    once = D.apply_outcomes(I.ingest_outbox(t.outbox), t.outcomes)
    twice = D.apply_outcomes(once, t.outcomes)
    assert once.exceptAll(twice).count() == 0


def _split_feed(source, table, parts):
    """Writes a table's rows as several feed files, in reverse file order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    n = data.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        chunk = data.slice(n - (i + 1) * step if n - (i + 1) * step > 0 else 0,
                           step if n - (i + 1) * step > 0 else n - i * step)
        pq.write_table(chunk, os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder


def test_bookings_stream_equals_batch_across_restart(spark, sf001):
    feed_dir = _split_feed(sf001, "bookings", 4)
    first = os.path.join(feed_dir, "later")
    os.makedirs(first)
    held = sorted(f for f in os.listdir(feed_dir) if f.endswith(".parquet"))[2:]
    for name in held:
        shutil.move(os.path.join(feed_dir, name), os.path.join(first, name))
    SJ.stream_bookings_upsert(spark, sf001, feed_dir=feed_dir, max_files=1)
    for name in held:
        shutil.move(os.path.join(first, name), os.path.join(feed_dir, name))
    streamed = SJ.stream_bookings_upsert(spark, sf001, feed_dir=feed_dir, max_files=1)
    run = Run(spark, sf001)
    batch = SJ.upsert_bookings(SJ.initial_appointments(run), run.tables.bookings)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_outcome_stream_equals_batch(spark, sf001):
    feed_dir = _split_feed(sf001, "outcomes", 3)
    streamed = SJ.stream_outcomes_merge(spark, sf001, feed_dir=feed_dir, max_files=1)
    batch = delivery_jobs.apply_delivery_outcomes(spark, sf001).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
