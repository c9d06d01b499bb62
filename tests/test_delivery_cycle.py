"""Delivery passes, settings requests and streams, with their expected rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from agendaflow.operators import delivery as D
from agendaflow.operators import ingest as I
from agendaflow.operators import settings as S
from agendaflow.plans import delivery_jobs
from agendaflow.plans.common import Run
from agendaflow.streaming import jobs as SJ


def test_second_pass_sends_nothing_again_and_paused_tenants_stay_as_they_are(spark, sf001):
    run = Run(spark, sf001)
    first = I.ingest_outbox(run.tables.outbox)
    done = delivery_jobs.delivered(run.replaced(outbox=first))
    outbox, sent = done.outbox, done.outcomes.filter("ok").select("tenant_id", "message_id", "stage")
    assert sent.count() == sent.distinct().count() > 0
    again = delivery_jobs.delivered(run.replaced(outbox=outbox)).outcomes
    assert again.join(sent, ["tenant_id", "message_id", "stage"]).count() == 0
    paused = run.settings.filter("paused").select("tenant_id")
    before, after = (t.join(paused, "tenant_id", "left_semi") for t in (first, outbox))
    assert before.count() > 0 and before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def recording(folder):
    """A transport that fails every fifth message and notes all in a file of its own, and such a sleep."""
    def note(text):
        with open(f"{folder}/{os.getpid()}", "a") as file:
            file.write(text + "\n")

    def make_transport():
        def send(row):
            note(row["key"])
            return row["message_id"] % 5 != 0, "refused"
        return send

    return make_transport, lambda seconds: note(f"sleep {seconds:.0f}")


def noted(folder):
    return [line for name in os.listdir(folder) for line in open(f"{folder}/{name}").read().split("\n")[:-1]]


def test_each_message_is_sent_once_in_order_and_with_pauses(spark, tmp_path):
    rows = [(tenant, 10 * tenant + slot, "welcome", "{}", slot, pause)
            for tenant, pause in ((1, 30), (2, 0)) for slot in range(1, 5)]
    messages = spark.createDataFrame(rows, "tenant_id long, message_id long, stage string, payload string, slot int, "
                                           "sendIntervalSeconds int").withColumn("not_before", F.expr(
        "timestamp_ntz'2026-04-15' + make_dt_interval(0, 0, 0, (slot - 1) * sendIntervalSeconds)"))
    make_transport, sleep = recording(tmp_path)
    outcomes = D.dispatch(messages.orderBy(F.rand(1)), make_transport, sleep)
    assert outcomes.count() == len(outcomes.collect()) == 8
    notes = noted(tmp_path)
    for tenant in (1, 2):
        keys = [f"{tenant}:{10 * tenant + slot}:welcome" for slot in range(1, 5)]
        assert [note for note in notes if note.startswith(f"{tenant}:")] == keys
    assert [note for note in notes if note.startswith("sleep")] == ["sleep 30"] * 3
    assert outcomes.filter("ok").count() == 8 and outcomes.filter("payload = '{}'").count() == 8


def test_a_pass_sends_once_flags_appointments_and_counts_its_own_rows(spark, sf001, tmp_path):
    run = Run(spark, sf001)
    done = delivery_jobs.delivered(run.replaced(outbox=I.ingest_outbox(run.tables.outbox)), recording(tmp_path)[0])
    outcomes = [row for _ in range(2) for row in done.outcomes.collect()]
    sent = noted(tmp_path)
    assert len(sent) == len(set(sent)) == sum(row.payload is not None for row in outcomes) / 2 > 0
    totals = done.summary.selectExpr(*[f"sum({c}) AS {c}" for c in done.summary.columns if c[-5:] in (
        "_sent", "ailed", "ected", "eated")]).first()
    assert totals.welcomes_sent + totals.reminders_sent == sum(row.ok for row in outcomes) / 2
    assert done.summary.filter("welcomes_sent + welcomes_failed > welcomes_selected OR "
                               "reminders_sent + reminders_failed > reminders_selected").count() == 0
    assert totals.created == done.outbox.count() - I.ingest_outbox(run.tables.outbox).count() > 0
    wanted = run.settings.filter("syncAgendaWhatsappStatus").select("tenant_id")
    flagged = done.outbox.join(done.outcomes.filter("ok"), ["tenant_id", "message_id"]).join(
        wanted, "tenant_id", "left_semi").select("tenant_id", "appointment_id").distinct()
    status = flagged.join(done.appointment_status, ["tenant_id", "appointment_id"])
    assert status.count() == status.filter("notified_flag = 'S'").count()


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "outcomes.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    spark.read.parquet(f"{sf001}/outcomes.parquet").repartition(3).write.parquet(str(tmp_path / "outcomes.parquet"))
    folder, file = (SJ.stream_outcomes_merge(spark, d) for d in (str(tmp_path), sf001))
    assert folder.exceptAll(file).count() == 0 and folder.filter("sent_flag = 'S'").count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        SJ.feed(spark, str(tmp_path / "nothing"), "outcomes")
