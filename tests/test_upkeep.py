"""Retries, archiving, redaction and restored settings, on made-up rows and by their laws."""

import datetime
import json
import os

from pyspark.sql import functions as F
from agendaflow.operators import delivery as D
from agendaflow.operators import queue as Q
from agendaflow.operators import settings as S
from agendaflow.operators import upkeep as U
from agendaflow.plans import upkeep_jobs
from agendaflow.plans.common import Run, prepare_session
from agendaflow.sources.tables import SCHEMAS

LINES = "tenant_id bigint, line_no bigint, line string"


def test_archived_messages_change_no_selection(spark, sf001, tmp_path):
    split = upkeep_jobs.archive_outbox(spark, sf001, target=str(tmp_path / "outbox"))
    assert {row.archived for row in split.select("archived").distinct().collect()} == {True, False}
    assert sorted(name for name in os.listdir(tmp_path / "outbox") if "=" in name) == ["archived=false", "archived=true"]
    live = spark.read.schema(SCHEMAS["outbox"]).parquet(str(tmp_path / "outbox" / "archived=false"))
    every = spark.read.schema(SCHEMAS["outbox"]).parquet(str(tmp_path / "outbox"))
    for as_of in ("2026-04-15 10:30:00", "2026-04-20 09:00:00"):
        run = Run(spark, sf001, as_of)
        rows = [sorted(map(tuple, Q.pending_queue(run.replaced(outbox=box).queue(), None).select(
            "tenant_id", "rank", "message_id", "queue_class").collect())) for box in (every, live)]
        assert rows[0] == rows[1] and rows[0]


def test_a_second_retry_finds_nothing(spark, sf001):
    run = Run(spark, sf001)
    once = upkeep_jobs.retry_failed_messages(spark, sf001)
    assert once.filter("retried").count() > 0
    again = U.retry_failed(once.drop("retried"), run.tables.appointments, run.tables.outcomes, run.as_of)
    assert again.filter("retried").count() == 0


def test_redacted_payloads():
    kept = {"z": 1, "number": "5581", "a": [1.5, None, True], "templateData": {"to": 5581, "template": {
        "name": "né", "components": [{"type": "body", "parameters": [{"type": "text", "text": "Ana"}, {"type": "x"}, 3]},
                                     {"type": "button", "parameters": [{"text": {"deep": 1}}]}, "odd", {"parameters": 1}]}}}
    hidden = json.loads(json.dumps(kept))
    hidden["number"] = hidden["templateData"]["to"] = ""
    parts = hidden["templateData"]["template"]["components"]
    parts[0]["parameters"][0]["text"] = parts[1]["parameters"][0]["text"] = ""
    want = json.dumps(hidden, ensure_ascii=False, separators=(",", ":"))
    assert U.redacted_payload(json.dumps(kept, indent=1)) == want == U.redacted_payload(want)
    cases = {'{"number":"1"': "{}", "[1]": "{}", "": "{}", '{"a":NaN}': "{}", '{"a":1} {}': "{}", "[" * 100_000: "{}",
             '{"b":1,"a":2.0,"b":1e2}': '{"b":100,"a":2}', '{"templateData":[{"to":"1"}]}': '{"templateData":[{"to":"1"}]}',
             '{"a":"\\ud83d"}': '{"a":"\\ud83d"}'}
    assert {text: U.redacted_payload(text) for text in cases} == cases


def test_reports_read_the_same_from_a_redacted_log(spark, sf001):
    log = Run(spark, sf001).tables.outcomes
    redacted = upkeep_jobs.redact_outcomes(spark, sf001)
    assert redacted.schema == log.schema and redacted.count() == log.count()
    assert redacted.filter(F.col("error").rlike("[0-9]{7}") | F.col("payload").rlike('"(number|to|text)":[^"]')
                           | F.col("payload").rlike('"(number|to|text)":"[^"]')).count() == 0
    same = lambda report: [sorted(map(str, report(x).collect())) for x in (log, redacted)]
    for before, after in (same(D.template_usage), same(lambda x: D.failure_report(x).select(
            "tenant_id", "message_id", "stage", "sent_at", "template", "is_closed", "parameter_count").distinct())):
        assert before == after


def outdated(spark, text_rows, now):
    at = datetime.datetime(2026, 4, 10, tzinfo=datetime.timezone.utc)
    attempts = [(1, message, stage, True, None, json.dumps({"templateData": {"template": {"components": [
        {"type": "body", "parameters": [{"text": text} for text in texts]}]}}}), at + datetime.timedelta(days=days))
        for message, stage, days, texts in text_rows]
    outcomes = spark.createDataFrame(attempts, SCHEMAS["outcomes"])
    outbox = spark.createDataFrame([(1, 1, 7), (1, 2, 7), (1, 3, 8), (1, 4, None)],
                                   "tenant_id bigint, message_id bigint, appointment_id bigint")
    current = spark.createDataFrame([(1, a, day, time) for a, day, time in now],
                                    "tenant_id bigint, appointment_id bigint, appointment_ts string, time_text string")
    found = U.outdated_notices(outbox, outcomes, current.withColumn(
        "appointment_ts", F.col("appointment_ts").cast("timestamp_ntz")), "2026-04-15 10:30:00")
    return {r.appointment_id: (r.message_id, r.told_time, r.new_time) for r in found.collect()}


def test_outdated_notices(spark):
    prepare_session(spark)
    shift = "08:00 - Manhã - Por Ordem de Chegada"
    told = [(1, "welcome", 0, ["Ana", "20/04/2026", "09:00"]), (2, "welcome", 1, ["Ana", "21/04/2026", shift]),
            (2, "reminder", 2, ["Ana", "31/02/2026", "10:00"]), (3, "welcome", 0, ["Bia", "14/04/2026", "tarde"]),
            (4, "welcome", 0, ["Caio", "20/04/2026", "09:00"])]
    assert outdated(spark, told, [(7, "2026-04-21", " 8:00:00 "), (8, "2026-04-14", "09:00")]) == {}
    assert outdated(spark, told, [(7, "2026-04-21", "8:30"), (8, "2026-04-13", "09:00")]) == {7: (2, "08:00", "08:30")}
    assert outdated(spark, told, [(7, "2026-04-01", "24:00"), (8, "2026-04-15", "09:00")]) == {
        7: (2, "08:00", None), 8: (3, None, "09:00")}


def event(section, changes, name="CONFIG_UPDATED"):
    return json.dumps({"event": name, "section": section, "updatedAt": "t", "updatedBy": "ana", "requestId": "r",
                       "changes": changes})


def test_a_restored_version_is_written_with_its_log(spark, sf001, tmp_path):
    rows = upkeep_jobs.restore_settings_version(spark, sf001, target=str(tmp_path / "v1"))
    undone = rows.filter("undone > 0").count()
    assert undone > 0 and rows.columns == ["tenant_id", *S.FIELD_NAMES, "error", "undone"]
    log = spark.read.parquet(str(tmp_path / "v1" / "change_log"))
    assert log.filter("appended").count() == undone
    assert log.filter("NOT appended").count() == Run(spark, sf001).tables.change_log_lines.count()
