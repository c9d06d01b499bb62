"""One small made-up clinic, and the rows that the jobs must give for it, written out by hand."""

import base64
import datetime
import json

import pytest
from pyspark.sql import functions as F

from agendaflow.plans import delivery_jobs, messaging_jobs, outbox_jobs, settings_jobs
from agendaflow.sources.tables import SCHEMAS

AS_OF = "2026-04-15 10:30:00"
OPEN = {
    "normalizeBrazilMobileNinthDigit": False, "paused": False, "testModeEnabled": False,
    "templateNewSchedule": "new_visit", "templateReminder": "remember",
    "includeConfirmationButton": True, "includeCompany": True, "includeUnit": True, "includeProcedure": True,
    "useAgendaUnitAddress": True, "formatTurnSchedule": True, "skipPastAppointmentTime": True,
    "queueProducerEnabled": True, "queueProducerLimit": 2, "sendIntervalSeconds": 30, "partnerbotIsClosed": True,
    "defaultUnitAddress": "Rua Dois, 2",
}
SETTINGS = {
    1: json.dumps(OPEN),
    2: json.dumps(OPEN | {"templateReminder": "", "outboundSendStartDate": "2026-04-16", "queueProducerEnabled": False}),
    3: json.dumps(OPEN | {"businessHoursStart": 11}),
    4: "{broken",
    5: json.dumps({"sendIntervalSeconds": 1e7, "clientCode": 1.5e7, "queueProducerLimit": 2e2}).replace("10000000.0", "1e7"),
}


def day(text):
    return datetime.datetime.fromisoformat(f"2026-04-{text}")


# tenant, appointment, name, day, time, fixed time, company id, view's company name, address
APPOINTMENTS = [
    (1, 101, "Ana", "17", "08:30", "S", 1, None, "Rua Um, 1"),
    (1, 102, "Bia", "15", "09:00", "S", 1, None, None),  # over by now
    (1, 103, "Caio", "15", "15:00", "S", 1, None, None),
    (1, 104, "Davi", "16", "14:00", "N", 2, None, None),
    (1, 105, "Eva", "16", "10:00", "S", 1, None, None),  # its welcome was never sent
    (1, 109, "Gil", "18", "11:00", "S", 1, "", None),
    (1, 110, "Hugo", "17", "07:00", "S", 1, None, None),  # failed before
    (1, 120, "Iris", "19", "09:00", "S", 1, None, None), (1, 121, "Jair", "18", "10:00", "S", 1, None, None),
    (1, 122, "Katia", "18", "09:00", "S", 1, None, None), (1, 123, "Leo", "23", "09:00", "S", 1, None, None),  # too far off
    (1, 124, "Mara", "16", "09:00", "S", 1, None, None),  # too soon
    (2, 101, "Nina", "17", "08:30", "S", 1, None, None), (2, 103, "Otto", "15", "15:00", "S", 1, None, None),
    (3, 101, "Paulo", "17", "08:30", "S", 1, None, None),
]
# tenant, message, appointment, sent, reminded, failed, phone
OUTBOX = [
    (1, 1, 101, "N", "N", False, "81900001111"), (1, 2, 102, "S", "N", False, "81900001112"),
    (1, 3, 103, "S", "N", False, "81900001113"), (1, 4, 104, "S", None, False, "81900001114"),
    (1, 5, 105, "N", "N", False, "81900001115"), (1, 9, 109, None, "N", False, "sem telefone"),
    (1, 10, 110, "N", "N", True, "81900001110"), (2, 1, 101, "N", "N", False, "81900002221"),
    (2, 3, 103, "S", "N", False, "81900002223"), (3, 1, 101, "N", "N", False, "81900003331"), (6, 1, 1, "N", "N", False, "1"),
]


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clinic"))

    def save(name, columns, rows):
        kinds = {field.name: field.dataType for field in SCHEMAS[name]}
        few = spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c].simpleString()}" for c in columns.split()))
        few.select(*[F.col(c) if c in few.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
                   ).write.parquet(f"{folder}/{name}.parquet")

    save("appointments", "tenant_id appointment_id patient_name appointment_ts time_text fixed_time_flag company_id "
         "company_name unit_address mobile professional specialty", [
             (t, a, name, day(d), time, fixed, company, own, address, "(81) 90000-9999", "Dra. Lima", None)
             for t, a, name, d, time, fixed, company, own, address in APPOINTMENTS])
    save("outbox", "tenant_id message_id appointment_id sent_flag reminded_flag has_error phone message_type queued_at",
         [(*row, "AgendaInicio", day("10")) for row in OUTBOX])
    save("companies", "company_id company_name", [(1, "North"), (2, "South"), (3, "Unit Three")])
    save("appointment_status", "tenant_id appointment_id unit_id notified_flag", [(1, 103, 3, "N"), (1, 104, None, "N")])
    save("raw_settings", "tenant_id document", list(SETTINGS.items()))
    save("ticket_responses", "tenant_id number fetched_at http_ok body", [(9, "1", day("01"), True, "true")])
    return folder


def rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_gates_slots_and_templates(spark, clinic):
    gates = messaging_jobs.send_window_gate(spark, clinic, "2026-04-15 13:30:00")
    assert rows(gates, "tenant_id", "gate", "producer_runs", "sends_run") == [
        (1, "open", True, True), (2, "embargoed", True, False), (3, "outside_hours", False, False),
        (4, "paused", False, False), (5, "paused", False, False), (6, "paused", False, False)]
    edges = {time: {row.tenant_id: row.gate for row in messaging_jobs.send_window_gate(spark, clinic, time).collect()}[1]
             for time in ("2026-04-15 10:59:59", "2026-04-15 11:00:00", "2026-04-15 19:59:59", "2026-04-15 20:00:00")}
    assert [*edges.values()] == ["outside_hours", "open", "open", "outside_hours"]
    seconds = lambda n: datetime.datetime.fromisoformat(AS_OF) + datetime.timedelta(seconds=n)
    assert rows(messaging_jobs.send_slots(spark, clinic, AS_OF), "tenant_id", "slot", "stage", "message_id", "not_before") == [
        (1, 1, "welcome", 1, seconds(0)), (1, 2, "welcome", 9, seconds(30)), (1, 3, "reminder", 3, seconds(60)),
        (1, 4, "reminder", 4, seconds(90))]
    routes = messaging_jobs.route_templates(spark, clinic).filter("tenant_id < 3 OR tenant_id = 5")
    assert {row.tenant_id: tuple(row)[1:] for row in routes.collect()} == {
        1: ("new_visit", "remember", "reminder", True, True, True), 2: ("new_visit", "new_visit", "fallback", True, True, True),
        5: (None, None, None, False, False, False)}


def message(number, template, texts, link=None):
    parts = [{"type": "body", "parameters": [{"type": "text", "text": text} for text in texts]}]
    if link:
        parts.append({"type": "button", "sub_type": "url", "index": "0", "parameters": [{"type": "text", "text": link}]})
    return json.dumps({"number": number, "isClosed": True, "templateData": {
        "messaging_product": "whatsapp", "to": number, "type": "template",
        "template": {"name": template, "language": {"code": "pt_BR"}, "components": parts}}},
        ensure_ascii=False, separators=(",", ":"))


def test_messages(spark, clinic):
    texts = ["Ana", "17/04/2026", "08:30", "Dra. Lima", "-", "North", "Rua Um, 1"]
    welcomes = messaging_jobs.welcome_payloads(spark, clinic, AS_OF).filter("tenant_id = 1")
    assert rows(welcomes, "rank", "message_id", "payload") == [(1, 1, message("5581900001111", "new_visit", texts))]
    link = lambda appointment: base64.b64encode(f"{appointment}-{AS_OF}".encode()).decode()
    reminders = messaging_jobs.reminder_payloads(spark, clinic, AS_OF)
    assert rows(reminders.filter("tenant_id = 1"), "rank", "shape", "payload") == [
        (1, "reminder", message("5581900001113", "remember", [
            "Caio", "15/04/2026", "15:00", "Dra. Lima", "-", "Unit Three", "Rua Dois, 2"], link(103))),
        (2, "reminder", message("5581900001114", "remember", [
            "Davi", "16/04/2026", "14:00 - Tarde - Por Ordem de Chegada", "Dra. Lima", "-", "South", "Rua Dois, 2"], link(104)))]
    assert rows(reminders.filter("tenant_id = 2"), "shape", "payload") == [("fallback", message("5581900002223", "new_visit", [
        "Otto", "15/04/2026", "15:00", "Dra. Lima", "-", "North", "Rua Dois, 2"]))]
    invalid = messaging_jobs.invalid_number_outcomes(spark, clinic, AS_OF)
    assert rows(invalid, "tenant_id", "stage", "message_id", "ok", "error") == [
        (1, "welcome", 9, False, "Numero invalido: '55'")]


def test_producer_and_summary(spark, clinic):
    created = outbox_jobs.enqueue_appointments(spark, clinic, AS_OF)
    assert rows(created.filter("tenant_id = 1"), "rank", "appointment_id", "phone", "sent_flag", "queued_name") == [
        (1, 122, "81900009999", "N", "Katia"), (2, 121, "81900009999", "N", "Jair")]
    summary = messaging_jobs.cycle_summary(spark, clinic, AS_OF)
    assert {row.tenant_id: tuple(row)[1:] for row in summary.collect()} == {
        1: ("open", 2, 2, 2, False, False, ""), 2: ("embargoed", 0, 0, 0, False, False, "reminder_fallback"),
        3: ("outside_hours", 0, 0, 0, False, False, ""),
        4: ("paused", 0, 0, 0, False, False, "welcome_template_missing; reminder_template_missing"),
        5: ("paused", 0, 0, 0, False, False, "welcome_template_missing; reminder_template_missing"),
        6: ("paused", 0, 0, 0, False, False, "welcome_template_missing; reminder_template_missing")}


def test_pass_over_the_clinic(spark, clinic):
    summary = delivery_jobs.delivery_cycle(spark, clinic, AS_OF).filter("tenant_id = 1").first()
    # Katia and Jair are queued first, so their welcomes go out in the same pass; Gil's number is too short.
    assert (summary.created, summary.welcomes_selected, summary.reminders_selected) == (2, 4, 2)
    assert (summary.welcomes_sent, summary.welcomes_failed, summary.reminders_sent) == (3, 1, 2)


def test_numbers_with_an_exponent(spark, clinic):
    row = settings_jobs.normalize_settings(spark, clinic).filter("tenant_id = 5").first()
    assert (row.sendIntervalSeconds, row.clientCode, row.queueProducerLimit) == (10, "15000000", 200)


def test_failed_attempts_and_their_payloads(spark, clinic):
    sent = message("5581", "new_visit", ["Ana", "x"])
    attempts = [("a", sent), ("b", sent[:-9]), ("c", None), ("d", '{"number":"1"}'), ("e", sent + " {}")]
    outcomes = spark.createDataFrame([(1, i, "welcome", False, error, payload, day("15"))
                                      for i, (error, payload) in enumerate(attempts)] * 2, SCHEMAS["outcomes"])
    report = delivery_jobs.D.failure_report(outcomes)
    nothing = ("-", "-", None, 0, [])
    assert rows(report, "error", "template", "number", "is_closed", "parameter_count", "parameters") == [
        ("a", "new_visit", "5581", "true", 2, ["Ana", "x"]), ("b", *nothing), ("c", *nothing), ("d", "-", "1", None, 0, []),
        ("e", *nothing)]
