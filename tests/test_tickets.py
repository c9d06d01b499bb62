"""Stored ticket lookups: what a body of any shape means, and what it gives each tenant and number."""

import json

import pytest
from agendaflow.plans import messaging_jobs


def nested(levels, inner, key="data"):
    return f'{{"{key}":' * levels + inner + "}" * levels


# Made-up lookup answers.
BODIES = [
    ("true", True), ('"open"', False), ("[]", False), ("[false]", True), ("{}", False),
    ('{"error":"ERR_CONTACT_NOT_FOUND"}', False), ('{"success":false,"open":true}', False),
    ('{"open":true,"found":false}', False), ('{"success":true,"status":"closed"}', True),
    ('{"isClosed":true,"status":"open"}', False), ('{"success":true,"data":{"ticket":{"status":"FECHADO"}}}', False),
    ('{"ticket":null,"data":true}', False), ('{"open":"false"}', True), ('{"status":"pending"}', True),
    ("not json", False), ("", False), (None, False), ('{"open":false,"open":true}', True),
    (nested(12, "true"), True), (nested(12, "false", "ticket"), False), (nested(60, '{"status":"aberto"}', "result"), True),
    (nested(30, "{}"), False), ('{"note":"{{{{","closed":false}', True),
]


def is_open(value):
    """The same rules by recursion."""
    if isinstance(value, bool):
        return value
    if isinstance(value, list):
        return bool(value)
    if not isinstance(value, dict):
        return False
    if value.get("error") in ("ERR_CONTACT_NOT_FOUND", "ERR_TICKET_NOT_FOUND") or value.get("success") is False:
        return False
    answers = [value[k] for k in ("encontrado", "found", "exists", "hasTicket", "open", "isOpen")
               if isinstance(value.get(k), bool)]
    if answers:
        return answers[0]
    inner = [value[k] for k in ("ticket", "data", "result") if k in value]
    if value.get("success") is True and not inner:
        return True
    answers = [not value[k] for k in ("isClosed", "closed") if isinstance(value.get(k), bool)]
    if answers:
        return answers[0]
    status = value["status"].lower() if isinstance(value.get("status"), str) else None
    if status in ("open", "opened", "aberto"):
        return True
    if status in ("closed", "fechado", "finalizado", "resolved", "resolvido"):
        return False
    return is_open(inner[0]) if inner else bool(value)


def decoded(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return body


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_bodies_equal_the_recursive_rules(spark, data_root, folder):
    rows = messaging_jobs.classify_ticket_responses(spark, f"{data_root}/{folder}").collect()
    assert len(rows) > 20 and [row for row in rows if row.ticket_open != is_open(decoded(row.body))] == []
