"""Row-level rules on small hand-built rows, odd values included."""

import datetime

import pytest
from pyspark.sql import functions as F

from agendaflow.functions import phones as PH
from agendaflow.functions import text as TX
from agendaflow.operators import settings as S
from agendaflow.plans.common import prepare_session


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_contact_phone(spark):
    rows = [("(81) 3000-0000", "81900001111"), ("3000-0000", "+55 (81) 90000-1111"),
            ("55900001111", None), ("sem telefone", "81900001111"), (None, None)]
    raw = PH.raw_phone(F.col("l"), F.col("m"))
    got = _one(spark, rows, "l string, m string", PH.national_phone(raw))
    assert got == ["8130000000", "81900001111", "55900001111", "semtelefone", ""]


@pytest.mark.parametrize("phone,expected", [
    ("81900001111", "558100001111"), ("8130000000", "558130000000"),
    ("55900001111", "555500001111"), ("semtelefone", "55"),
])
def test_dial_number_ninth_digit(spark, phone, expected):
    got = _one(spark, [(phone,)], "p string", PH.dial_number(F.col("p"), F.lit(True)))
    assert got == [expected]


def test_clean_text(spark):
    rows = [(None,), (' "" ',), ("a\r\nb",), ("\tAna ",)]
    assert _one(spark, rows, "t string", TX.clean(F.col("t"))) == ["-", "-", "a  b", "Ana"]


def test_shift_labels(spark):
    rows = [("08:00", "s"), (None, None), ("11:59", "N"), ("12:00", "N"), ("18:00", "N"),
            ("830", "N"), ("manha", "N"), (None, "N")]
    got = _one(spark, rows, "t string, f string",
               TX.shift_time(F.col("t"), F.col("f"), F.lit(True)))
    assert got == ["08:00", "-", "11:59 - Manhã - Por Ordem de Chegada",
                   "12:00 - Tarde - Por Ordem de Chegada", "18:00 - Noite - Por Ordem de Chegada",
                   "830 - Noite - Por Ordem de Chegada", "Por Ordem de Chegada",
                   "Por Ordem de Chegada"]


def test_welcome_address_fallback(spark):
    rows = [("Rua 1", "Rua 2"), ("", "Rua 2"), (" ", "Rua 2"), (None, "")]
    expr = TX.first_address([F.col("u"), F.col("d"), TX.street_address("", "", "", "")])
    assert _one(spark, rows, "u string, d string", expr) == ["Rua 1", "Rua 2", "-", ", S/N -  -"]


def test_confirmation_link(spark):
    got = _one(spark, [(101,)], "a bigint",
               TX.confirmation_link(F.col("a"), F.lit("2024-01-15 10:30:00").cast("timestamp_ntz")))
    assert got == ["MTAxLTIwMjQtMDEtMTUgMTA6MzA6MDA="]


def test_test_filter_wildcards(spark):
    rows = [("Ana TESTE",), ("ana teste x",), ("A_B",), ("AXB",), ("[x]",), (None,)]
    got = _one(spark, rows, "n string", TX.matches_filter(F.col("n"), F.lit("teste")))
    assert got == [True, True, False, False, False, False]
    got = _one(spark, rows, "n string", TX.matches_filter(F.col("n"), F.lit("a_b")))
    assert got == [False, False, True, True, False, False]
    got = _one(spark, rows, "n string", TX.matches_filter(F.col("n"), F.lit("[x]")))
    assert got == [False, False, False, False, True, False]


def _normalize(spark, docs):
    prepare_session(spark)
    raw = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "tenant_id bigint, document string")
    return {r["tenant_id"]: r for r in S.normalize_settings(raw).collect()}


def test_settings_coercion(spark):
    docs = [
        '{"paused":"TRUE","testModeEnabled":"1","includeUnit":""}',
        '{"queueProducerLimit":"12abc","queueProducerLookaheadDays":8.9}',
        '{"queueProducerLimit":0,"sendIntervalSeconds":"301","businessHoursStart":" 9"}',
        '{"messagingStartDate":"2024-99-99","outboundSendStartDate":"15/01/2024"}',
        '{"clientName":0,"templateReminder":false,"testPatientNameFilter":"","clientCode":12.50}',
        "", "null", "[1,2]", '{"queueProducerLimit":501,"paused":false,"paused":true}',
    ]
    out = _normalize(spark, docs)
    assert (out[0]["paused"], out[0]["testModeEnabled"], out[0]["includeUnit"]) == (True, False, False)
    assert (out[1]["queueProducerLimit"], out[1]["queueProducerLookaheadDays"]) == (12, 8)
    assert (out[2]["queueProducerLimit"], out[2]["sendIntervalSeconds"],
            out[2]["businessHoursStart"]) == (50, 10, 9)
    assert (out[3]["messagingStartDate"], out[3]["outboundSendStartDate"]) == ("2024-99-99", "")
    assert (out[4]["clientName"], out[4]["templateReminder"], out[4]["testPatientNameFilter"],
            out[4]["clientCode"]) == ("", "", "TESTE", "12.5")
    assert out[5]["error"] == "malformed_document" and out[5]["paused"] is None
    for i in (6, 7):
        assert out[i]["error"] is None and out[i]["paused"] is True
        assert out[i]["queueProducerLimit"] == 50
    assert out[8]["queueProducerLimit"] == 50 and out[8]["paused"] is True
