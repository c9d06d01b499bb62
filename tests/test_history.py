"""Settings history on small hand-written documents, requests and log lines (all made up)."""

import datetime

import pytest
from pyspark.sql import functions as F

from agendaflow.functions import jsonvals as J
from agendaflow.operators import settings as S
from agendaflow.plans.common import prepare_session
from agendaflow.sources.snapshots import written

REQUEST = ("tenant_id bigint, seq bigint, section string, payload string, updated_at timestamp, "
           "updated_by string, request_id string")
AT = datetime.datetime(2026, 4, 15, 13, 30, 0, 123456, tzinfo=datetime.timezone.utc)


@pytest.fixture
def tables(spark):
    prepare_session(spark)

    def make(documents, requests=(), lines=()):
        raw = spark.createDataFrame(documents, "tenant_id bigint, document string")
        return (raw, S.normalize_settings(raw), spark.createDataFrame(list(requests), REQUEST),
                spark.createDataFrame(list(lines), "tenant_id bigint, line_no bigint, line string"))

    return make


def test_instant_text_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(AT,)], "at timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(J.instant_text(F.col("at"))).first()[0] == "2026-04-15T13:30:00.123Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
