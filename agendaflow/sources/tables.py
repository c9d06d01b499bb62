"""Declared schemas of the input tables and a reader that never infers them.

Timestamps without zone are clinic wall-clock time (``TIMESTAMP_NTZ``);
``TIMESTAMP`` columns are UTC instants reported by external systems.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_APPOINTMENT_COLUMNS = (
    "patient_name string, landline string, mobile string, appointment_ts timestamp_ntz, "
    "time_text string, blocked_flag string, fixed_time_flag string, company_id bigint, "
    "company_name string, unit_address string, patient_id bigint, visit_id bigint, "
    "professional string, procedure_name string, specialty string"
)

_DDL = {
    "companies": "company_id bigint, company_name string",
    "appointments": "tenant_id bigint, appointment_id bigint, " + _APPOINTMENT_COLUMNS,
    "outbox": (
        "tenant_id bigint, message_id bigint, appointment_id bigint, message_type string, "
        "sent_flag string, reminded_flag string, has_error boolean, phone string, "
        "queued_name string, queued_at timestamp_ntz, company_id bigint, patient_id bigint, "
        "visit_id bigint, professional string, procedure_name string"
    ),
    "appointment_status": (
        "tenant_id bigint, appointment_id bigint, unit_id bigint, notified_flag string"
    ),
    "ticket_responses": (
        "tenant_id bigint, number string, fetched_at timestamp, http_ok boolean, body string"
    ),
    "outcomes": (
        "tenant_id bigint, message_id bigint, stage string, ok boolean, error string, "
        "payload string, sent_at timestamp"
    ),
    "raw_settings": "tenant_id bigint, document string",
    "settings_requests": (
        "tenant_id bigint, seq bigint, section string, payload string, updated_at timestamp, "
        "updated_by string, request_id string"
    ),
    "change_log_lines": "tenant_id bigint, line_no bigint, line string",
    "notices": "tenant_id bigint, notice_id bigint, kind string, ts timestamp_ntz",
    "bookings": (
        "tenant_id bigint, booking_id bigint, appointment_id bigint, changed_at timestamp_ntz, "
        + _APPOINTMENT_COLUMNS
    ),
}

_TYPES = {"bigint": LongType(), "string": StringType(), "boolean": BooleanType(),
          "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType()}


def _schema(ddl: str) -> StructType:
    # Column lists above are plain "name type" pairs; building the StructType
    # here keeps the module importable on executors without a Spark context.
    fields = [part.strip().split() for part in ddl.split(",")]
    return StructType([StructField(name, _TYPES[kind]) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

APPOINTMENT_COLUMNS = SCHEMAS["appointments"].fieldNames()
OUTBOX_COLUMNS = SCHEMAS["outbox"].fieldNames()


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class TableSource:
    """Lazy accessor for the tables of one dataset folder.

    Each attribute reads its table on first use, so a job only scans the
    tables it touches, and Catalyst prunes columns per query.
    """

    def __init__(self, spark: SparkSession, base_dir: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(replaced or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
