"""Ingest of the appointment view and the message queue into keyed snapshots.

Both inputs may hold exact repeated rows and keys with conflicting rows.
Ingest keeps one row per key, sends the rest to a quarantine table with a
reason, and never changes a value it keeps (apart from the outbox's flag
normalization, which preserves every flag comparison).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendaflow.sources.tables import APPOINTMENT_COLUMNS, OUTBOX_COLUMNS

NULL_ID = "null_id"
CONFLICTING = "conflicting_rows"


def _split_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct rows with ``_versions``: how many distinct rows share the key.

    The rows are hash-partitioned on the key once; de-duplication and the
    count reuse that partitioning.
    """
    distinct = df.repartition(*key).distinct()
    return distinct.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*key)))


def appointments_split(appointments: DataFrame) -> DataFrame:
    """Distinct appointment rows with ``reason``: NULL when kept, else why quarantined."""
    key = ["tenant_id", "appointment_id"]
    keyed = _split_by_key(appointments.filter(F.col("appointment_id").isNotNull()), key)
    keyed = keyed.select(*APPOINTMENT_COLUMNS, F.when(F.col("_versions") > 1, F.lit(CONFLICTING))
                         .alias("reason"))
    nulls = appointments.filter(F.col("appointment_id").isNull()).distinct().select(
        *APPOINTMENT_COLUMNS, F.lit(NULL_ID).alias("reason"))
    return keyed.unionByName(nulls)


def ingest_appointments(appointments: DataFrame) -> DataFrame:
    """One row per (tenant, appointment) that has exactly one distinct view row."""
    key = ["tenant_id", "appointment_id"]
    keyed = _split_by_key(appointments.filter(F.col("appointment_id").isNotNull()), key)
    return keyed.filter(F.col("_versions") == 1).select(*APPOINTMENT_COLUMNS)


def appointments_quarantine(appointments: DataFrame) -> DataFrame:
    """Rows with no id (``null_id``) and every row of a conflicting appointment."""
    return appointments_split(appointments).filter(F.col("reason").isNotNull())


def _normalize_outbox(df: DataFrame) -> DataFrame:
    exprs = {
        "sent_flag": F.upper(F.rtrim("sent_flag")),
        "reminded_flag": F.upper(F.rtrim("reminded_flag")),
        "message_type": F.rtrim("message_type"),
    }
    return df.select(*[exprs.get(c, F.col(c)).alias(c) for c in OUTBOX_COLUMNS])


def outbox_split(outbox: DataFrame) -> DataFrame:
    key = ["tenant_id", "message_id"]
    return _split_by_key(outbox, key).select(
        *OUTBOX_COLUMNS, F.when(F.col("_versions") > 1, F.lit(CONFLICTING)).alias("reason"))


def ingest_outbox(outbox: DataFrame) -> DataFrame:
    """One normalized row per (tenant, message) that has a single distinct row.

    Flags are upper-cased without trailing spaces, the message type loses
    trailing spaces; other columns are unchanged.
    """
    return _normalize_outbox(outbox_split(outbox).filter(F.col("reason").isNull()))


def outbox_quarantine(outbox: DataFrame) -> DataFrame:
    """Every distinct row of a message id that has conflicting rows."""
    return outbox_split(outbox).filter(F.col("reason").isNotNull())
