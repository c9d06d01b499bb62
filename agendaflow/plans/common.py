"""Shared run context of the jobs: session settings, tables, tenant settings, clock."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from agendaflow.operators.settings import normalize_settings
from agendaflow.sources.tables import TableSource

# Instant used when a job is given none: a fixed local wall-clock time keeps
# reruns reproducible. Pass ``as_of`` explicitly for live runs.
DEFAULT_AS_OF = "2026-04-15 10:30:00"


def prepare_session(spark: SparkSession) -> None:
    """Session options the jobs rely on.

    JSON objects with a repeated key keep the last value, as JavaScript's
    ``JSON.parse`` does, instead of being rejected.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


class Run:
    """Tables and derived inputs of one job run."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF):
        prepare_session(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.tables = TableSource(spark, source_dir)

    @cached_property
    def settings(self) -> DataFrame:
        """Typed settings of every tenant with a stored document."""
        return normalize_settings(self.tables.raw_settings)

    def replaced(self, **tables: DataFrame) -> Run:
        """The same run over other versions of some tables."""
        other = Run(self.spark, self.source_dir, self.as_of)
        other.tables = TableSource(self.spark, self.source_dir, tables)
        return other

    def queue(self, settings_override: dict | None = None, days: tuple[int, int | None] | None = None) -> DataFrame:
        """Queue rows with their appointments; ``days`` limits those to first and last day after the run's."""
        from agendaflow.operators.queue import queue_frame

        t = self.tables
        return queue_frame(t.outbox, t.appointments, t.appointment_status, t.companies,
                           self.settings, self.as_of, settings_override, days)
