"""Jobs over tenant settings, change requests and the settings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators import audit as A
from agendaflow.operators import requests as R
from agendaflow.operators import settings as S
from agendaflow.plans.common import DEFAULT_AS_OF, Run


def normalize_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tenant's stored document as the 30 typed settings fields, or a malformed flag."""
    return Run(spark, source_dir).settings


def malformed_tenants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenants whose settings document cannot be read; their delivery cycles stop."""
    return Run(spark, source_dir).settings.filter(F.col("error").isNotNull()).select(
        "tenant_id", "error")


def nest_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settings shown as the seven admin sections, one struct column per section."""
    s = Run(spark, source_dir).settings
    return s.select("tenant_id", *[
        F.struct(*[F.col(f.name).alias(f.section_key) for f in S.SECTION_FIELDS[sec]]).alias(sec)
        for sec in S.SECTIONS])


def tenant_mode_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet view: tenants per settings status and pause, test-mode and producer flags."""
    run = Run(spark, source_dir)
    t = run.tables
    tenants = t.raw_settings.select("tenant_id").unionByName(t.outbox.select("tenant_id")).distinct()
    cfg = S.tenant_settings(tenants, run.settings)
    status = (F.when(F.col("settings_error").isNotNull(), F.lit("malformed"))
              .when(~F.col("settings_stored"), F.lit("missing")).otherwise(F.lit("stored")))
    return cfg.groupBy(status.alias("status"), "paused", "testModeEnabled",
                       "queueProducerEnabled").agg(F.count(F.lit(1)).alias("tenants"))


def validate_settings_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every broken validation rule of each section request, with field and code."""
    return R.validation_errors(Run(spark, source_dir).tables.settings_requests)


def flatten_section_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat field patch each request would apply, values as compact JSON."""
    return R.flat_patches(Run(spark, source_dir).tables.settings_requests)


def settings_request_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each request is accepted, or why it is rejected."""
    run = Run(spark, source_dir)
    return R.request_status(run.tables.settings_requests, run.settings).select(
        "tenant_id", "seq", "request_id", "section", "status", "errors")


def _request_tenants(run: Run) -> DataFrame:
    t = run.tables
    return t.raw_settings.select("tenant_id").unionByName(
        t.settings_requests.select("tenant_id")).distinct()


def apply_settings_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tenant's settings after its accepted requests, applied in order."""
    run = Run(spark, source_dir)
    return R.apply_requests(run.tables.settings_requests, run.settings, _request_tenants(run))


def settings_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change-log event each accepted request appends, with its field changes."""
    run = Run(spark, source_dir)
    return R.change_events(run.tables.settings_requests, run.settings, _request_tenants(run))


def settings_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored settings keys that differ from the effective normalized settings."""
    run = Run(spark, source_dir)
    return R.settings_drift(run.tables.raw_settings, run.settings)


def ingest_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tenant's settings history as ordered events."""
    return A.read_change_log(Run(spark, source_dir).tables.change_log_lines).drop("is_object")


def history_page(spark: SparkSession, source_dir: str, limit=A.DEFAULT_PAGE,
                 offset=0) -> DataFrame:
    """A newest-first page of each tenant's settings history."""
    events = A.read_change_log(Run(spark, source_dir).tables.change_log_lines)
    return A.history_page(events, limit, offset)


def history_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable settings-history events per tenant."""
    lines = Run(spark, source_dir).tables.change_log_lines
    return A.history_total(lines, A.read_change_log(lines, numbered=False))


def settings_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settings version and last editor per tenant, derived from the change log."""
    t = Run(spark, source_dir).tables
    tenants = t.raw_settings.select("tenant_id").unionByName(
        t.change_log_lines.select("tenant_id")).distinct()
    return A.settings_version(tenants, A.read_change_log(t.change_log_lines, numbered=False))


def token_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """History events that store the provider token in clear text (path and length only)."""
    return A.token_exposures(A.read_change_log(Run(spark, source_dir).tables.change_log_lines))


def _reverted(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run(spark, source_dir)
    t = run.tables
    tenants = t.change_log_lines.select("tenant_id").distinct()
    current = S.tenant_settings(tenants, run.settings)
    return A.revert_last_change(A.read_change_log(t.change_log_lines, numbered=False), current, tenants)


def revert_last_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant, the rollback of its newest logged change and the event it appends."""
    return _reverted(spark, source_dir).select(
        "tenant_id", "error", "section", "reverted_request_id", "changes", "changed_fields")


def append_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next change log: the stored lines and one more for each accepted settings request."""
    lines = Run(spark, source_dir).tables.change_log_lines
    return A.append_events(lines, settings_change_events(spark, source_dir))


def append_rollbacks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, editor: str = "admin") -> DataFrame:
    """The next change log once each tenant's newest change is undone at ``as_of`` by ``editor``."""
    lines = Run(spark, source_dir).tables.change_log_lines
    return A.append_rollbacks(lines, _reverted(spark, source_dir), F.lit(str(as_of)).cast("timestamp"), editor)


def settings_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each field's logged values over time, with the changes that were never logged."""
    return A.settings_timeline(A.read_change_log(Run(spark, source_dir).tables.change_log_lines))
