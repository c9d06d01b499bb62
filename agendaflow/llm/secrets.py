"""Finds credentials in every version of a collection, scanning each text once.

A ledger lists which texts were scanned under which version of the rules, by
the SHA-256 digest of their content, with what was found. A run digests all
versions it is given, scans only texts that the ledger lacks under the current
rules, and joins the findings of all texts back to every path that holds them.
Copies, renamed files and unchanged versions so cost a digest, not a scan.

Null texts count as empty. Rows without a path and repeated rows are reported
like others. An empty table gives an empty report and ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.llm.matches import matches
from agendaflow.sources.snapshots import written

RULE_VERSION = "1"
ASSIGN, ACCESS, HEX = "assign", "access", "hex"
KINDS = (ASSIGN, ACCESS, HEX)
# Runs shorter than their rule allows are no findings; for these two, searching for
# long runs only gives the same findings.
_ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_LEAST_ASSIGNED = 8
_PATTERNS = {ASSIGN: _ASSIGNED, ACCESS: r"AKIA[A-Z0-9]{12,}", HEX: r"[0-9a-f]{32,}"}
_SPANS = "array<struct<start:int,kind:int,end:int>>"
LEDGER = f"blob binary, rule_version string, spans {_SPANS}"


def _spans(text: Column, kind: str) -> Column:
    """Start and end of each finding of a kind, in code points."""
    pattern = _PATTERNS[kind]
    value = matches(text, pattern, 2) if kind == ASSIGN else matches(text, pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches(text, pattern).alias("found"),
                         value.alias("value"))

    def following(state, part):
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        new = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        right = F.length(part["value"]) >= (_LEAST_ASSIGNED if kind == ASSIGN else 1)
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(right, F.array_append(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, following)["spans"]).otherwise(
        F.array().cast(_SPANS))


def found_spans(text: Column) -> Column:
    """Findings of all kinds by start, then kind."""
    return F.array_sort(F.concat(*[_spans(text, kind) for kind in KINDS]))


def _versions(versions: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return versions.select("path", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))


def scanned(versions: DataFrame, ledger: DataFrame | None = None, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger entries (blob, rule_version, spans) for the texts of ``versions`` that ``ledger`` lacks.

    One path stands for all that hold a text, so only its text moves.
    """
    held = _versions(versions)
    unseen = held.groupBy("blob").agg(F.min("path").alias("path"))
    if ledger is not None:
        unseen = unseen.join(ledger.filter(F.col("rule_version") == rule_version), "blob", "left_anti")
    first = unseen.select(F.col("blob").alias("of"), F.col("path").alias("at"))
    texts = held.join(first, (F.col("blob") == F.col("of")) & F.col("path").eqNullSafe(F.col("at")), "left_semi")
    entries = texts.select("blob", found_spans(F.col("text")).alias("spans"))
    return entries.dropDuplicates(["blob"]).select("blob", F.lit(rule_version).alias("rule_version"), "spans")


def reported(versions: DataFrame, ledger: DataFrame, rule_version: str = RULE_VERSION) -> DataFrame:
    """Every path of ``versions`` with the findings of its text."""
    known = ledger.filter(F.col("rule_version") == rule_version).select("blob", "spans")
    return _versions(versions).select("path", "blob").join(known, "blob").select("path", "blob", "spans")


def reported_with_ledger(versions: DataFrame, folder: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """The report of ``versions``, with a ledger that stays in ``folder`` from one run to the next.

    Only texts that no run has scanned under these rules are scanned and added.
    """
    spark = versions.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    ledger = None
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        ledger = spark.read.schema(LEDGER).parquet(folder)
    scanned(versions, ledger, rule_version).write.mode("append").parquet(folder)
    return reported(versions, spark.read.schema(LEDGER).parquet(folder), rule_version)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(spans: str, kind: str) -> Column:
    """How many findings are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each row of a folder's ``documents`` table."""
    versions = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").alias("path"), "text")
    report = reported(versions, written(scanned(versions)))
    counts = [_number("spans", kind).alias(f"n_{kind}") for kind in KINDS]
    return report.select(F.col("path").alias("doc_id"), *counts, F.sha2(_listed(F.col("spans")), 256).alias(
        "base_sha256"), _listed(F.col("spans")).alias("spans"))
