"""Queue tables stored by tenant and block of message ids, where a merge writes only what it changes.

Each merge adds a folder with new versions of the partitions that it touches.
Readers take the newest version of every partition, so all other files stay as
they are, and a merge that fails leaves nothing that is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators import delivery as D
from agendaflow.streaming import state as ST

PARTITION = ["tenant_id", "block"]
MESSAGES = 100_000  # ids of one block


def blocked(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", F.floor(F.col("message_id") / MESSAGES).cast("long"))


def write(spark: SparkSession, root: str, batch_id: int, rows: DataFrame) -> None:
    """Adds ``rows`` as the partitions of ``batch_id``, unless that batch is there."""
    if batch_id not in ST.committed_batches(spark, root):
        rows.repartition(*PARTITION).write.mode("overwrite").partitionBy(*PARTITION).parquet(
            os.path.join(root, f"batch={batch_id}"))


def every(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of all batches, with ``batch`` and ``block``; filters on partitions leave their files unread."""
    schema = f"{schema}, batch int, tenant_id long, block long"
    paths = [os.path.join(root, f"batch={i}") for i in ST.committed_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version of every partition."""
    rows = every(spark, root, schema)
    newest = rows.groupBy(*PARTITION).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [*PARTITION, "batch"], "left_semi").drop("batch")


OUTCOME = "message_id long, stage string, ok boolean, sent_at timestamp"


def merge_outcomes(spark: SparkSession, root: str, batch_id: int, outbox: DataFrame, outcomes: DataFrame) -> None:
    """Merges a batch of delivery outcomes into the queue kept under ``root``.

    ``outbox`` is the queue before any outcome. All outcomes are kept, and each
    touched partition is made from all of its own, so late and repeated ones
    give the same queue as in any other order.
    """
    log, table = os.path.join(root, "outcomes"), os.path.join(root, "outbox")
    write(spark, log, batch_id, blocked(outcomes.select("tenant_id", *[part.split()[0] for part in OUTCOME.split(", ")])))
    seen = every(spark, log, OUTCOME)
    touched = seen.filter(F.col("batch") == batch_id).select(*PARTITION).distinct()
    write(spark, table, batch_id, D.apply_outcomes(blocked(outbox).join(touched, PARTITION, "left_semi"),
                                                   seen.join(touched, PARTITION, "left_semi")))


def merged_outbox(spark: SparkSession, root: str, outbox: DataFrame) -> DataFrame:
    """The queue with all outcomes merged so far; partitions without any come from ``outbox``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in outbox.schema if f.name != "tenant_id")
    changed = current(spark, os.path.join(root, "outbox"), columns)
    rest = blocked(outbox).join(changed.select(*PARTITION).distinct(), PARTITION, "left_anti")
    return rest.select(*outbox.columns).unionByName(changed.select(*outbox.columns))
