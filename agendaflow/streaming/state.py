"""Versioned snapshot tables written by streaming micro-batches.

Each micro-batch writes a complete new snapshot to ``<root>/batch=<id>``
and Spark's ``_SUCCESS`` marker commits it. A batch that is replayed after
a restart finds its snapshot committed and skips the write, so every batch
is applied exactly once, and readers always take the newest committed
snapshot. Snapshots that the same run wrote and has since replaced are removed.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.sources.snapshots import shared_folder


# Snapshots written by this process, by table folder, oldest first.
_own: dict[str, list[str]] = {}


def job_root(spark: SparkSession, job: str, source_dir: str, **parameters) -> str:
    """State folder of one streaming job over one source folder, with the parameters that its result depends on."""
    said = "\n".join([source_dir, *(f"{name}={parameters[name]}" for name in sorted(parameters))])
    digest = hashlib.sha1(said.encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "agendaflow", job, digest)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed snapshots under ``root``, ascending."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The newest committed snapshot, or None before the first batch."""
    ids = committed_batches(spark, root)
    if not ids:
        return None
    return spark.read.schema(schema).parquet(os.path.join(root, f"batch={ids[-1]}"))


def append(spark: SparkSession, root: str, batch_id: int, rows: DataFrame) -> None:
    """Adds the rows of ``batch_id`` to those of the batches before, unless they are there."""
    if batch_id not in committed_batches(spark, root):
        rows.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))


def appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows added under ``root``."""
    batches = [os.path.join(root, f"batch={i}") for i in committed_batches(spark, root)]
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


def commit(spark: SparkSession, root: str, batch_id: int, snapshot: DataFrame) -> None:
    """Writes the snapshot of ``batch_id`` unless that batch is already committed.

    The one before stays, for a batch that is run again and for readers.
    """
    if batch_id in committed_batches(spark, root):
        return
    path = os.path.join(root, f"batch={batch_id}")
    snapshot.write.mode("overwrite").parquet(path)
    own = _own.setdefault(root, [])
    own.append(path)
    while len(own) > 2:
        fs, old = _fs(spark, own.pop(0))
        fs.delete(old, True)


def with_heartbeat(feed: DataFrame) -> DataFrame:
    """``feed`` with a row of nulls each second, so that batches run while nothing arrives."""
    beats = feed.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return feed.unionByName(beats.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in feed.schema]))


def run_live(stream: DataFrame, process, checkpoint: str, seconds: float, batches: int | None = None) -> None:
    """Runs a stream with a batch every ``seconds``, for so many batches, or until it is stopped from outside."""
    done = []

    def counted(batch: DataFrame, batch_id: int) -> None:
        if batches is None or len(done) < batches:
            process(batch, batch_id)
            done.append(batch_id)

    query = (stream.writeStream.foreachBatch(counted).option("checkpointLocation", checkpoint)
             .trigger(processingTime=f"{seconds} seconds").start())
    try:
        while query.isActive and (batches is None or len(done) < batches):
            time.sleep(0.2)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()


def run_available_now(stream: DataFrame, process, checkpoint: str) -> None:
    """Runs a stream over everything available now, one ``process(batch_df, batch_id)`` per batch."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
