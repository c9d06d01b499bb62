"""Splits documents into shards of nearly equal size by histogram sort.

Documents are ordered by a key made of their text's hash and their id, so
equal texts lie together yet a large group of copies can still be split. The
key values that separate the shards are found by counting: exact bytes below
evenly spaced candidate boundaries first, then below finer candidates inside
the few intervals that hold a wanted boundary, until each boundary is near
enough. Only these counts reach the driver. Every document's shard then
follows from its own key, and one exchange puts the documents in place.

Null texts count as empty, a size of 1. Rows without a ``doc_id`` are placed
like others. Exact repeated rows share a key and so a shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.operators.ranking import rank_all
from agendaflow.sources.snapshots import written

SHARDS = 16
TOLERANCE = 0.001
KEY_BITS, STEP_BITS = 63, 9


def text_size() -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + F.lit(1)).cast("long")


def sort_key() -> Column:
    """40 bits of the text's hash, then 23 bits of the id's, as a number of 63 bits."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("text"), F.lit(""))), 24)
    return F.shiftleft(text, 23).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 41))


def boundaries(sized: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which the second and each later shard begins, for rows of (key, size).

    Each lies within ``tolerance`` of a shard's size from its exact place, or
    beside a single key that holds more than that. A round counts at most 512
    cells for each boundary still sought.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    near = tolerance * total / shards
    shift = KEY_BITS
    below = {0: 0}  # cells that hold a boundary, with the size of all keys before them
    sought = {i: (0, total * i / shards) for i in range(1, shards if total else 1)}
    found: dict[int, int] = {}
    while sought:
        inside = F.shiftright("key", shift).isin(*below)
        shift -= STEP_BITS
        counts = sized.filter(inside).groupBy(F.shiftright("key", shift).alias("cell")).agg(
            F.sum("size").alias("size")).orderBy("cell").collect()
        finer = {}
        for i, (parent, target) in list(sought.items()):
            before = below[parent]
            for cell, size in counts:
                if cell >> STEP_BITS == parent:
                    if before + size >= target:
                        break
                    before += size
            short, over = target - before, before + size - target
            if min(short, over) <= near or shift == 0:
                found[i] = (cell + (over < short)) << shift
                del sought[i]
            else:
                sought[i] = (cell, target)
                finer[cell] = before
        below = finer
    return [found[i] for i in sorted(found)]


def shard_of(key: Column, starts: list[int]) -> Column:
    """Number of shards that begin at or before a key."""
    return reduce(lambda n, start: n + (key >= F.lit(start)).cast("int"), starts, F.lit(0))


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id``, size, checksum, shard and the gapless place in the shard of every document.

    Places follow a fixed pseudo-random order, so that neighbours in a shard
    are not copies of each other.
    """
    sized = written(docs.select("doc_id", text_size().alias("size"), F.crc32(
        F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), sort_key().alias("key")))
    starts = boundaries(sized, shards, tolerance)
    placed = sized.withColumn("shard", shard_of(F.col("key"), starts))
    spread = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1024))
    order = [spread, F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return rank_all(placed, ["shard"], order, [spread], "slot").withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> None:
    """Writes all columns of ``docs`` to the new ``folder``, one ``shard=<n>`` folder for each shard.

    The texts move in a single exchange. Each shard is written by several tasks
    where Spark finds it too large for one.
    """
    starts = boundaries(written(docs.select(text_size().alias("size"), sort_key().alias("key"))), shards, tolerance)
    docs.withColumn("shard", shard_of(sort_key(), starts)).hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each row of a folder's ``documents`` table lies when its bytes are split evenly."""
    placed = sharded(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
