"""Counts the tokens of every document in flat token files.

Such a file holds nothing but token ids of a fixed width, each document closed
by an end id, without an index. Files are read in blocks, in parallel, and
each block is searched for end ids as one array. A document may begin many
blocks before it ends, so a running maximum over the blocks of a file carries
the last end seen into the next block, and a running sum numbers the documents.

Documents may be empty. Ids after the last end belong to an unfinished document
with ``ended`` false. Empty files and folders give no documents. A last id cut
short is an error. Executors open the files themselves, in any store that
``pyarrow.fs`` reads.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendaflow.sources.snapshots import written

BLOCK_BYTES = 4 << 20


def read_range(path: str, start: int, size: int) -> bytes:
    """Bytes of a file in any store; a path without a scheme is local."""
    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Byte ranges (path, at, size) that cover ``files`` (path, length)."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    return files.filter("length > 0").select("path", "length", F.explode(starts).alias("at")).select(
        "path", "at", F.least(F.col("length") - F.col("at"), F.lit(block_bytes)).alias("size"))


def document_lengths(files: DataFrame, end_id: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``number`` (from 0), ``start``, ``n_tokens`` and ``ended`` of each document in ``files``."""
    kind = np.dtype(f"<u{token_bytes}")

    def searched(batches):
        for batch in batches:
            found = []
            for path, at, size in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "size")), strict=True):
                ids = np.frombuffer(read_range(path, at, size), kind)
                found.append(np.flatnonzero(ids == end_id) + at // token_bytes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             names=["path", "at", "size", "ends"])

    ranges = blocks(files, block_bytes - block_bytes % token_bytes)
    ends = written(ranges.repartition("path", "at").mapInArrow(
        searched, "path string, at long, size long, ends array<long>"))
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("path").orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    # One task goes over all blocks of a file, but only over a count and a position of each.
    sums = ends.select("path", "at", F.array_max("ends").alias("newest"), F.size("ends").alias("closed"))
    carried = sums.select(
        "path", "at", F.coalesce(F.max("newest").over(earlier), F.lit(-1).cast("long")).alias("before"),
        F.coalesce(F.sum("closed").over(earlier), F.lit(0).cast("long")).alias("number"),
        (F.count(F.lit(1)).over(later) == 0).alias("last"))
    stitched = ends.hint("merge").join(carried, ["path", "at"])
    stop = ((F.col("at") + F.col("size")) / token_bytes).cast("long")
    previous = F.concat(F.array("before"), F.col("ends"))
    open_end = F.when(F.col("last") & (F.element_at(previous, -1) + 1 < stop), F.array(stop)).otherwise(
        F.array().cast("array<long>"))
    closed = F.size("ends")
    documents = stitched.select("path", "number", closed.alias("closed"), previous.alias("previous"), F.posexplode(
        F.concat("ends", open_end)).alias("i", "end"))
    start = F.element_at("previous", F.col("i") + 1) + 1
    return documents.select("path", (F.col("number") + F.col("i")).alias("number"), start.alias("start"),
                            (F.col("end") - start).alias("n_tokens"), (F.col("i") < F.col("closed")).alias("ended"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and length of the files in a folder; their content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")
