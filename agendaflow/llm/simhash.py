"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is 1 if it is set in over half the hashes of
a text's word shingles. Two fingerprints are linked if at most ``distance``
bits differ. Then one half of them differs by at most ``distance // 2`` bits.
So a table for each half holds all distinct fingerprints by that half, each
fingerprint looks up all values within that small Hamming ball, and the pairs
found are checked on all 64 bits. Linked fingerprints form groups.

Null texts and texts without words have fingerprint zero and are linked like
any other. Rows that share a ``doc_id`` are fingerprinted one by one. Rows without a
``doc_id`` get a fingerprint but no group. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agendaflow.llm.components import components
from agendaflow.llm.words import small_batches, texts
from agendaflow.sources.snapshots import written

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
SEGMENTS, SEGMENT_BITS = 2, 32
VOTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text in UTF-8; A-Z count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, VOTED_AT_ONCE):
        part = hashes[at:at + VOTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, as a signed 64-bit integer."""
    def hashed(batches):
        for batch in small_batches(batches, "text"):
            found = np.array([fingerprint(text, shingle_words) for text in texts(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _segment(number: int) -> Column:
    return F.shiftrightunsigned("fingerprint", number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _ball(value: Column, radius: int) -> Column:
    """``value`` and all values made by setting up to ``radius`` of its bits that are 0, or,
    for more than one, by changing that many bits."""
    flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), r)]
    changed = F.transform(F.array(*[F.lit(flip).cast("long") for flip in flips]), lambda flip: value.bitwiseXOR(flip))
    # Of two values one bit apart, the one with a 0 there finds the other.
    return F.filter(changed, lambda other: other >= value) if radius == 1 else changed


def links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of ``node`` whose fingerprints differ by at most ``distance`` bits.

    ``nodes`` has one row (fingerprint, node) for each distinct fingerprint.
    """
    radius = distance // SEGMENTS
    table = nodes.select(F.col("fingerprint").alias("other"), F.col("node").alias("b"), F.posexplode(
        F.array(*[_segment(i) for i in range(SEGMENTS)])).alias("segment", "value"))
    balls = F.array(*[_ball(_segment(i), radius) for i in range(SEGMENTS)])
    probes = nodes.select("fingerprint", F.col("node").alias("a"), F.posexplode(balls).alias("segment", "ball")).select(
        "fingerprint", "a", "segment", F.explode("ball").alias("value"))
    different = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return probes.join(table, ["segment", "value"]).filter(different.between(1, distance)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Every row's fingerprint and ``component_id``, the smallest ``doc_id`` of its group."""
    hashed = written(fingerprints(docs, shingle_words))
    nodes = written(hashed.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(links(nodes, distance))
    grouped = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(grouped, "fingerprint", "left").select("doc_id", "fingerprint", F.when(
        F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest ``doc_id``.

    Groups are made of rows by their texts alone, so rows that share a
    ``doc_id`` or have none are compared like others. A row without a
    ``doc_id`` stays only if its group has no row with one.
    """
    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text, shingle_words) for text in texts(column)], np.uint64).view(np.int64))

    # Written, so that every later step sees the same row numbers.
    rows = written(docs.select(F.struct(*docs.columns).alias("doc"), hashed("text").alias("fingerprint"),
                               F.monotonically_increasing_id().alias("row")))
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "fingerprint", F.xxhash64("doc"), "row")
    nodes = written(rows.groupBy("fingerprint").agg(F.min(order).alias("first")).withColumn("node", F.col("fingerprint")))
    groups = components(links(nodes, distance))
    kept = nodes.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(
        F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of each row of a folder's ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, F.lit("0")).alias("fingerprint"),
                        "component_id")
