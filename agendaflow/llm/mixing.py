"""Mixes sources to target weights by thresholds on a hash of each document.

A source's target is its share of the words wanted in all, by weight, but at
most ``most_repeats`` times what the source has; what it cannot take goes to
the others by weight. Documents carry a fixed hash. A source takes every
document as often as its target allows in full, and once more those whose hash
lies below a threshold. The threshold is found without sorting: words are
summed by source and leading bits of the hash, and only the one interval that
the target falls into is summed again by finer bits. Thresholds of a smaller
target lie below those of a larger one, so a smaller mix is part of it.

Null texts have no words. Documents without a source form a source of their
own, last in order. Exact repeated rows share a hash: all or none of them are
taken once more. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendaflow.llm.words import WORD
from agendaflow.sources.snapshots import written

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
HASH_BITS, STEP_BITS = 48, 12


def document_hash() -> Column:
    """48 pseudo-random bits of a document's id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Source, its size and its target, from rows of (source, size).

    Sources that reach their limit are those with the least room for their
    weight. With sources in that order, the first one that the rest of the
    words, dealt by weight, does not fill sets the share for all after it.
    One row for each source is all that is ordered.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight)
    limit = F.col("source_size") * float(most_repeats)
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    wanted = F.sum("source_size").over(whole) * float(total_share)
    share = (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = weighed.withColumn("limit", limit).withColumn("share", share)
    # The share rises up to the first source that it does not fill, and would fall after it.
    final = F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(whole)
    return shared.withColumn("final", final).select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``copies`` that every document of a source gets and the ``threshold`` below which one more is taken.

    ``sizes`` has (source, size, hash). Each pass sums only the interval of
    each source that its target falls into.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    state = targets.withColumn("copies", F.floor(F.col("target") / size)).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("missing"),
        F.lit(0).cast("long").alias("interval"))
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        known = written(state)
        cell = F.shiftright("hash", shift)
        inside = sizes.alias("d").join(known.select(F.col("source").alias("of"), "interval"), F.col(
            "source").eqNullSafe(F.col("of")) & (F.shiftright("hash", shift + STEP_BITS) == F.col("interval")))
        sums = inside.groupBy("of", cell.alias("cell")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("cell"))
        # The last interval that still fits whole, then the one after it is looked into.
        begun = sums.withColumn("upto", upto).join(known.select(F.col("source").alias("s"), "missing"), F.col(
            "of").eqNullSafe(F.col("s"))).groupBy("of").agg(
            F.max(F.when(F.col("upto") <= F.col("missing"), F.col("upto"))).alias("taken"),
            F.min(F.when(F.col("upto") > F.col("missing"), F.struct("cell", "words"))).alias("next"))
        state = known.join(begun, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("missing") - F.coalesce(F.col("taken"), F.lit(0))).alias("missing"),
            F.coalesce(F.col("next.cell"), F.shiftleft(F.col("interval") + 1, STEP_BITS)).alias("interval"),
            F.col("next.words").alias("words"))
    nearer = F.coalesce(F.col("missing") * 2 > F.col("words"), F.lit(False)).cast("long")
    return written(state.select("source", "source_size", "target", "copies",
                                (F.col("interval") + nearer).alias("threshold")))


def with_copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Adds ``copies``, how often the mix takes each document, and its source's size and target.

    ``docs`` has (source, hash) beside any other columns.
    """
    per_source = thresholds.select(
        F.col("source").alias("_source"), F.col("copies").alias("_copies"), F.col("threshold").alias("_threshold"),
        "source_size", "target")
    return docs.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "copies", F.col("_copies") + (F.col("hash") < F.col("_threshold")).cast("long")).drop(
        "_source", "_copies", "_threshold")


def repeated_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                       most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its own columns."""
    columns = [F.col(f"doc.{c}").alias(c) for c in docs.columns]
    sizes = written(docs.select("source", word_count().alias("size"), document_hash().alias("hash")))
    thresholds = source_thresholds(sizes, source_targets(sizes, weights, total_share, most_repeats))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "source", document_hash().alias("hash"))
    taken = with_copies(whole, thresholds).filter("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*columns)


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
          most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``doc_id``, source, size, and how often each document of ``docs`` is taken."""
    sizes = written(docs.select("doc_id", "source", word_count().alias("size"), document_hash().alias("hash")))
    return with_copies(sizes, source_thresholds(sizes, source_targets(sizes, weights, total_share, most_repeats)))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of each row of a folder's ``documents`` table."""
    mix = mixed(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
