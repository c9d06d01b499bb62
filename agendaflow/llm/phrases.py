"""Finds fixed phrases of two to four words in each language of a collection.

The texts form a weighted De Bruijn graph. Its nodes are three consecutive words
of a piece, text between punctuation marks or line ends, and every fourth word
adds to the edge from the words before it to the words after the first.

1. Each word gives one entry, itself and up to three words after it. Four words
   are an edge; fewer stand at the end of a piece, where no edge begins.
2. A shorter phrase is counted by the flow out of its node: all edges that begin
   with it, and the ends of pieces that do. So one exchange serves all lengths.
3. Edges between nodes with one way in and one way out are compacted into paths,
   which give a four-word phrase the whole expression that it is part of.

Entries travel in packs, sorted by bucket, and all that begin with the same two
words share a bucket. Pairs that hold a large share of all entries in a sample
are spread over many buckets, whose sums are then added up; the sample changes
where entries are counted, not how many.

A phrase's score compares its count to those of its parts, at the weakest cut.
Null and empty texts hold no words. Texts without a language count as ``und``.
Repeated rows count each time. An empty table gives no phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendaflow.llm.repeats import RunHashes
from agendaflow.llm.words import small_batches, texts
from agendaflow.sources.snapshots import written

LONGEST = 4
MIN_COUNT = 30
REPORTED = 2000
CONTAINED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACE, LINE = b" \n"
# Lower case, one kind of space, and a line end for whatever separates pieces.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))
SAMPLED_SHARE = 0.02
CROWDED = 2000  # a pair with more than one in so many entries is spread over buckets
LEAST_BUCKETS = 4096  # packs of a batch; more only where more groups than that are added up
PACKS = "lang string, bucket int, phrases string, counts array<int>"


class Entries:
    """For every word of some texts, the run of up to four words that begins with it."""

    def __init__(self, folded: bytes):
        raw = np.frombuffer(b"\n" + folded + b"\n", np.uint8)
        inside = (raw != SPACE) & (raw != LINE)
        piece = np.cumsum(raw == LINE)[1:][inside[1:] & ~inside[:-1]]
        # Words with a single space after each.
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        self.data = np.where(inside, raw, SPACE)[kept]
        self.ends = np.flatnonzero(self.data == SPACE)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])[:len(self.ends)]
        self.last = np.searchsorted(piece, piece, "right") - 1
        self.hashes = RunHashes(self.data.astype(np.uint64))

    def end(self, words: int) -> np.ndarray:
        """Where the entries' first ``words`` words end, or the piece, if that is sooner."""
        return self.ends[np.minimum(np.arange(len(self.ends)) + words - 1, self.last)]

    def pairs(self) -> np.ndarray:
        return _spread(self.hashes.of(self.starts, self.end(2)))

    def packs(self, buckets: int, crowded: np.ndarray):
        """The bucket, phrases and counts of each pack."""
        end, pairs = self.end(LONGEST), self.pairs()
        first, second = (self.hashes.of(self.starts, end, which) for which in (0, 1))
        bucket = (pairs % np.uint64(buckets)).astype(np.int64)
        spread = np.isin(pairs, crowded)
        bucket[spread] = buckets + (_spread(first[spread]) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((first, bucket))
        changes = [np.diff(key[order]) != 0 for key in (bucket, first, second)]
        new = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes)]))
        counts = np.diff(np.append(new, len(order))).astype(np.int32)
        chosen = order[new]
        lengths = end[chosen] - self.starts[chosen] + 1  # with the space after it
        stops = np.cumsum(lengths)
        data = self.data[np.arange(stops[-1]) + np.repeat(self.starts[chosen] - stops + lengths, lengths)]
        data[stops - 1] = LINE
        packs = np.concatenate([[0], np.flatnonzero(np.diff(bucket[chosen])) + 1, [len(chosen)]])
        offsets = np.concatenate([[0], stops])[packs].astype(np.int32)
        return (pa.array(bucket[chosen][packs[:-1]].astype(np.int32)),
                pa.StringArray.from_buffers(len(packs) - 1, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())),
                pa.ListArray.from_arrays(pa.array(packs.astype(np.int32)), pa.array(counts)))


def _spread(values: np.ndarray) -> np.ndarray:
    """Hashes whose low bits depend on all of theirs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _entries(batches):
    """Language and entries of the texts of each batch."""
    for batch in small_batches(batches, "text"):
        by_language: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text")), strict=True):
            by_language.setdefault(lang, []).append(text.translate(FOLD))
        for lang, folded in by_language.items():
            entries = Entries(b"\n".join(folded))
            if len(entries.ends):
                yield lang, entries


def crowded_pairs(docs: DataFrame) -> np.ndarray:
    """Hashes of the word pairs that begin more than one in ``CROWDED`` entries of a sample; as many at most."""
    def counted(batches):
        for _, entries in _entries(batches):
            pairs, counts = np.unique(entries.pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])

    pairs = written(docs.sample(SAMPLED_SHARE, seed=1).mapInArrow(counted, "pair long, n long"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    large = pairs.groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") * CROWDED > total).collect()
    return np.array([row.pair for row in large], np.int64).view(np.uint64)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases found ``min_count`` times or more, and (lang, n) of all words."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, crowded = 4 * tasks, crowded_pairs(docs)
    buckets = groups * -(-LEAST_BUCKETS // groups)

    def packed(batches):
        for lang, entries in _entries(batches):
            bucket, phrases, counts = entries.packs(buckets, crowded)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket)), bucket, phrases, counts],
                                             names=[part.split()[0] for part in PACKS.split(", ")])

    group = F.col("bucket") % groups + F.when(F.col("bucket") >= buckets, groups).otherwise(0)
    packs = docs.mapInArrow(packed, PACKS).withColumn("group", group).repartition(tasks, "group")
    entries = packs.select("lang", "group", F.inline(F.arrays_zip(
        F.split("phrases", "\n").alias("entry"), F.col("counts").alias("n")))).filter("n IS NOT NULL")
    begins = F.array_distinct(F.array("entry", *[F.substring_index("entry", " ", k) for k in range(1, LONGEST)]))
    flows = entries.select("lang", "group", "n", F.explode(begins).alias("phrase")).groupBy(
        "lang", "group", "phrase").agg(F.sum("n").alias("n"))
    # Single words and crowded pairs have entries in many groups, all others in one.
    partial = ~F.col("phrase").contains(" ") | (F.col("group") >= groups)
    sums = written(flows.withColumn("partial", partial).filter(F.col("partial") | (F.col("n") >= min_count)).drop("group"))
    added = sums.filter("partial").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    every = added.unionByName(sums.filter("NOT partial").drop("partial")).filter(F.col("n") >= min_count)
    totals = sums.filter(~F.col("phrase").contains(" ")).groupBy("lang").agg(F.sum("n").alias("n"))
    return written(every.withColumn("words", F.size(F.split("phrase", " ")))), totals


def _run(phrase: str, start: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, words), " ")


def expressions(counts: DataFrame) -> DataFrame:
    """(lang, phrase, expression) of every edge that lies on a path of several edges without branches.

    An edge carries the whole flow of a node exactly if no other edge, and no
    end of a piece, shares its side of the node. Each edge learns the first edge
    of its path by doubling the distance it looks back.
    """
    edges = counts.filter(F.col("words") == LONGEST).select(
        "lang", "phrase", "n", _run("phrase", F.lit(1), F.lit(LONGEST - 1)).alias("tail"),
        _run("phrase", F.lit(2), F.lit(LONGEST - 1)).alias("head"))
    nodes = counts.filter(F.col("words") == LONGEST - 1)
    into = edges.join(nodes.select("lang", F.col("phrase").alias("head"), "n"), ["lang", "head", "n"]).select(
        "lang", F.col("head").alias("tail"), "n", F.col("phrase").alias("before"))
    paths = written(edges.join(into, ["lang", "tail", "n"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("first"),
        F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("at")))
    reached, known = None, paths.agg(F.sum("at")).first()[0]
    while known != reached:
        back = paths.select("lang", F.col("phrase").alias("first"), F.col("first").alias("earlier"), F.col("at").alias("more"))
        paths = written(paths.join(back, ["lang", "first"]).select(
            "lang", "phrase", F.col("earlier").alias("first"), (F.col("at") + F.col("more")).alias("at")))
        reached, known = known, paths.agg(F.sum("at")).first()[0]
    last = F.substring_index("phrase", " ", -1)
    whole = paths.filter("at > 0").groupBy("lang", "first").agg(
        F.sort_array(F.collect_list(F.struct("at", last.alias("word")))).alias("rest")).select(
        "lang", "first", F.concat_ws(" ", "first", F.array_join("rest.word", " ")).alias("expression"))
    return paths.join(whole, ["lang", "first"]).select("lang", "phrase", "expression")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, reported: int = REPORTED) -> DataFrame:
    """The best phrases of each language of ``docs`` (lang, text), with counts of the parts at their weakest cut.

    ``a``, ``l`` and ``r`` count the phrase, its first and its second part; ``n`` counts all words.
    A phrase goes if a longer one accounts for most of its places.
    """
    counts, totals = phrase_counts(docs, min_count)
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _run("phrase", F.lit(1), F.col("k")).alias("first"),
        _run("phrase", F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    score = F.expr("CAST(2000000 AS DECIMAL(20,0)) * a DIV (l + r)")
    weakest = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).groupBy(
        "lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    lengths = F.sequence(F.lit(2), F.col("words") - 1)
    inner = F.flatten(F.transform(lengths, lambda w: F.transform(
        F.sequence(F.lit(1), F.col("words") - w + 1), lambda at: _run("phrase", at, w))))
    longer = phrases.filter("words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("within"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < CONTAINED_PERCENT * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    return best.join(totals, "lang").join(expressions(counts), ["lang", "phrase"], "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score",
        F.coalesce("expression", "phrase").alias("expression"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language of a folder's ``documents`` table."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet").select("lang", "text"))
