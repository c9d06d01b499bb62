"""Removes long word runs that an earlier document already holds.

Every run of ``window`` words is an edge of a De Bruijn graph: it leads from its
words without the last to its words without the first. Most edges of a repeated
passage form a path without branches, so edges are never compared one by one:

1. The edges of a document are cut into paths wherever their anchor changes,
   the smallest hash of ``ANCHOR_WORDS`` consecutive words inside the edge.
   Equal passages have equal anchors, so they are cut at the same places.
2. Paths whose anchor occurs in one document only cannot repeat and go.
3. Equal paths are compacted into one, with the smallest document that holds it.
4. An anchor with a single path does not branch: all edges of the path have
   the same documents. Where several paths share an anchor, one occurrence of
   each is opened into its edges, and each edge gets its smallest document.
5. The paths' occurrences give spans of source coordinates. Before a span is
   cut out of a text, the words found there are hashed again and must agree.

An edge goes if a document with a smaller ``doc_id`` holds it too. All edges
are judged on the input, not on what is left. Paths are told apart by 128 bits.

Null and empty texts have no words. Rows that share a ``doc_id`` never count as
earlier than each other. Rows without a ``doc_id`` are kept whole and are no
source for others. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.llm.words import hashed, small_batches, texts
from agendaflow.sources.snapshots import written

WINDOW = 50
ANCHOR_WORDS = 16
PATH = ["anchor", "hash_a", "hash_b", "edges"]
OCCURRENCES = "doc_id long, start int, edges int, anchor long, hash_a long, hash_b long"
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of a word sequence, from sums over its beginnings."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.sums, self.back = [], []
        for base in _BASES:
            self.sums.append(np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(base, n)[:n], dtype=np.uint64)]))
            self.back.append(_powers(pow(base, -1, 1 << 64), n))

    def of(self, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words from ``start`` to before ``end``, wherever they stand."""
        sums = self.sums[which]
        return (sums[end] - sums[start]) * self.back[which][start]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, 1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(from_here[:n - width + 1], to_here[width - 1:n])


def paths(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of edges, anchor and two hashes of each path of a text."""
    runs = RunHashes(words)
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    anchors = smallest_within(_mixed(runs.of(at, at + ANCHOR_WORDS)), window - ANCHOR_WORDS + 1)
    start = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    edges = np.diff(np.append(start, len(anchors)))
    end = start + edges + window - 1
    return start, edges, anchors[start], runs.of(start, end), runs.of(start, end, 1)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def occurrences(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every path of every document, with its place."""
    def cut(batches):
        for batch in small_batches(batches, "text"):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                words = text.split()
                if len(words) >= window:
                    start, edges, *hashes = paths(hashed(words), window)
                    found.append((np.full(len(start), doc_id), start, edges, *map(_signed, hashes)))
            if found:
                columns = [np.concatenate(column) for column in zip(*found, strict=True)]
                kinds = (np.int64, np.int32, np.int32, np.int64, np.int64, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(kind)) for c, kind in zip(columns, kinds, strict=True)],
                    names=["doc_id", "start", "edges", "anchor", "hash_a", "hash_b"])

    return docs.mapInArrow(cut, OCCURRENCES)


def _holds(runs: RunHashes, spans: list[dict], window: int) -> np.ndarray:
    """Whether the words at each span's place are those that it was made from."""
    start, edges, expected = (np.array([span[name] for span in spans], np.int64)
                              for name in ("start", "edges", "hash_a"))
    end = start + edges + window - 1
    right = end < len(runs.sums[0])
    right[right] = _signed(runs.of(start[right], end[right])) == expected[right]
    return right


def _opened(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The edges of the paths at ``places``: the path, the edge's number in it and its two hashes."""
    at = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", *PATH)).alias("places"))

    def edges(batches):
        for batch in small_batches(batches, "text"):
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")),
                                            batch.column("places").to_pylist(), strict=True):
                runs = RunHashes(hashed(text.split()))
                wanted = [wanted[i] for i in np.flatnonzero(_holds(runs, wanted, window)).tolist()]
                start, n = (np.array([place[name] for place in wanted], np.int64) for name in ("start", "edges"))
                of = np.repeat(np.arange(len(start)), n)
                number = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                first = start[of] + number
                keys = [np.array([place[name] for place in wanted], np.int64)[of] for name in PATH[:3]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(of), doc_id)), *map(pa.array, keys), pa.array(n[of].astype(np.int32)),
                     pa.array(number.astype(np.int32)), pa.array(_signed(runs.of(first, first + window))),
                     pa.array(_signed(runs.of(first, first + window, 1)))],
                    names=["doc_id", *PATH, "number", "edge_a", "edge_b"])

    return docs.join(at, "doc_id").mapInArrow(
        edges, "doc_id long, anchor long, hash_a long, hash_b long, edges int, number int, edge_a long, edge_b long")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Paths of ``docs`` (doc_id, text) with edges that an earlier document holds.

    One row for each: ``doc_id``, ``start``, ``edges``, ``hash_a``, and the
    numbers of the edges that repeat, or null if all do.
    """
    every = written(occurrences(docs, window))
    shared = every.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter(
        "low < high").select("anchor")
    every = written(every.join(shared, "anchor", "left_semi"))
    compact = written(every.groupBy(*PATH).agg(F.min(F.struct("doc_id", "start")).alias("first")).select(
        *PATH, "first.doc_id", "first.start"))
    branching = compact.groupBy("anchor").count().filter("count > 1").select("anchor")
    edges = written(_opened(docs, compact.join(branching, "anchor", "left_semi"), window))
    # Edges that only one path has go with that path's own smallest document. The others are written, so that
    # Spark knows their size: it broadcasts a few, and splits the paths of a very common edge when there are many.
    sources = written(edges.groupBy("edge_a", "edge_b").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).filter("source < last").drop("last"))
    sourced = edges.join(sources, ["edge_a", "edge_b"]).filter("source < doc_id").groupBy(*PATH).agg(
        F.collect_list(F.struct("number", "source")).alias("earlier"))
    known = compact.select(*PATH, F.col("doc_id").alias("first_doc")).join(sourced, PATH, "left")
    spans = every.join(known, PATH).filter((F.col("first_doc") < F.col("doc_id")) | F.col("earlier").isNotNull())
    return spans.select("doc_id", "start", "edges", "hash_a", F.when(
        F.col("first_doc") == F.col("doc_id"), F.transform("earlier", lambda e: e["number"])).alias("numbers"))


def _kept(text: bytes, spans: list[dict], window: int) -> tuple[bytes, int, int]:
    words = text.split()
    if not spans:
        return b" ".join(words), len(words), 0
    runs = RunHashes(hashed(words))
    change = np.zeros(len(words) + 1, np.int64)
    for i in np.flatnonzero(_holds(runs, spans, window)).tolist():
        start, numbers = spans[i]["start"], spans[i]["numbers"]
        if numbers is None:
            change[start] += 1
            change[start + spans[i]["edges"] + window - 1] -= 1
        else:
            np.add.at(change, start + np.array(numbers), 1)
            np.add.at(change, start + np.array(numbers) + window, -1)
    keep = np.cumsum(change[:-1]) == 0
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()]), len(words), int((~keep).sum())


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, the words kept of the text, joined by spaces, ``n_words`` and ``n_removed`` of every row."""
    texts_by_id = docs.select("doc_id", "text")
    spans = repeated_spans(texts_by_id.filter("doc_id IS NOT NULL AND text IS NOT NULL"), window)
    by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "edges", "hash_a", "numbers")).alias("spans"))

    def cut(batches):
        for batch in small_batches(batches, "text"):
            rows = [_kept(text, spans or [], window) for text, spans in zip(
                texts(batch.column("text")), batch.column("spans").to_pylist(), strict=True)]
            kept, n_words, n_removed = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return texts_by_id.join(by_doc, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each row of a folder's ``documents`` table."""
    left = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
