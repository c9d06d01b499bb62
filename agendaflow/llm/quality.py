"""Keeps documents that are mostly content, judged line by line.

A linear-chain conditional random field labels each line as content or
boilerplate from its own shape and from the label before it; Viterbi decoding
finds the likeliest labels of a whole text. A document is kept if its content
lines hold enough of its words and it passes two plain rules: at least
``LEAST_WORDS`` words, and at most half of them in three-word runs that the
text repeats.

The field is trained on a sample of labelled documents, at most
``SAMPLED_DOCUMENTS`` of each quality, whose lines take their document's label.
All their lines count; long documents are cut into sequences of ``TRAINED_LINES``
lines, so that memory grows with the number of lines and not with the longest text.
Without labels of both qualities every line counts as content. Null texts have
no words and fail. Rows without a ``doc_id`` and repeated rows are judged like
others. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.llm.words import hashed, small_batches, texts

LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_CONTENT = 0.5
SAMPLED_DOCUMENTS = 1500
TRAINED_LINES = 40  # lines of a training sequence

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_MARKS = SYMBOLS + b"!?~^=_{}[]\\/@"
# What is no first byte of a character in a word: white space and continuation bytes.
_NOT_IN_WORDS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JUDGED = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", content_share double"


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def filled_lines(text: bytes) -> list[bytes]:
    """Lines that hold a word."""
    return [line for line in text.split(b"\n") if not line.isspace() and line]


def line_features(lines: list[bytes]) -> np.ndarray:
    """Shape of each line: shares of marks, capitals and repeated words, and its length."""
    rows = []
    for line in lines:
        words = line.split()
        n, size = len(words), len(line)
        rows.append((1.0, min(1.0, 5 * _count(line, _MARKS) / size), _count(line, _UPPER) / size,
                     1 - len(set(words)) / n, n < 4, min(n, 100) / 100))
    return np.array(rows, float).reshape(len(rows), N_FEATURES)


N_FEATURES = 6


@dataclass(frozen=True)
class LineField:
    """Weights of a linear-chain conditional random field with the labels 0, boilerplate, and 1, content."""

    weights: np.ndarray  # for content over boilerplate, by feature
    steps: np.ndarray  # from the label before to the next

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        a = b = 0.0  # best scores that end in 0 and in 1
        back = []
        for at, own in enumerate((features @ self.weights).tolist()):
            if at:
                from_b = (b + ba > a + aa, b + bb >= a + ab)
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
                back.append(from_b)
            b += own
        label = int(b >= a)
        found = [label]
        for from_b in reversed(back):
            label = int(from_b[label])
            found.append(label)
        return np.array(found[::-1][:len(features)], bool)


ALL_CONTENT = LineField(np.eye(N_FEATURES)[0], np.zeros((2, 2)))


def trained(texts_features: list[np.ndarray], labels: np.ndarray, turns: int = 120, rate: float = 0.2,
            penalty: float = 1e-3) -> LineField:
    """Fits the field by gradient steps on the likelihood of all label sequences."""
    n, longest = len(texts_features), max(map(len, texts_features))
    x, there = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), bool)
    for i, features in enumerate(texts_features):
        x[i, :len(features)], there[i, :len(features)] = features, True
    joined = there[:, 1:]
    state = np.zeros(N_FEATURES + 4)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    seen_weights = (x * (labels[:, None] * there)[..., None]).sum((0, 1))
    seen_steps = np.diag([joined[labels == 0].sum(), joined[labels == 1].sum()]).astype(float)
    for turn in range(1, turns + 1):
        weights, steps = state[:N_FEATURES], state[N_FEATURES:].reshape(2, 2)
        own = np.stack([np.zeros((n, longest)), x @ weights], -1) * there[..., None]
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = own[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[t - 1][:, :, None] + steps, 1) + own[:, t]
            ahead[t] = np.where(there[:, t, None], new, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(steps + (own[:, t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(there[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[-1], 1)
        content = np.exp(ahead[..., 1] + behind[..., 1] - total).T * there
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (own.transpose(1, 0, 2)[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None]) * joined.T[..., None, None]
        slope = np.concatenate([seen_weights - (x * content[..., None]).sum((0, 1)),
                                (seen_steps - pairs.sum((0, 1))).ravel()]) / n - penalty * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        state = state + rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return LineField(state[:N_FEATURES], state[N_FEATURES:].reshape(2, 2))


def field_from_labels(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> LineField:
    """A field trained on documents that ``labels`` (doc_id, quality) covers."""
    def described(batches):
        for batch in small_batches(batches, "text"):
            rows = [line_features(filled_lines(text)).tobytes() for text in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()),
                 pa.array(rows, pa.binary())], names=["doc_id", "quality", "features"])

    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    sample = known.filter("quality = 0").orderBy(F.xxhash64("doc_id")).limit(sampled).union(
        known.filter("quality = 1").orderBy(F.xxhash64("doc_id")).limit(sampled))
    described_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(
        described, "doc_id long, quality int, features binary").filter(F.length("features") > 0)
    # The sample is no larger than its parameter says, and one row for each id reaches the driver.
    rows = described_docs.groupBy("doc_id").agg(F.min(F.struct("quality", "features")).alias("one")).select(
        "one.*").collect()
    if len({r.quality for r in rows}) < 2:
        return ALL_CONTENT
    sequences, quality = [], []
    for r in rows:
        features = np.frombuffer(r.features).reshape(-1, N_FEATURES)
        for at in range(0, len(features), TRAINED_LINES):
            sequences.append(features[at:at + TRAINED_LINES])
            quality.append(r.quality)
    return trained(sequences, np.array(quality))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once, every occurrence included."""
    if len(words) < 4:
        return 0
    h = hashed(words)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xD1B54A32D192ED03) + h[2:]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeats = times[which] > 1
    inside = np.zeros(len(words), bool)
    for at in range(3):
        inside[at:len(words) - 2 + at] |= repeats
    return int(inside.sum())


def judged_text(text: bytes, field: LineField) -> tuple[int, int, int, int, int, float]:
    """The counts of a text in the order of ``COUNTS``, and the share of its words in content lines."""
    words, lines = text.split(), filled_lines(text)
    share = 0.0
    if words:
        sizes = np.array([len(line.split()) for line in lines])
        share = float(sizes[field.labels(line_features(lines))].sum() / len(words))
    return (len(words), len(text.translate(None, _NOT_IN_WORDS)), _count(text, SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), share)


def judged(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts, ``content_share``, ``base_failed`` and ``kept`` of every row."""
    def judge(batches):
        for batch in small_batches(batches, "text"):
            columns = list(zip(*(judged_text(text, field) for text in texts(batch.column("text"))), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:-1]),
                 pa.array(columns[-1], pa.float64())], names=["doc_id", *COUNTS, "content_share"])

    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return docs.select("doc_id", "text").mapInArrow(judge, JUDGED).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < LEAST_WORDS) | (n_repeat_words > MOST_REPEATED * n_words)


def kept_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns."""
    @F.arrow_udf("boolean")
    def keeps(column: pa.Array) -> pa.Array:
        found = []
        for text in texts(column):
            n_words, *_, repeated, share = judged_text(text, field)
            found.append(n_words >= LEAST_WORDS and repeated <= MOST_REPEATED * n_words and share >= LEAST_CONTENT)
        return pa.array(found, pa.bool_())

    return docs.filter(keeps("text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges each row of a folder's ``documents`` table by a field trained on its ``labels``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    field = field_from_labels(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return judged(docs, field).select("doc_id", *COUNTS, "base_failed", "kept", "content_share")
