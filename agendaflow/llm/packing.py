"""Packs tokenised documents into sequences of a fixed length.

Every document becomes its token ids and one end id; only longer ones are cut
into pieces of full length. Sequences are planned on the number of pieces of
each length, never on single pieces, so the plan stays small however many
documents there are. First, pieces that leave a gap are met with a single
piece, a pair or a triple whose lengths add up to exactly that gap, as long as
pieces of those lengths are left. What remains is packed by best fit, longest
first. Spark then numbers the pieces of each length and deals them to the
places that the plan has for that length.

Null and empty texts hold the end id alone. Rows without a ``doc_id`` and
repeated rows are packed like any other. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.llm.words import small_batches
from agendaflow.operators.ranking import rank_all
from agendaflow.sources.snapshots import written

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED = 600_000
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
ENDED = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#*$%&|]+)")
COMBINING = re.compile("[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class TokenBytes:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer ignores case and never joins characters across white space
    or between a letter and a punctuation mark after it. So the ids of a text are
    those of its parts, and only parts not seen before are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.folded = Tokenizer.from_file(path)
        self.folded.normalizer = None  # the costliest step, without effect on LETTERS in lower case
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _letter_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of many words in lower case, from one call: a word's last piece marks its end."""
        ids = np.asarray(self.folded.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        cuts = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, parts: set[str]) -> None:
        """Makes the ids of ``parts`` known."""
        new = parts.difference(self.known)  # unlike with keys(), this does not go through all that is known
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""}
            new = parts - {""}
        ended = {part: found.groups() for part in new if (found := ENDED.fullmatch(part))}
        bare = new.difference(ended) | set().union(*ended.values()).difference(self.known)
        letters = [part for part in bare if LETTERS.fullmatch(part)]
        self.known.update(zip(letters, self._letter_words([part.lower() for part in letters]), strict=True))
        for part in bare.difference(letters):
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            self.known[part] = np.asarray(ids, "<u4").tobytes()
        for part, (word, marks) in ended.items():
            self.known[part] = self.known[word] + self.known[marks]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        split = [_folded(text).split(" ") for text in texts]
        self.learn(set().union(*split))
        for parts in split:
            yield b"".join(map(self.known.__getitem__, parts))


def _folded(text: str) -> str:
    """Line ends as spaces and A-Z in lower case.

    Case stays where a combining mark could join another letter then, or where
    the text may name a special token: those are spelled in lower case only.
    """
    if "<|" not in text and not COMBINING.search(text):
        text = text.encode().lower().decode()
    return text.replace("\n", " ")


@cache
def _tokens(path: str) -> TokenBytes:
    return TokenBytes(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, with a checksum of their ids."""
    end = np.asarray([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches):
        for batch in small_batches(batches, "text"):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _tokens(tokenizer_path).encode(texts),
                                   strict=True):
                ids += end
                rows += [(doc_id, at // width, at // 4, len(part) // 4, zlib.crc32(part))
                         for at in range(0, len(ids), width) for part in [ids[at:at + width]]]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Stock:
    """Pieces left of each length, and which lengths fill a gap exactly."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often this combination can be taken."""
        return min(int(self.left[x]) // n for x, n in Counter(lengths).items())

    def pair(self, total: int, most: int) -> tuple[int, int] | None:
        """Two lengths of at most ``most`` that add up to ``total``, the most even first."""
        low = max(1, total - most)
        if low > total // 2:
            return None
        small = np.arange(total // 2, low - 1, -1)
        fits = (self.left[small] > 0) & (self.left[total - small] > 0)
        if total % 2 == 0 and self.left[total // 2] < 2:
            fits[0] = False
        at = int(fits.argmax())
        return (total - int(small[at]), int(small[at])) if fits[at] else None

    def thirds(self, gap: int) -> list[int]:
        """Lengths that a pair completes to ``gap``, longest first, from the index of all pair sums."""
        there = (self.left > 0).astype(float)
        size = 2 * len(there)
        pairs = np.fft.irfft(np.fft.rfft(there, size) ** 2, size) > 0.5
        x = np.arange(gap // 3, 0, -1)
        return x[(there[x] > 0) & pairs[gap - x]].tolist()

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill ``gap`` exactly."""
        if self.left[gap]:
            return (gap,)
        if pair := self.pair(gap, gap - 1):
            return pair
        for x in self.thirds(gap):
            self.left[x] -= 1
            pair = self.pair(gap - x, gap - x - 1)
            self.left[x] += 1
            if pair:
                return (*pair, x)
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths, each with the number of sequences that hold it."""
    stock = _Stock(counts, capacity)
    plan: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        while stock.left[length]:
            if length == capacity:
                lengths = (length,)
            else:
                stock.left[length] -= 1  # the piece whose gap is filled
                filling = stock.filling(capacity - length)
                stock.left[length] += 1
                if filling is None:
                    break
                lengths = (length, *filling)
            times = stock.times(lengths)
            for x in lengths:
                stock.left[x] -= times
            plan.append((lengths, times))
    return plan + _best_fit(stock.left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs what is left, longest first, each piece where the least room remains."""
    rooms: list[int] = []  # distinct gaps of begun sequences, ascending
    begun: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def add(lengths: tuple[int, ...], times: int) -> None:
        room = capacity - sum(lengths)
        if room not in begun:
            begun[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        begun[room].append((lengths, times))

    for length in range(capacity, 0, -1):
        pieces = int(left[length])
        while pieces:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                lengths, times = (), pieces
            else:
                lengths, times = begun[rooms[at]].pop()
                if not begun[rooms[at]]:
                    del begun[rooms.pop(at)]
            each = min(pieces, (capacity - sum(lengths)) // length)
            filled = min(times, pieces // each)
            pieces -= filled * each
            add(lengths + (length,) * each, filled)
            if lengths and times > filled:
                add(lengths, times - filled)
    return [entry for entries in begun.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of places for pieces of a length: length, first and last number, first sequence, offset."""
    dealt: Counter[int] = Counter()
    places, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places.append((length, dealt[length] + 1, dealt[length] + times, sequence, offset))
            dealt[length] += times
            offset += length
        sequence += times
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Every piece of ``docs`` with its sequence and its offset there."""
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer_path, capacity, end_id))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = spark.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "of_length long, first_number long, last_number long, first_sequence long, offset long")
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1024))
    numbered = rank_all(pieces, ["length"], [spread, F.col("doc_id"), F.col("piece"), F.col("ids_crc32")],
                        [spread], "number")
    # A few places for each of the capacity's lengths, whatever the input.
    dealt = numbered.join(F.broadcast(places), (F.col("length") == F.col("of_length")) & F.col("number").between(
        F.col("first_number"), F.col("last_number")))
    return dealt.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("number") - F.col("first_number")).alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs the ``documents`` table of a folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
