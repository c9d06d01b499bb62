"""Words of whole texts as 64-bit hashes, for work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Words are runs of anything but ASCII white space; bytes.split() cuts exactly there.
WORD = r"[^\x20\x09-\x0D]+"
REMEMBERED = 250_000


class WordHashes(dict):
    """Hash of each word seen, forgotten together once ``REMEMBERED`` words are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


@cache
def _hashes() -> WordHashes:
    return WordHashes()


def hashed(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash for each word."""
    return np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
