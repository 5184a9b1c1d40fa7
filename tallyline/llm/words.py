"""Words of raw UTF-8 texts as arrays, shared by the operators of this package.

A word is a run of bytes other than space and the control characters 9 to 13,
which is what ``bytes.split`` yields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts of one Arrow batch are worked on in groups of about this many bytes.
GROUP_BYTES = 4_000_000


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_groups(texts: list[bytes], size: int = GROUP_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``size`` bytes, or one longer text."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


class WordHashes(dict):
    """XXH64 of each word, kept for words met before."""

    #: Words kept at most; the store starts anew beyond.
    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def arrays(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in a row, and where each document starts (and the end)."""
        if len(self) > self.LIMIT:
            self.clear()
        starts = np.zeros(len(documents) + 1, np.int64)
        np.cumsum([len(words) for words in documents], out=starts[1:])
        look_up = self.__getitem__
        hashes = np.fromiter((look_up(word) for words in documents for word in words),
                             np.uint64, int(starts[-1]))
        return hashes, starts


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit hash for each pair of 64-bit hashes, order counting."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += right
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words that start at each position.

    Runs of a power of two words are joined pairwise; any other length is
    covered by two overlapping runs. Runs may reach into the next document;
    callers leave those out.
    """
    span = 1
    while span * 2 <= length:
        if len(hashes) <= span:
            return hashes[:0]
        hashes = mix(hashes[:-span], hashes[span:])
        span *= 2
    rest = length - span
    if not rest:
        return hashes
    return mix(hashes[:-rest], hashes[rest:]) if len(hashes) > rest else hashes[:0]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        if len(values) <= span:
            return values[:0]
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    if not rest:
        return values
    return np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]


def with_row(rows: DataFrame, figures: str) -> StructType:
    """The schema of ``row``, as ``rows`` has it, and further columns."""
    return StructType([rows.schema["row"], *StructType.fromDDL(figures)])
