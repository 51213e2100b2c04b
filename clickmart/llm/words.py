"""Words and byte strings of Arrow text columns as NumPy arrays.

Tasks that look at every word of a corpus work on whole Arrow buffers instead of Python strings: the
texts of a slice of rows lie one after the other in one byte array, and words, shingles and byte
windows are arrays of positions and 64-bit keys. Keys are polynomial hashes taken from running sums, so
the key of any stretch of bytes costs two lookups. Different strings share a key with a chance of about
2**-64; operators that must be exact compare the bytes afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Most text bytes that are worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GROW = 1 << 19


def byte_set(characters: bytes) -> np.ndarray:
    """A table of 256 flags that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters, dtype=np.uint8)] = True
    return table


# Separators: white space, or every ASCII character that is no letter or digit.
WHITE_SPACE = byte_set(b" \t\n\v\f\r")
NOT_ALPHANUMERIC = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column: their bytes and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string or binary column into slices of about ``max_bytes``; a null text has no bytes."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, values = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(places, dtype=kind)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        start, end = offsets[first], offsets[last]
        yield Slice(first, last, data[start:end], offsets[first : last + 1] - start)
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z in lower case."""
    return _LOWER[data]


@lru_cache(maxsize=1)
def _powers(steps: int) -> tuple[np.ndarray, np.ndarray]:
    n = steps * _GROW
    out = []
    for base in (_BASE, _BASE_INVERSE):
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Keys:
    """64-bit keys of any stretch of ``data``."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(len(data) // _GROW + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= powers[: len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The key of every window of ``length`` bytes, by its start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        out = self._sums[length:] - self._sums[:n]
        out *= self._inverse[:n]
        return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread keys evenly over 64 bits; different inputs keep different outputs."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Words(NamedTuple):
    """Keys and bounds of all words, the number of each text's first word (one more at the end), and the
    table that gives the key of any part of a word."""

    keys: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    table: Keys


def words(piece: Slice, separators: np.ndarray) -> Words:
    """Lower-cased (A to Z) runs of bytes that are no separators; no word crosses texts."""
    data = lower(piece.data)
    inside = ~separators[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(piece.offsets), dtype=np.int64), none, none, Keys(data))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[piece.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~ends[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    table = Keys(data)
    return Words(table.of(start, end), np.searchsorted(start, piece.offsets), start, end, table)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct keys of its runs of ``size`` words.

    A text with fewer words has one key for its whole sequence; one without words has none.
    """
    keys = found.keys
    runs = [np.full(len(keys), 0x51ED270B, dtype=np.uint64)]
    for width in range(1, size + 1):
        held = max(0, len(keys) - width + 1)
        runs.append(mix(runs[-1][:held] * np.uint64(0xC2B2AE3D27D4EB4F) + keys[width - 1 :]))
    for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        n = last - first
        if n >= size:
            yield np.unique(runs[size][first : last - size + 1])
        else:
            yield runs[n][first : first + 1] if n else keys[:0]
