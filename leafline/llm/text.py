"""Vectorised work on batches of texts: byte views, words and 64-bit word hashes.

Spark hands a task its rows as Arrow batches. The helpers here view the text
column of a batch as one byte array with document offsets, so words are found
and hashed with array operations instead of a Python loop over words. A batch
is cut into slices of half a megabyte, which bounds the temporary arrays; a
document longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character that is neither a digit nor a lower-case letter.
PUNCTUATION = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first_row, end_row, bytes, offsets)`` for consecutive rows of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _room(size: int) -> int:
    """Table sizes are rounded up, so a few tables serve every slice."""
    return max(1 << 19, 1 << size.bit_length())


class Sequence:
    """Hashes of any stretch of a sequence in constant time; equal stretches have equal hashes wherever they lie."""

    def __init__(self, values: np.ndarray):
        room = _room(len(values) + 1)
        self._unshift = _powers(_INVERSE, room)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, room)[: len(values)], out=self._sums[1:])

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def without(self, starts: np.ndarray, ends: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """The hash that each stretch has once the element at ``left_out`` is deleted."""
        before = (self._sums[left_out] - self._sums[starts]) * self._unshift[starts]
        after = (self._sums[ends] - self._sums[left_out + 1]) * self._unshift[starts + 1]
        return mix(before + after)


def byte_sequence(data: np.ndarray) -> Sequence:
    return Sequence(_BYTE_VALUES[data])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    return byte_sequence(data).stretch(starts, ends)


def as_long(hashes: np.ndarray) -> pa.Array:
    """Hashes as the signed 64-bit integers that Spark has."""
    return pa.array(hashes.view(np.int64))


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs without separators, and where each document's words begin among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def lower_words(column: pa.Array, separators: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, word_hashes, bounds)`` by slice: row ``first_row + i`` has the words ``bounds[i]:bounds[i + 1]``."""
    for row, _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, bounds = find_words(data, offsets, separators)
        yield row, range_hashes(data, starts, ends), bounds
