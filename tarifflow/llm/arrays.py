"""Numpy views of Arrow text columns, and hashes of many spans at once.

Operators that read every word of every text work on whole chunks of a
column: the UTF-8 bytes of many rows lie in one array, so finding and hashing
their words takes a few vector operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Code points of the chunk, and where each row begins among them."""
        begins = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))
        points = np.frombuffer(self.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        return points, begins[self.offsets]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The rows of a string column in order, in chunks of about ``size`` bytes; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for each span; equal spans have equal hashes."""
    while len(_powers[0]) <= len(values):
        for k, base in enumerate((_BASE, _INVERSE)):
            more = np.full(max(1 << 20, len(_powers[k])), base, np.uint64)
            more[0] = _powers[k][-1] * base
            _powers[k] = np.concatenate((_powers[k], np.cumprod(more, dtype=np.uint64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers[0][:len(values)], dtype=np.uint64)))
    lengths = (ends - starts).astype(np.uint64)
    return mix64((sums[ends] - sums[starts]) * _powers[1][starts] + lengths * _BASE)


class WordScanner:
    """Finds the words of texts as runs of the bytes that ``is_word`` accepts, A-Z counting as a-z."""

    def __init__(self, is_word: np.ndarray):
        self.is_word = is_word
        lowered = np.arange(256, dtype=np.uint64)
        lowered[65:91] += np.uint64(32)
        self.values = mix64(lowered + np.uint64(1))

    def scan(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the chunk's words, and for each row the index of its first word (and the end)."""
        inside = self.is_word[chunk.data]
        if not inside.any():
            return np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64)
        edges = chunk.offsets[chunk.offsets < len(inside)]
        begins, stops = inside.copy(), np.empty_like(inside)
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        stops[-1] = True
        stops[:-1] = ~inside[1:]
        stops[edges[edges > 0] - 1] = True
        stops &= inside
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return span_hashes(self.values[chunk.data], starts, ends), np.searchsorted(starts, chunk.offsets)


def word_bytes(separators: str | bytes) -> np.ndarray:
    """Which byte values belong to words when ``separators`` end them."""
    accepted = np.ones(256, bool)
    accepted[list(separators.encode() if isinstance(separators, str) else separators)] = False
    return accepted
