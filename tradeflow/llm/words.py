"""White-space words of many texts at once, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are read straight from Arrow's UTF-8
buffers, and every word becomes a 64-bit hash, so that later steps compare and
combine numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_BASE, CHUNK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """Some rows of a batch: their texts' bytes, and where each word lies."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Words of text i are numbers bounds[i] to bounds[i + 1] - 1."""

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; ``lower`` treats A-Z as a-z."""
        table = _LOWER_BYTES if lower else _BYTES
        out = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(out):
            at = self.starts[first]
            last = int(np.searchsorted(self.ends, at + CHUNK_BYTES, side="right"))
            if last == first:
                word = self.data[at : self.ends[first]].tobytes()
                out[first] = xxhash.xxh64_intdigest(word.lower() if lower else word)
                first += 1
                continue
            begin, end = self.starts[first:last] - at, self.ends[first:last] - at
            sums = np.zeros(end[-1] + 1, dtype=np.uint64)
            np.cumsum(table[self.data[at : at + end[-1]]] * _POWERS[: end[-1]], out=sums[1:])
            out[first:last] = (sums[end] - sums[begin]) * _INVERSE[begin]
            first = last
        return mix(out)


def texts_of(column: pa.Array) -> Iterator[Texts]:
    """The texts of an Arrow string column, about a megabyte at a time; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    size = len(column)
    if not size:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + size + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < size:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, size)
        limits = offsets[first : last + 1] - offsets[first]
        yield _split(slice(first, last), data[offsets[first] : offsets[last]], limits)
        first = last
    # Workers live on between tasks; memory that Arrow keeps for itself would add up on an executor.
    pa.default_memory_pool().release_unused()


def _split(rows: slice, data: np.ndarray, limits: np.ndarray) -> Texts:
    inside = ~_SPACE[data]
    filled = limits[:-1] < limits[1:]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = limits[:-1][filled], limits[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return Texts(rows, data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, limits))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, by the number of the first one.

    Windows may run over the end of a text; the caller leaves those out.
    """
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    count = len(hashes) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    factor = 1
    if size <= 8:
        for i in range(size):
            total += hashes[i : i + count] * np.uint64(factor)
            factor = factor * _BASE % (1 << 64)
        return mix(total)
    done = 0
    # Double the window's length, and add the blocks that its size is made of.
    block, length = hashes, 1
    while True:
        if size & length:
            total += block[done : done + count] * np.uint64(pow(_BASE, done, 1 << 64))
            done += length
        if done == size:
            return mix(total)
        step = np.uint64(pow(_BASE, length, 1 << 64))
        block = block[: len(block) - length] + block[length:] * step
        length *= 2
