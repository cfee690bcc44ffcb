"""NumPy views of text columns: bytes, words, and 64-bit keys of any substring.

Texts arrive in tasks as Arrow arrays. They are handled as runs of whole documents of
about a megabyte, so the working arrays stay small whatever the batch holds; a longer
document forms a run of its own.

Substring keys are polynomial hashes modulo 2^64 over random byte values. Equal strings
always have equal keys; two different ones among n strings share a key with a chance of
about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z; every other byte stays.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2^64, grown on demand."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, RUN_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Run:
    """Consecutive whole documents: rows ``first`` to ``last`` (exclusive) of their batch."""

    first: int
    last: int
    data: np.ndarray      # uint8, all texts joined
    offsets: np.ndarray   # int64, start of each text, then the end

    @property
    def size(self) -> int:
        return self.last - self.first

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _power_tables(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[:len(self.data)], out=sums[1:])
        return sums

    def raw_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        _, inverses = _power_tables(len(self.data))
        return (self._sums[end] - self._sums[start]) * inverses[start]

    def keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit keys of the substrings from ``start`` to ``end``, by content and length."""
        return mix(self.raw_keys(start, end) + (end - start).astype(np.uint64))

    def text_keys(self) -> np.ndarray:
        return self.keys(self.offsets[:-1], self.offsets[1:])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def words(self) -> Words:
        solid = ~IS_SPACE[self.data]
        start = solid.copy()
        start[1:] &= ~solid[:-1]
        end = solid.copy()
        end[:-1] &= ~solid[1:]
        # A text's border separates words as white space does.
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        start[inner] = solid[inner]
        end[inner - 1] = solid[inner - 1]
        starts = np.flatnonzero(start)
        bounds = np.searchsorted(starts, self.offsets)
        return Words(starts, np.flatnonzero(end) + 1, bounds)


@dataclass
class Words:
    """Words of a run by byte position; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_runs(column: pa.Array, lower: bool = False, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """The column's texts in order, in runs of about ``run_bytes``; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, starts, values = column.buffers()
    starts = np.frombuffer(starts, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    values = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(starts, starts[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        data = values[starts[first]:starts[last]]
        yield Run(first, last, ASCII_LOWER[data] if lower else data, starts[first:last + 1] - starts[first])
        first = last


def struct_array(columns: dict[str, list[np.ndarray]], types: dict[str, pa.DataType]) -> pa.StructArray:
    """One struct per text from the column parts that the runs gave, in order."""
    arrays = [pa.array(np.concatenate(columns[name]) if columns[name] else [], type=kind)
              for name, kind in types.items()]
    return pa.StructArray.from_arrays(arrays, names=list(types))
