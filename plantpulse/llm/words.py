"""Words of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once, few enough for the processor's cache; a longer text is handled whole, on its own.
CHUNK_BYTES = 1 << 16

# An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX
    return values ^ (values >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; on large integer arrays faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@dataclass
class Words:
    """Words of consecutive texts. Text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray  # the texts' bytes
    starts: np.ndarray  # where each word begins in ``data``
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each word's bytes, A-Z in lower case."""
        n = len(self.data)
        values = _LOWER[self.data].astype(np.uint64)
        values += np.uint64(1)
        values *= _power_table(_BASE, n + 1)[:n]
        sums = np.empty(n + 1, np.uint64)
        sums[0] = 0
        np.cumsum(values, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power_table(_INVERSE, n + 1)[self.starts])


def split_words(texts: pa.Array, between: np.ndarray = _SPACE) -> Iterator[tuple[int, Words]]:
    """Words of a string column, a few megabytes at a time, with the first row's number.

    ``between`` tells for each byte value whether it separates words: by default the space and
    the characters from tab to carriage return. A null text has no words.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        part = data[offsets[row] : offsets[last]]
        borders = offsets[row : last + 1] - offsets[row]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~between[part]
        change = np.diff(inside)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        # Where a text begins inside a run of word bytes, one word ends and another begins.
        inner = np.unique(borders[1:-1])
        inner = inner[(inner > 0) & (inner < len(part))]
        inner = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
        if len(inner):
            starts = np.sort(np.concatenate([starts, inner]))
            ends = np.sort(np.concatenate([ends, inner]))
        yield row, Words(part, starts, ends, np.searchsorted(starts, borders))
        row = last
