"""64-bit hashes of all words of many texts at once, in numpy.

Words are runs of bytes other than the six ASCII blanks; A-Z count as a-z. A word's hash
is a polynomial over random byte values, read off prefix sums, so the cost is a few
array operations per byte instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.common import BLANKS

SLICE_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS.encode(), np.uint8))
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64, kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Words of consecutive texts: text i has those from ``ends[i]`` to ``ends[i + 1]``."""

    first: int
    hashes: np.ndarray
    ends: np.ndarray
    tails: np.ndarray  # the last two bytes of each word as one number


def hashed_words(column: pa.Array) -> Iterator[Words]:
    """The words of a text column in slices of about a megabyte; null texts have none."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        own = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        inside = ~_BLANK[own]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        # a word also begins and ends where its text does
        edge = np.unique(bounds[(bounds > 0) & (bounds < len(own))])
        begins[edge] = inside[edge]
        stops[edge - 1] = inside[edge - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(stops)
        sums = np.cumsum(_VALUE[own] * _power(_BASE, len(own)), dtype=np.uint64)
        total = sums[stop] - np.where(start > 0, sums[start - 1], np.uint64(0))
        hashes = mix(total * _power(pow(_BASE, -1, 1 << 64), len(own))[start])
        tails = _LOWER[own[stop]].astype(np.int64) * 256 + np.where(stop > start, _LOWER[own[stop - 1]], 0)
        yield Words(first, hashes, np.searchsorted(start, bounds), tails)
        first = last
