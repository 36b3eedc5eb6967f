"""Vectorised hashing of the words and windows of one text, for use inside tasks.

A text is handled as its UTF-8 bytes in a numpy array.  Hashes are 64-bit values that
depend on content only, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", dtype=np.uint8)


def word_bounds(data: np.ndarray, separator: np.ndarray = WHITE_SPACE):
    """Start and end offsets of the maximal runs of bytes that are no separators."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separator[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each of the non-empty, ascending, disjoint spans."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    values = data[np.repeat(starts, lengths) + within].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(values * powers(int(lengths.max()))[within], before)
    return mix(sums + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every n consecutive words."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - n + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = mix(total * _BASE + words[i:i + count])
    return total
