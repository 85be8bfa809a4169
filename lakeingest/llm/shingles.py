"""Word shingles of whole texts, their one-permutation MinHash signature and exact set similarity."""

from __future__ import annotations

import numpy as np

from .arrowtext import _odd, mix, word_hashes

_WEIGHTS = _odd(64)


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, a text without words none."""
    w = word_hashes(text)
    if not len(w):
        return w
    n = min(words, len(w))
    total = np.zeros(len(w) - n + 1, np.uint64)
    for i in range(n):
        total += w[i:len(w) - n + 1 + i] * _WEIGHTS[i]
    return np.unique(mix(total + np.uint64(n)))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``100 * |a & b| >= percent * |a | b|`` for two sorted distinct arrays."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    both = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * both >= percent * (len(a) + len(b) - both)


class OnePermutation:
    """One hash pass fills ``bands * rows`` bins with the least hash that falls in each; empty bins borrow.

    Every bin has its own random order of donors and copies the first filled one (optimal densification),
    so two sets agree in a bin with a probability equal to their Jaccard similarity even when they are small.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        order = np.random.Generator(np.random.PCG64(7))
        self.rank = np.stack([order.permutation(self.bins) for _ in range(self.bins)]).astype(np.int32)
        self.weights = _WEIGHTS[:rows]
        self.salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def bands_of(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit bucket key per band for a non-empty sorted set."""
        bins = ((shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        filled, least = bins[first], shingles[first]
        if len(filled) < self.bins:
            values = least[np.argmin(self.rank[:, filled], axis=1)]
            values[filled] = least
        else:
            values = least
        return mix((values.reshape(self.bands, self.rows) * self.weights).sum(axis=1, dtype=np.uint64) + self.salt)
