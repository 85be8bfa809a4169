"""Hashes of all byte windows of a text, and the runs of neighbouring windows that share an anchor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from .arrowtext import _odd, mix

#: Windows hashed in one pass; longer texts are taken piece by piece.
PIECE = 1 << 18

_VALUE = _odd(256)
_BASE = int(_odd(1)[0])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class Windows:
    """All runs of ``length`` bytes of a text, found again through anchors.

    The anchor of a window is the least hash among its runs of ``length // 8`` bytes, so equal windows have equal anchors
    wherever they stand. Neighbouring windows mostly share theirs; such a stretch is one unit.
    """

    def __init__(self, length: int):
        most = PIECE + length
        self.length, self.gram = length, max(1, length // 8)
        self.power = _powers(_BASE, most)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), most)

    def pieces(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(start, bytes)`` of the text's pieces; together they hold every window once."""
        for at in range(0, max(0, len(text) - self.length + 1), PIECE):
            yield at, text[at:at + PIECE + self.length - 1]

    def _prefix(self, text: np.ndarray) -> np.ndarray:
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUE[text] * self.power[:len(text)], out=out[1:])
        return out

    def hashes(self, text: np.ndarray, prefix: np.ndarray | None = None, size: int = 0) -> np.ndarray:
        """One hash per run of ``size`` bytes (a whole window, if not given)."""
        size, prefix = size or self.length, self._prefix(text) if prefix is None else prefix
        n = len(text) - size + 1
        return mix((prefix[size:] - prefix[:n]) * self.inverse[:n])

    def units(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Window hashes, and per unit its first window, anchor and a hash of its windows."""
        prefix = self._prefix(text)
        windows = self.hashes(text, prefix)
        anchors = _least(self.hashes(text, prefix, self.gram), self.length - self.gram + 1)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        return windows, first, anchors[first], np.add.reduceat(windows, first)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima to either side of every ``width``-th place."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])
