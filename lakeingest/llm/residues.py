"""Exact integer matrix products by float32 multiplication in a residue number system."""

from __future__ import annotations

import numpy as np

#: Moduli; together they hold more than 64 bits. Residues lie in -254..254, so float32 adds up ``COLUMNS`` products exactly.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
COLUMNS = 256


class ResidueMatrix:
    """A matrix of 64-bit integers, one row per vector, kept as its remainders by as many primes as are asked for."""

    def __init__(self, x: np.ndarray):
        self.x, self.remainders = x, {}
        self.norm = float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max())) if len(x) else 0.0

    def by(self, prime: int) -> np.ndarray:
        if prime not in self.remainders:
            self.remainders[prime] = ((self.x + prime // 2) % prime - prime // 2).astype(np.float32)
        return self.remainders[prime]


def exact_scores(a: ResidueMatrix, b: ResidueMatrix, rows: np.ndarray | slice, columns: np.ndarray | slice) -> np.ndarray:
    """Inner products of ``a``'s ``rows`` with ``b``'s ``columns`` (rows of ``b``), exact while they fit 64 bits with a sign.

    The remainders of a score by each prime are turned into its digits in the mixed number system whose places are
    worth 1, p1, p1 p2, ... (Chinese remaindering); these digits are signed, and so is their sum.
    """
    reach, used = 2.0 * a.norm * b.norm * (1 + 1e-9) + 1, 1
    while used < len(PRIMES) and np.prod(PRIMES[:used], dtype=float) <= reach:
        used += 1
    digits: list[np.ndarray] = []
    for prime in PRIMES[:used]:
        left, right = a.by(prime)[rows], b.by(prime)[columns]
        rest = _remainder(left[:, :COLUMNS] @ right[:, :COLUMNS].T, prime)
        for at in range(COLUMNS, left.shape[1], COLUMNS):
            rest += _remainder(left[:, at:at + COLUMNS] @ right[:, at:at + COLUMNS].T, prime)
        rest = _remainder(rest, prime)
        for digit, earlier in zip(digits, PRIMES):
            inverse = pow(earlier, -1, prime)
            rest -= digit
            rest *= inverse if inverse <= prime // 2 else inverse - prime
            rest = _remainder(rest, prime)
        digits.append(rest)
    score = digits[-1].astype(np.int64)
    for digit, prime in zip(digits[-2::-1], PRIMES[used - 2::-1]):
        score *= prime
        score += digit.astype(np.int64)
    return score


def _remainder(y: np.ndarray, prime: int) -> np.ndarray:
    """Take the nearest multiple of ``prime`` away, in place; exact to one multiple for sums of products, and fully for small values."""
    y -= np.rint(y * np.float32(1 / prime)) * np.float32(prime)
    return y
