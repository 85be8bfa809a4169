"""Minimal acceptors of sorted vocabularies, and their composition with a transducer that makes exactly one edit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix


class Acceptor:
    """The smallest deterministic acceptor of distinct sorted ``words``.

    ``arcs[state]`` leads from a symbol to the next state and to the number of words that come before those behind this arc, so adding up
    these numbers along a path gives the word's place in the sorted vocabulary; no word is ever spelled out again.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        path, last = [[False]], ""  # states of the last word that may still get arcs: whether final, then symbol and state in turn
        for word in (*words, None):
            shared = len(commonprefix((last, word))) if word is not None else 0
            while len(path) > shared + 1:
                state = self._settle(tuple(path.pop()), known)
                path[-1] += last[len(path) - 1], state
            if word is not None:
                path += [[False] for _ in word[shared:]]
                path[-1][0], last = True, word
        self.start = self._settle(tuple(path[0]), known)

    def _settle(self, state: tuple, known: dict[tuple, int]) -> int:
        """The number of a finished state; states with the same future are one."""
        if state not in known:
            known[state] = len(self.arcs)
            before, arcs = int(state[0]), {}
            for symbol, target in zip(state[1::2], state[2::2]):
                arcs[symbol] = target, before
                before += self.size[target]
            self.arcs.append(arcs)
            self.final.append(state[0])
            self.size.append(before)
        return known[state]

    def _alike(self, s: int, t: int, barred: str = "") -> Iterator[tuple[int, int]]:
        """Places, behind ``s`` and behind ``t``, of every ending that both accept and that doesn't start with ``barred``."""
        waiting = [(s, t, 0, 0)]
        while waiting:
            s, t, i, j = waiting.pop()
            if s == t:
                yield from ((i + k, j + k) for k in range(self.size[s]))
                continue
            if self.final[s] and self.final[t]:
                yield i, j
            one, other = self.arcs[s], self.arcs[t]
            for symbol in one.keys() & other.keys():
                if symbol != barred:
                    (s, a), (t, b) = one[symbol], other[symbol]
                    waiting.append((s, t, i + a, j + b))
            barred = ""

    def _edits(self, state: int) -> list[tuple[int, int]]:
        """Pairs of endings behind ``state`` that differ at once, by one symbol replaced or inserted, and not after it."""
        arcs = sorted(self.arcs[state].items())
        found = []
        for n, (symbol, (t, b)) in enumerate(arcs):
            found += ((i, b + j) for i, j in self._alike(state, t, symbol))  # barred: each insertion counts at its last possible place
            for _, (s, a) in arcs[:n]:
                found += ((a + i, b + j) for i, j in self._alike(s, t))
        return found

    def one_edit_pairs(self, fixed: int) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words that differ by one edit after at least ``fixed`` common symbols, each pair once."""
        known: dict[int, list[tuple[int, int]]] = {}
        waiting = [(self.start, 0, 0)]
        while waiting:
            state, place, depth = waiting.pop()
            if depth >= fixed:
                if state not in known:
                    known[state] = self._edits(state)
                yield from ((place + i, place + j) for i, j in known[state])
            waiting += ((target, place + before, depth + 1) for target, before in self.arcs[state].values())
