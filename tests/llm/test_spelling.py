"""Spelling groups against comparisons of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lakeingest.llm.acceptors import Acceptor
from lakeingest.llm.spelling import group_spellings
from tests.llm.rows import frame


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_composition_accepts_each_pair_once():
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("aabé") for _ in range(rng.randrange(9))) for _ in range(500)})
    for fixed in (0, 2):
        got = [(words[i], words[j]) for i, j in Acceptor(words).one_edit_pairs(fixed)]
        want = {frozenset((a, b)) for a in words for b in words if a < b and near(a, b) and a[:fixed] == b[:fixed] and len(a) >= fixed <= len(b)}
        assert len(got) == len(want) and set(map(frozenset, got)) == want
    long = ["x" * 50_000 + "y", "x" * 50_001 + "y"]
    assert list(Acceptor(long).one_edit_pairs(3)) in ([(0, 1)], [(1, 0)])
    assert list(Acceptor([]).one_edit_pairs(0)) == []


@pytest.mark.parametrize("cell_words", [1 << 14, 60])
def test_groups_equal_comparing_all_words(spark, cell_words):
    rng = random.Random(3)
    stems = ["".join(rng.choice("aeinstç×") for _ in range(rng.randrange(5, 10))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa"]
    texts = [None, "", "12 !?", "short"]
    for stem in stems:
        for power in range(4):  # slips of slips, each rarer
            texts.append(" ".join([stem.upper() if power else stem.title()] * rng.choice([1, 6]) * 6 ** (3 - power)) + ".")
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "e" + stem[at], "s"]) + stem[at + 1:]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if n >= 5 and len(w) >= 6}
    close = {w: sorted((-count[v], v) for v in count if near(v, w)) for w in count}
    form = {w: found[0][1] for w, found in close.items() if found and -found[0][0] >= 5 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = group_spellings(frame(spark, texts, extra=True), cell_words=cell_words).collect()
    want = [(w, form.get(w), root(w), n, len(close[w]), count.get(form.get(w))) for w, n in count.items()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert any(form.get(form.get(w)) for w in count)
    assert group_spellings(frame(spark, [None])).collect() == []
