"""Removed repeats against a look-up of every byte string."""

from __future__ import annotations

from collections import Counter

import pytest

from lakeingest.llm import repeats
from lakeingest.llm.repeats import remove_repeats
from tests.llm.rows import frame, sentence


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((n, len(d), sum(gone), sum(x and not y for x, y in zip(gone, b"\0" + bytes(gone))), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus():
    passage, other = sentence(1, 90), sentence(2, 70)
    return [
        *(sentence(100 + i, 30) + passage + sentence(200 + i, 30 + i) for i in range(12)), passage[40:-33], passage[:199], other + " " + other,
        sentence(7, 100), sentence(7, 100), sentence(7, 100)[:300] + "é" + sentence(7, 100)[300:], "a" * 900, "ab" * 130, "a" * 199, "x" * 201, "é" * 150, "", None, sentence(8, 40) + other[10:],
        sentence(9, 3000), sentence(9, 3000)[5000:9000],
    ]


@pytest.mark.parametrize("group_units", [20_000, 2])
def test_removed_bytes_equal_a_full_look_up(spark, monkeypatch, group_units):
    monkeypatch.setattr(repeats, "GROUP_UNITS", group_units)
    got = remove_repeats(frame(spark, corpus(), extra=True)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_force(corpus(), 200)


def test_text_longer_than_a_piece(spark):
    long = sentence(4, 60_000)
    texts = [long, "start " + long[250_000:300_000] + " end", sentence(5, 300)]
    got = remove_repeats(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_force(texts, 200)


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).collect() == []
