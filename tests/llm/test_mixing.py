"""The mixture: every prefix within a block of its targets, and nothing lost."""

from __future__ import annotations

from fractions import Fraction

import pytest

from lakeingest.llm.mixing import block_cycle, mix_sources
from tests.llm.rows import DOCUMENTS, frame


@pytest.mark.parametrize("weights", [[1], [1, 1], [3, 2, 1], [6, *[1] * 20], [7, 5, 3, 2, 2, 1], [50, 3]])
def test_each_stream_stays_within_a_block_of_its_share(spark, weights):
    order = [r.stream for r in block_cycle(spark, weights).orderBy("slot").collect()]
    assert [order.count(s) for s in range(len(weights))] == weights
    for t in range(1, len(order) + 1):
        for s, w in enumerate(weights):
            assert abs(order[:t].count(s) - Fraction(w * t, sum(weights))) < 1


def test_sources_are_mixed_by_characters_and_kept_whole(spark):
    rows = [(i, "x" * (1 + i % 7), None, "a" if i % 10 < 7 else "b" if i % 10 < 9 else None, None) for i in range(6000)]
    got = mix_sources(spark.createDataFrame(rows, DOCUMENTS), {"a": 2, "b": 2}, other=1, block_chars=50).orderBy("mix.slot", "mix.start").collect()
    assert sorted(r.doc_id for r in got) == list(range(6000))
    sums = {"a": 0, "b": 0, None: 0}
    share = {"a": 2, "b": 2, None: 1}
    slot = 0
    for r in got:
        if not r.mix.on_target:
            break
        if r.mix.slot != slot:
            slot = r.mix.slot
            assert all(abs(n / 50 - slot * share[s] / 5) < 1 + 7 / 50 for s, n in sums.items())
        sums[r.source] += len(r.text)
    assert slot > 40
    assert all(not r.mix.on_target for r in got if r.mix.slot > slot)


def test_nulls_repeats_clashing_columns_and_no_rows(spark):
    df = frame(spark, [None, "", "a b", "a b"], extra=True)
    df = df.unionByName(df)
    got = mix_sources(df.drop("mix"), {"src0": 1})
    assert got.drop("mix").exceptAll(df.drop("mix")).isEmpty() and got.count() == 8
    assert mix_sources(frame(spark, []), {"src0": 1}).collect() == []
    with pytest.raises(ValueError, match="positive"):
        mix_sources(df, {"src0": 0})
