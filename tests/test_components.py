"""Connected components of chains, stars and random graphs."""

from __future__ import annotations

import random

import pytest

from lakeingest.operators.components import connected_components
from lakeingest.session import Scratch


@pytest.mark.parametrize("lot", [20, 1 << 20])
def test_components_of_chains_and_stars(spark, lot):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    edges += [(1000 + 2 * i, 1001 + 2 * i) for i in range(30)]
    random.Random(1).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"), lot)
    want = [(i, 100) for i in range(100, 141)] + [(i, 5) for i in [5, *range(200, 230)]] + [(1000 + i, 1000 + i // 2 * 2) for i in range(60)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).collect() == []
