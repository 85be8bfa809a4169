"""Exact residue products and hard negatives against plain integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from lakeingest.llm.hard_negatives import hard_negatives
from lakeingest.llm.residues import ResidueMatrix, exact_scores

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, side string, x int"


@pytest.mark.parametrize("width,size", [(1, 3), (64, 256), (64, 1 << 20), (700, 5000), (3, 1 << 30), (300, 1 << 27)])
def test_scores_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size + 1, (70, width)), rng.integers(-size, size + 1, (90, width))
    a[0], b[0], b[1] = size, size, -size
    assert (exact_scores(ResidueMatrix(a), ResidueMatrix(b), slice(None), np.arange(90)) == a @ b.T).all()


def plain(rows, every, positives=5, negatives=3):
    whole = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows}
    out = []
    for a in (i for i in whole if i % every == 0):
        scores = sorted((-int(whole[a][1] @ v), i, label) for i, (label, v) in whole.items() if i != a and len(v) == len(whole[a][1]))
        for p, positive, _ in [s for s in scores if s[2] == whole[a][0]][:positives]:
            fits = [s for s in scores if s[2] != whole[a][0] and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(a, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [40, 1 << 15])
def test_equals_comparing_all_rows(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 8))
    vectors = np.round(centres[rng.integers(0, 12, 600)] + rng.standard_normal((600, 8)) * 0.6, 1)  # coarse, so that scores tie
    vectors[300:380] = vectors[7]
    rows = [(i, v.tolist(), int(i % 3 and i % 5)) for i, v in enumerate(vectors)] + [(1000 + i, [1.0 + i, 2.0], i % 2) for i in range(9)]
    odd = [(2000, None, 1), (2010, [], 1), (2020, [float("nan")] * 8, 1), (2030, [None] + [1.0] * 7, 1), (2040, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame([(*r, 7, "s", 7) for r in rows + odd + rows[:50]], SCHEMA)
    got = hard_negatives(df, "vec_id % 10 = 0", block_rows=block_rows).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 10)


def test_without_anchors_or_rows(spark):
    few = spark.createDataFrame([(1, [1.0], 1, 0, "", 0), (2, [1.0], 1, 0, "", 0)], SCHEMA)
    assert hard_negatives(few, "vec_id = 5").collect() == []
    assert hard_negatives(few, "vec_id = 1").collect() == []
    assert hard_negatives(few.limit(0), "true").collect() == []
