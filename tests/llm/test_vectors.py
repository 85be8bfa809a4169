"""Vector operators against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from lakeingest.llm.top_search import top_matches
from lakeingest.llm.vector_neighbors import forest_neighbors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, leaf int"


def clustered(n, width=16, seed=1):
    """Vectors in tight and loose groups, with exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 12, width))
    x = centres[rng.integers(0, len(centres), n)] + rng.standard_normal((n, width)) * rng.choice([0.05, 0.3, 0.6], (n, 1))
    x[n // 2:n // 2 + n // 6] = x[0]
    return x.astype(np.float32)


def table(spark, vectors, labels):
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist(), label, "x", 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(5000 + i, v, 0, "x", 1) for i, v in enumerate(odd)] + [(6000, vectors[0].tolist(), None, "x", 1), (None, vectors[0].tolist(), 0, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("leaf_rows,sample_rows", [(1024, 50_000), (64, 50_000), (64, 100)])
def test_links_equal_all_pairs(spark, leaf_rows, sample_rows):
    vectors = clustered(900)
    labels = [i % 2 for i in range(900)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in forest_neighbors(table(spark, vectors, labels), leaf_rows=leaf_rows, sample_rows=sample_rows).collect()}
    assert len(got) == 900 + 8 + 2
    counts = np.array([got[i].n_links for i in range(900)])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.97 * linked.sum()
    group = np.arange(900)
    for _ in range(900):
        new = np.minimum(group, np.where(linked, group, 900).min(axis=1))
        if (new == group).all():
            break
        group = new
    assert np.mean([got[i].component_id == group[i] for i in range(900)]) >= 0.99
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (*range(5000, 5006), 6000)] == [(0, i, True) for i in (*range(5000, 5006), 6000)]
    assert (got[5006].n_links, got[5007].component_id) == (1, 5006)


def test_links_inside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.standard_normal(64) + 0.2 * rng.standard_normal((12_000, 64)), rng.standard_normal((3000, 64))]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.concatenate([(unit[i:i + 1000] @ unit.T >= 0.93).sum(axis=1) - 1 for i in range(0, len(unit), 1000)])
    df = spark.createDataFrame(pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors), "label": pa.array([1] * len(vectors), pa.int32())}))
    got = forest_neighbors(df).toPandas().set_index("vec_id").sort_index()
    assert linked[:12_000].min() > 8000
    assert abs(got["n_links"].sum() - linked.sum()) <= 0.001 * linked.sum()
    assert (got["component_id"][:12_000] == 0).all() and got["kept"][12_000:].all()


def test_best_matches_equal_all_scores(spark):
    vectors = np.round(clustered(700), 1)
    df = table(spark, vectors, [0] * 700)
    got = top_matches(df, df.where("vec_id % 20 = 0"), k=7, query_rows=20).collect()
    whole = np.floor(vectors.astype(float) * 64).astype(int)
    whole = {i: v for i, v in enumerate(whole)} | {5002: np.zeros(16, int), 6000: whole[0]}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(tuple(r) for r in got if r.query_id is not None) == sorted(want)


def test_fewer_candidates_than_asked_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    two = spark.createDataFrame([(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (7, [-1.0, 0.01], 1), (math.floor(9.5), [math.inf, 1.0], 1)], schema)
    assert [tuple(r) for r in top_matches(two, two.where("vec_id = 0")).collect()] == [(0, 1, 7, -4096)]
    empty = two.limit(0)
    assert top_matches(empty, empty).collect() == [] and forest_neighbors(empty).collect() == []
