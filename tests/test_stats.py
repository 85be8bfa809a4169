"""Distributed exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import math
import random

import numpy as np

from lakeingest.operators import stats


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    # Invented values: a heavily repeated value, a wide spread, NULLs and NaN.
    xs = [5.0] * 300 + [rng.uniform(-1e6, 1e6) for _ in range(700)] + [None] * 20 + [float("nan")] * 5
    ys = [float(i % 13) for i in range(97)] + [None] * 3 + [None] * (len(xs) - 100)
    df = spark.createDataFrame(list(zip(xs, ys)), "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = stats.exact_quantiles(df, ["a", "b"], probs, buckets=16)
    for name, col in (("a", xs), ("b", ys)):
        present = [v for v in col if v is not None and not math.isnan(v)]
        want = np.quantile(np.array(present), probs, method="linear")
        assert np.allclose(got[name], want, rtol=1e-12, atol=1e-9), name


def test_exact_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "a double")
    assert stats.exact_quantiles(df, ["a"], [0.5]) == {"a": [None]}
