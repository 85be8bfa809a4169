"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, lot: int = 1 << 20) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Tasks first join what their own edges connect, ``lot`` edges at a time, so that only stars around the smallest node they know are
    left. While these are more than one lot, large-star and small-star steps follow: every node hands its neighbours to the smallest one among
    them. The number of passes grows with the logarithm of a component's diameter, and no node's neighbours are ever gathered in one place.
    Nodes are whole numbers; null nodes and self-loops are ignored.
    """
    a, b = F.col("a"), F.col("b")
    stars = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where(a != b).mapInArrow(_joined(lot), "a long, b long").distinct()
    before = None
    while True:
        stars = scratch.store(stars)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        last = state[0] <= lot
        if last:
            stars = stars.coalesce(1).mapInArrow(_joined(lot), "a long, b long")
        if last or state == before:
            return stars.select(a.alias("node"), b.alias("component")).unionByName(stars.select(b.alias("node"), b.alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("root").alias("b")).where(a != b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where(b != F.col("root")).select(b.alias("a"), F.col("root").alias("b"))
        stars = small.unionByName(least.select("a", F.col("root").alias("b"))).mapInArrow(_joined(lot), "a long, b long").distinct()


def joined_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as edges from each node to the smallest one it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        one, other = root[place[:len(a)]], root[place[len(a):]]
        if (one == other).all():
            away = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[away], nodes[root[away]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]


def _joined(lot: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def stars() -> pa.RecordBatch:
            ends = joined_stars(*(np.concatenate([w.column(i).to_numpy() for w in waiting]) for i in (0, 1)))
            return pa.RecordBatch.from_arrays([*map(pa.array, ends)], ["a", "b"])

        for batch in batches:
            if waiting and sum(map(len, waiting)) + len(batch) > lot:
                yield stars()
                waiting = []
            waiting.append(batch)
        if waiting:
            yield stars()
    return join
