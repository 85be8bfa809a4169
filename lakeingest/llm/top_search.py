"""Exact top-k inner-product search that scores candidates block by block, best upper bound first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeingest.session import Scratch

#: Rows in a block of candidates, and queries that are scored side by side.
BLOCK, SIDE = 128, 1024


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, query_rows: int = 1 << 16) -> DataFrame:
    """The ``k`` best candidates of ``vectors(vec_id, embedding)`` for each of ``queries(vec_id, embedding)``.

    Components become ``floor(scale * x)``; the score is the integer inner product. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query's own id is never its match. The result is exact as long as
    scores stay below 2^53.

    Candidates are cut into blocks that keep the least and greatest value of every component. For each query the blocks are taken
    in the order of the greatest score they could hold, and no further once that lies below the ``k``-th score found. Queries go to all
    tasks in lots of at most ``query_rows``, each task keeping ``k`` matches per query, so memory depends on neither table's size.
    Vectors that are null, empty or hold null or non-finite components take no part; rows that share an id count as one (the least
    vector). Vectors of different lengths don't match.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "top-matches")
    candidates, asked = scratch.store(_whole(vectors, scale)), scratch.store(_whole(queries, scale))
    lots = -(-asked.count() // query_rows)
    found = []
    for lot in range(lots):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(lots)) == lot).toPandas()
        for width, same in part.groupby(part["x"].map(len)):
            shared = spark.sparkContext.broadcast((same["vec_id"].to_numpy(), np.stack(same["x"]).astype(float)))
            near = candidates.where(F.size("x") == width).mapInArrow(_best(shared, k), "query_id long, vec_id long, score long")
            order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            found.append(scratch.store(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)))
    result = found[0] if found else spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("query_id", "rank", "vec_id", "score")


def _whole(vectors: DataFrame, scale: float) -> DataFrame:
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("x"))
        .groupBy("vec_id").agg(F.min("x").alias("x"))
    )


def coherent_order(x: np.ndarray, rows: np.ndarray, block: int = BLOCK) -> list[np.ndarray]:
    """Cut rows into blocks of similar vectors by halving at the component that varies most."""
    out, waiting = [], [rows]
    while waiting:
        part = waiting.pop()
        if len(part) <= block:
            out.append(part)
            continue
        widest = int(np.argmax(x[part].var(axis=0)))
        part = part[np.argsort(x[part, widest], kind="stable")]
        half = -(-len(part) // (2 * block)) * block
        waiting += [part[half:], part[:half]]
    return [b for b in out if len(b)]


class Best:
    """The ``k`` best matches of each query so far, best first; missing ones have a score of minus infinity."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores, self.matches = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Search one range of candidates."""
        blocks = coherent_order(x, np.arange(len(x)))
        low, high = (np.stack([f(x[b], axis=0) for b in blocks]) for f in (np.min, np.max))
        for lo in range(0, len(self.ids), SIDE):
            q = self.queries[lo:lo + SIDE]
            bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
            order = np.argsort(-bound, axis=1, kind="stable")
            for turn in range(len(blocks)):
                block = order[:, turn]
                open_now = np.flatnonzero(bound[np.arange(len(q)), block] >= self.scores[lo:lo + SIDE, -1])
                if not len(open_now):
                    break
                for b in np.unique(block[open_now]):
                    self._score(lo + open_now[block[open_now] == b], ids[blocks[b]], x[blocks[b]])

    def _score(self, rows: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        new = self.queries[rows] @ x.T
        new[self.ids[rows][:, None] == ids] = -np.inf
        better = (new >= self.scores[rows, -1:]).any(axis=1)
        rows, new = rows[better], new[better]
        scores = np.hstack([self.scores[rows], new])
        matches = np.hstack([self.matches[rows], np.broadcast_to(ids, new.shape)])
        best = np.lexsort((matches, -scores), axis=1)[:, :self.k]
        self.scores[rows], self.matches[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(matches, best, 1)


def _best(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*shared.value, k)
        for batch in batches:
            if len(batch):
                best.add(batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(len(batch), -1).astype(float))
        row, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.ids[row]), pa.array(best.matches[row, place]), pa.array(best.scores[row, place].astype(np.int64))], ["query_id", "vec_id", "score"]
        )
    return search
