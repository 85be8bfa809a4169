"""Hard negatives for contrastive training: other-label vectors that score just below an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .residues import ResidueMatrix, exact_scores
from lakeingest.session import Scratch

#: Anchors and candidates scored side by side inside a task.
TILE_ROWS, TILE_COLUMNS = 256, 4096
LOWEST, HIGHEST = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score ``low`` to ``high`` % of the positive.

    Reads ``vectors(vec_id, embedding, label)``; ``anchors`` is an SQL condition on ``vec_id``. Components become ``floor(scale * x)`` and a
    score is the integer inner product, computed exactly in a residue number system. Positives are other rows of the anchor's label, negatives
    rows of any other label; higher scores come first, ties by smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Percentages are exact while 100 times a score fits 64 bits.

    Anchors and vectors are dealt into blocks of about ``block_rows``, and every block of anchors meets every block of vectors in a
    task of its own, which returns only the best few rows per anchor. No label, however common, makes a task larger.

    Rows with a null id, a null label or a vector that is null, empty or holds a null or non-finite component take no part. Rows that share
    an id count as one (the least label, then the least vector). Vectors of different lengths don't meet. An anchor without positives, or a
    positive without negatives in its window, gives no rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = scratch.store(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda c: F.floor(c * scale)).alias("x")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )
    asked = rows.where(anchors)
    n_anchors, n_rows = asked.count(), rows.count()
    sides = -(-n_anchors // block_rows) or 1
    blocks = max(-(-n_rows // block_rows), -(-4 * spark.sparkContext.defaultParallelism // sides))

    def meet(left: DataFrame, compare, schema: str) -> DataFrame:
        """Every block of ``left`` with every block of ``rows``."""
        a = left.withColumn("side", F.pmod(F.hash("vec_id"), F.lit(sides))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        b = rows.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks))).withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
        return a.groupBy("side", "block").cogroup(b.groupBy("side", "block")).applyInArrow(compare, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = meet(asked, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    chosen = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores"))
    pairs = scratch.store(asked.join(listed, "vec_id"))

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(pairs, _negatives(negatives, low, high), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


class WindowBest:
    """For each of many score windows, the ``k`` best matches so far, best first; free places hold the lowest score."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.full((len(low), k), LOWEST), np.full((len(low), k), HIGHEST)

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, barred: np.ndarray) -> None:
        """Offer all ``ids`` with their ``scores`` (a row per window), but for the ``barred`` pairs."""
        least = np.maximum(self.low[windows], self.scores[windows, -1])
        fits = (scores >= least[:, None]) & (scores <= self.high[windows, None]) & ~barred
        if scores.shape[1] > self.k and np.count_nonzero(fits) > 4 * self.k * len(windows):  # sort only what can be among the best
            fits &= scores >= np.partition(np.where(fits, scores, LOWEST), -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(fits)
        touched = np.unique(row)
        window = np.concatenate([row, np.repeat(touched, self.k)])
        score = np.concatenate([scores[row, column], self.scores[windows[touched]].ravel()])
        match = np.concatenate([ids[column], self.ids[windows[touched]].ravel()])
        order = np.lexsort((match, -score, window))
        starts = np.searchsorted(window[order], touched)
        first = order[starts[:, None] + np.arange(self.k)]
        self.scores[windows[touched]], self.ids[windows[touched]] = score[first], match[first]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, id and score of every match."""
        window, place = np.nonzero(self.scores > LOWEST)
        return window, self.ids[window, place], self.scores[window, place]


def _same_width(anchors: pa.Table, rows: pa.Table):
    """Row numbers and matrices of the anchors and rows whose vectors have the same length, one length at a time."""
    widths = [t.column("x").combine_chunks().value_lengths().to_numpy() for t in (anchors, rows)]
    for width in np.intersect1d(*widths):
        own = [np.flatnonzero(w == width) for w in widths]
        yield *own, *(
            ResidueMatrix(t.column("x").combine_chunks().take(pa.array(at)).flatten().to_numpy().reshape(-1, width)) for t, at in zip((anchors, rows), own)
        )


def _tiles(n: int, size: int) -> list[slice]:
    return [slice(i, i + size) for i in range(0, n, size)]


def _positives(k: int):
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, other = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        labels, groups = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        best = WindowBest(np.full(len(ids), LOWEST + 1), np.full(len(ids), HIGHEST), k)
        for own, met, a, b in _same_width(anchors, rows):
            by_label = np.argsort(groups[met], kind="stable")
            for label in np.unique(labels[own]):
                lo, hi = np.searchsorted(groups[met][by_label], [label, label + 1])
                same, alike = np.flatnonzero(labels[own] == label), by_label[lo:hi]
                for i in _tiles(len(same), TILE_ROWS):
                    for j in _tiles(len(alike), TILE_COLUMNS):
                        mine, theirs = own[same[i]], met[alike[j]]
                        best.add(mine, exact_scores(a, b, same[i], alike[j]), other[theirs], ids[mine][:, None] == other[theirs])
        anchor, match, score = best.found()
        return pa.table({"anchor_id": ids[anchor], "positive_id": match, "positive_score": score})
    return compare


def _negatives(k: int, low: int, high: int):
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, other = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        labels, groups = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        listed = anchors.column("ids").combine_chunks()
        counts, positive, reached = listed.value_lengths().to_numpy(), listed.flatten().to_numpy(), anchors.column("scores").combine_chunks().flatten().to_numpy()
        first = np.cumsum(counts) - counts
        best = WindowBest(-(-low * reached // 100), high * reached // 100, k)
        for own, met, a, b in _same_width(anchors, rows):
            for i in _tiles(len(own), TILE_ROWS):
                for j in _tiles(len(met), TILE_COLUMNS):
                    scores, same = exact_scores(a, b, i, j), labels[own[i]][:, None] == groups[met[j]]
                    for turn in range(counts[own[i]].max(initial=0)):
                        has = counts[own[i]] > turn
                        best.add(first[own[i]][has] + turn, scores[has], other[met[j]], same[has])
        window, match, score = best.found()
        return pa.table({
            "anchor_id": np.repeat(ids, counts)[window], "positive_id": positive[window], "negative_id": match,
            "positive_score": reached[window], "negative_score": score,
        })
    return compare
