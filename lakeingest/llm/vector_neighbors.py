"""Near-duplicate vectors by a forest of random-projection trees with overlapping splits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.operators.components import connected_components
from lakeingest.session import Scratch

#: Vectors of a crowd that are compared with as many others in one task.
BLOCK = 4096


@dataclass
class Node:
    """A split along a random direction. Vectors whose projection lies between ``low`` and ``high`` go to both sides."""

    direction: np.ndarray
    low: float
    high: float
    sides: list[Node | int] = field(default_factory=list)


def grow(vectors: np.ndarray, most: int, overlap: float, random: np.random.Generator, leaves: list[int]) -> Node | int:
    """Split at the median of a random projection until a leaf holds ``most`` vectors; ``overlap`` of a node's vectors go both ways."""
    if len(vectors) <= most:
        leaves.append(len(leaves))
        return leaves[-1]
    direction = random.standard_normal(vectors.shape[1])
    at = vectors @ direction
    low, high = np.quantile(at, [0.5 - overlap / 2, 0.5 + overlap / 2])
    left, right = vectors[at <= high], vectors[at >= low]
    if max(len(left), len(right)) > 0.9 * len(vectors):  # equal projections: nothing left to split
        leaves.append(len(leaves))
        return leaves[-1]
    return Node(direction, low, high, [grow(left, most, overlap, random, leaves), grow(right, most, overlap, random, leaves)])


def leaves_of(tree: Node | int, vectors: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, rows in it)`` for each leaf that any of the vectors reaches."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    at = vectors[rows] @ tree.direction
    yield from leaves_of(tree.sides[0], vectors, rows[at <= tree.high])
    yield from leaves_of(tree.sides[1], vectors, rows[at >= tree.low])


def crowds(vectors: np.ndarray, least: float, most: int) -> np.ndarray:
    """Centres of regions where a vector is linked with more than ``most`` others, so that no leaf could hold them all."""
    near = np.concatenate([np.zeros(0, np.int64), *((vectors[i:i + 256] @ vectors.T >= least).sum(axis=1) for i in range(0, len(vectors), 256))])
    covered, centres = near <= most, []
    for i in np.argsort(-near, kind="stable"):
        if not covered[i]:
            centre = vectors[vectors @ vectors[i] >= least].mean(axis=0)
            centres.append(centre / np.linalg.norm(centre))
            covered |= vectors @ centres[-1] >= least
            covered[i] = True
    return np.array(centres).reshape(len(centres), vectors.shape[1])


def crowds_of(centres: np.ndarray, vectors: np.ndarray, least: float) -> list[np.ndarray]:
    """For each vector, the crowds whose centre it is near to."""
    return [np.flatnonzero(row) for row in vectors @ centres.T >= least]


def _strangers(a: list[np.ndarray], b: list[np.ndarray], below: int | None = None) -> np.ndarray | bool:
    """Which pairs share no crowd (numbered under ``below``)."""
    ids = np.unique(np.concatenate([*a, *b])).astype(np.int64)
    ids = ids if below is None else ids[ids < below]
    if not len(ids):
        return True
    a, b = (np.array([np.isin(ids, x) for x in side], np.float32).reshape(len(side), len(ids)) for side in (a, b))
    return a @ b.T == 0


def forest_neighbors(
    vectors: DataFrame, least: float = 0.93, trees: int = 12, leaf_rows: int = 1024, overlap: float = 0.15, sample_rows: int = 50_000
) -> DataFrame:
    """Link rows of ``vectors(vec_id, embedding, label)`` with equal labels and a cosine of ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links) and ``kept`` (``vec_id = component_id``).

    Equal vectors of a label form a class that goes on as one. The trees are fitted on at most ``sample_rows`` classes and
    every class is sent to its leaves in all of them, where vectors are compared in double precision. A leaf that is larger
    than ``leaf_rows`` at the size of the whole table is split on by more trees in its task. A pair that meets in several leaves
    counts in the first; crowds of linked vectors too large for a leaf are compared whole beforehand, in pairs of blocks.
    A leaf or block returns counts and a spanning forest of its links, never the pairs. Vectors that are null, empty or zero or hold null or non-finite
    components, and rows without a label or id, are linked with nothing; rows that share an id count as one in ``component_id``.
    """
    scratch = Scratch(vectors.sparkSession, "vector-neighbours")
    x = F.transform("embedding", lambda c: c.cast("double") + F.lit(0.0))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(x, lambda c: c != 0) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    )
    rows = vectors.select("vec_id", "label", F.when(F.coalesce(usable, F.lit(False)), x).alias("x")).withColumn("key", F.xxhash64("label", "x"))
    usable_rows = rows.where("x IS NOT NULL")
    classes = scratch.store(usable_rows.groupBy("label", "key", "x").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = classes.select("x").orderBy(F.xxhash64("key")).limit(sample_rows).toPandas()["x"]
    widths = sample.map(len)
    forest, dense = {}, {}
    for width in sorted(widths.unique()):
        own = _unit(np.stack(sample[widths == width]))
        random = np.random.default_rng(int(width))
        most = max(20, int(len(own) * leaf_rows / max(largest, 1)))
        dense[width] = crowds(own, least, most)
        forest[width] = [grow(own, most, overlap, random, []) for _ in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast((forest, dense))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["x"].map(len)
            for width in lengths.unique():
                part = batch[lengths == width].reset_index(drop=True)
                own = _unit(np.stack(part["x"]))
                at = [[] for _ in range(len(part))]
                for number, tree in enumerate(shared.value[0].get(width) or [0]):
                    for leaf, members in leaves_of(tree, own):
                        for row in members:
                            at[row].append(number << 40 | leaf)
                yield part.assign(leaves=at, crowds=crowds_of(shared.value[1].get(width, own[:0]), own, least))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["x"].map(len)
            for width in lengths.unique():
                part = batch[lengths == width]
                own = _unit(np.stack(part["x"]))
                part = part.assign(crowds=crowds_of(shared.value[1].get(width, own[:0]), own, least))
                yield part[part["crowds"].map(len) > 0]

    sent = classes.mapInPandas(send, "label int, key long, x array<double>, rep long, copies long, leaves array<long>, crowds array<long>")
    leaves = sent.withColumn("leaf", F.explode("leaves")).withColumn("width", F.size("x"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return leaf_links(group, least, leaf_rows, overlap, trees)

    linked = "rep long, label int, key long, links long, other long"
    found = leaves.groupBy("label", "width", "leaf").applyInPandas(compare, linked)
    if any(map(len, dense.values())):
        gathered = classes.mapInPandas(gather, "label int, key long, x array<double>, rep long, copies long, crowds array<long>")
        gathered = gathered.withColumn("crowd", F.explode("crowds")).withColumn("width", F.size("x"))
        blocks = gathered.groupBy("label", "width", "crowd").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        paired = (
            gathered.join(blocks, ["label", "width", "crowd"]).withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("one", F.least("block", "with")).withColumn("two", F.greatest("block", "with")).drop("blocks", "with")
        )
        found = found.unionByName(
            paired.groupBy("label", "width", "crowd", "one", "two").applyInPandas(lambda group: block_links(group, least), linked)
        )
    found = scratch.store(found)
    counts = found.groupBy("label", "key").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("other IS NOT NULL").select(F.col("rep").alias("a"), F.col("other").alias("b")), scratch)
    named = (
        classes.select("label", "key", "rep", "copies").join(counts, ["label", "key"], "left").join(joined, F.col("rep") == F.col("node"), "left")
        .select("label", "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    linked = usable_rows.select("vec_id", "label", "key").join(named, ["label", "key"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("x IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large and small values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def block_links(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks of a crowd, or within one, as counts and edges that span what they connect."""
    group = group.sort_values("block", kind="stable")
    first = group["block"].to_numpy() == group["one"].iloc[0]
    x, copies, members, crowd = _unit(np.stack(group["x"])), group["copies"].to_numpy(), list(group["crowds"]), int(group["crowd"].iloc[0])
    a = np.flatnonzero(first)
    b = a if group["one"].iloc[0] == group["two"].iloc[0] else np.flatnonzero(~first)
    near = np.zeros((len(a), len(b)), bool)
    for lo in range(0, len(a), 512):
        near[lo:lo + 512] = (x[a[lo:lo + 512]] @ x[b].T >= least) & _strangers(members[lo:lo + 512], [members[i] for i in b], crowd)
    if b is a:
        np.fill_diagonal(near, False)
    links, root = np.zeros(len(x), np.int64), np.arange(len(x), dtype=np.int32)
    links[a] = near @ copies[b]
    if b is not a:
        links[b] = copies[a] @ near
    while True:  # everyone takes the least root among those linked with it
        before = root.copy()
        for lo in range(0, len(a), 512):
            part, rows = near[lo:lo + 512], a[lo:lo + 512]
            if len(b):
                root[rows] = np.minimum(root[rows], np.where(part, root[b], len(x)).min(axis=1))
                root[b] = np.minimum(root[b], np.where(part, root[rows][:, None], len(x)).min(axis=0))
        if (root == before).all():
            return _spanned(group, links, root)


def _spanned(group: pd.DataFrame, links: np.ndarray, root: np.ndarray) -> pd.DataFrame:
    rep = group["rep"].to_numpy()
    other = pd.Series(rep[root], dtype="Int64").mask(pd.Series(root == np.arange(len(root))))
    out = pd.DataFrame({"rep": rep, "label": group["label"].to_numpy(), "key": group["key"].to_numpy(), "links": links, "other": other})
    return out[(out["links"] > 0) | out["other"].notna()]


def leaf_links(group: pd.DataFrame, least: float, leaf_rows: int, overlap: float, trees: int) -> pd.DataFrame:
    """Per vector of a leaf, how many others it is linked with here first, and edges that span its linked groups."""
    x, n = _unit(np.stack(group["x"])), len(group)
    here, copies = int(group["leaf"].iloc[0]), group["copies"].to_numpy()
    places = [np.asarray(p) for p in group["leaves"]]
    width = max(map(len, places))
    at = np.stack([np.pad(p, (0, width - len(p)), constant_values=-1 - i) for i, p in enumerate(places)])
    parts = [np.arange(n)]
    if n > 2 * leaf_rows:
        random, parts = np.random.default_rng(here & 0xFFFFFFFF), []
        for _ in range(trees):
            parts += [rows for _, rows in leaves_of(grow(x, leaf_rows, overlap, random, []), x)]
    seen = [[] for _ in range(n)] if len(parts) > 1 else None
    for number, rows in enumerate(parts if seen else ()):
        for row in rows:
            seen[row].append(number)
    links, root, members = np.zeros(n, np.int64), np.arange(n), list(group["crowds"])
    for number, rows in enumerate(parts):
        for lo in range(0, len(rows), 512):
            near = x[rows[lo:lo + 512]] @ x[rows].T >= least
            a, b = np.nonzero(near & _strangers([members[i] for i in rows[lo:lo + 512]], [members[i] for i in rows]))
            a, b = rows[a + lo], rows[b]
            a, b = a[a < b], b[a < b]
            for i in range(0, len(a), 1 << 14):
                p, q = a[i:i + (1 << 14)], b[i:i + (1 << 14)]
                both = np.where((at[p][:, :, None] == at[q][:, None, :]).any(axis=2), at[p], np.iinfo(np.int64).max).min(axis=1)
                first = both == here
                if seen:
                    first &= [min(set(seen[u]).intersection(seen[v])) == number for u, v in zip(p, q)]
                np.add.at(links, p[first], copies[q[first]])
                np.add.at(links, q[first], copies[p[first]])
                for u, v in zip(p[first].tolist(), q[first].tolist()):
                    u, v = _find(root, u), _find(root, v)
                    root[max(u, v)] = min(u, v)
    root = np.array([_find(root, i) for i in range(n)], np.int64)
    return _spanned(group, links, root)


def _find(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return i
