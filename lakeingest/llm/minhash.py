"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.operators.components import connected_components, joined_stars
from lakeingest.session import Scratch

from .arrowtext import mix, texts
from .shingles import OnePermutation, shingle_set, similar

#: Members of a star whose texts go to one task together, and classes and shingles in one side of a block.
STAR, BLOCK, BLOCK_SHINGLES = 512, 1024, 1 << 22


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` % or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``
    (``doc_id = component_id``).

    Documents with the same set form a class, which goes on as one document, so thousands of copies
    cost as much as one. Signatures are cut into bands; the classes that share a band are compared with
    one of them, the star's centre, and a link is confirmed on the full shingle sets. Where a bucket's classes
    are still apart after that, all of them are compared, in blocks that a task can hold, so no pair
    that shares a bucket is left out. With 32 bands of 4 rows, a pair at exactly 75 % shares no bucket once in 190,000 cases.

    A text of fewer words is one shingle. Empty, blank and null texts have ``n_shingles`` 0 and are linked
    with nothing. Rows that share a ``doc_id`` count as one document; rows without one are never linked,
    have a null ``component_id`` and are kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    signed = scratch.store(docs.mapInArrow(_signatures(words, bands, rows), "doc_id long, n long, set_a long, set_b long, bands array<long>"))
    linkable = signed.where("n > 0 AND doc_id IS NOT NULL")
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    bucketed = (
        linkable.groupBy("set_a", "set_b").agg(F.min_by(F.struct("doc_id", "n", "bands"), "doc_id").alias("c"))
        .select(F.col("c.doc_id").alias("rep"), "c.n", F.explode("c.bands").alias("bucket"))
    )
    crowded = bucketed.groupBy("bucket").agg(F.min("rep").alias("lo"), F.max("rep").alias("hi")).where("lo < hi").select("bucket")
    shared = scratch.store(bucketed.join(crowded, "bucket"))
    members = scratch.store(docs.join(shared.select(F.col("rep").alias("doc_id")).distinct(), "doc_id"))

    several = linkable.groupBy("doc_id").agg(F.min("set_a").alias("lo"), F.max("set_a").alias("hi")).where("lo < hi").select("doc_id")
    links = scratch.store(  # an id that stands for several texts joins their classes
        linkable.join(several, "doc_id").join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("rep").alias("b")).distinct()
    )
    links = links.unionByName(_star_links(shared, members, words, percent))
    labels = connected_components(links, scratch)
    rest = scratch.store(_block_links(_apart(shared, labels), members, words, percent))
    if not rest.isEmpty():
        labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest), scratch)

    named = classes.join(labels, classes.rep == labels.node, "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    whole = signed.join(named, ["set_a", "set_b"], "left")
    component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _signatures(words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = OnePermutation(bands, rows)
        for batch in batches:
            n, a, b, keys, at = [], [], [], [], [0]
            for text in texts(batch.column(1)):
                found = shingle_set(text, words)
                n.append(len(found))
                a.append(found.sum(dtype=np.uint64))
                b.append(mix(found ^ np.uint64(words)).sum(dtype=np.uint64))
                if len(found):
                    keys.append(signer.bands_of(found))
                at.append(at[-1] + (bands if len(found) else 0))
            values = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))],
                ["doc_id", "n", "set_a", "set_b", "bands"],
            )
    return sign


def _star_links(shared: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of the classes in each bucket to its centre, the class with the smallest id."""
    centre = shared.groupBy("bucket").agg(F.min(F.struct("rep", "n")).alias("c"))
    close = (F.col("rep") != F.col("c.rep")) & (100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n"))
    pairs = shared.join(centre, "bucket").where(close).select(F.col("c.rep").alias("centre"), F.col("rep").alias("doc_id")).distinct()
    lanes = pairs.groupBy("centre").agg(F.ceil(F.count("*") / STAR).alias("lanes"))  # a centre of very many members goes to several tasks
    pairs = pairs.join(lanes, "centre").select("centre", F.pmod(F.xxhash64("doc_id"), "lanes").alias("lane"), "doc_id")
    centres = pairs.select("centre", "lane", F.col("centre").alias("doc_id")).distinct()
    lined_up = (
        centres.withColumn("member", F.lit(False)).unionByName(pairs.withColumn("member", F.lit(True)))
        .join(members, "doc_id").select("centre", "lane", "member", "doc_id", "text")
        .repartition("centre", "lane").sortWithinPartitions("centre", "lane", "member")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, sets = None, []  # a centre comes before its members; it has several texts if its id stands for several
        for batch in batches:
            keep = []
            for key, lane, member, text in zip(*(batch.column(i).to_pylist() for i in range(3)), texts(batch.column(4))):
                if (key, lane) != star:
                    star, sets = (key, lane), []
                found = shingle_set(text, words)
                if not member:
                    sets.append(found)
                keep.append(member and any(similar(found, s, percent) for s in sets))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return lined_up.mapInArrow(confirm, "a long, b long")


def _apart(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``(bucket, rep, n, component)`` of the buckets whose classes aren't all connected; of buckets with the same classes, one.

    In a bucket of two, both have met.
    """
    shared = shared.join(labels.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    whole = F.struct(F.count("*").alias("size"), F.bit_xor(F.xxhash64("rep")).alias("x"), F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y"))
    buckets = shared.groupBy("bucket").agg(whole.alias("classes"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    once = buckets.where("classes.size > 2 AND lo < hi").groupBy("classes").agg(F.min("bucket").alias("bucket")).select("bucket")
    return shared.join(once, "bucket").select("bucket", "rep", "n", "component")


def _block_links(apart: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between all classes of a bucket that aren't connected yet.

    Large buckets are dealt into slices, and each two slices meet in a task, which returns only as many links as connect what it found.
    """
    sizes = apart.groupBy("bucket").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("slices"))
    cells = (
        apart.join(sizes, "bucket").withColumn("slice", F.pmod(F.xxhash64("rep"), "slices"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("bucket", F.least("slice", "with").alias("one"), F.greatest("slice", "with").alias("other"), "slice", F.col("rep").alias("doc_id"), "component")
    )

    def compare(cell: pa.Table) -> pa.Table:
        ids, component, slices = (cell[name].to_numpy() for name in ("doc_id", "component", "slice"))
        sets = [shingle_set(text, words) for text in texts(cell["text"])]
        names, place, count = np.unique(component, return_inverse=True, return_counts=True)
        rows = np.flatnonzero(place != count.argmax())  # the largest component needs no comparison within itself
        both, n = common_counts(sets, rows), np.array([len(s) for s in sets])
        near = (100 * both >= percent * (n[rows, None] + n - both)) & (component[rows, None] != component)
        if cell["one"][0] != cell["other"][0]:
            near &= slices[rows, None] != slices
        i, j = np.nonzero(near)
        a, b = joined_stars(ids[rows[i]], ids[j])
        return pa.table({"a": a, "b": b})

    # Cells are small but take long: a number of partitions that is set keeps adaptive execution from putting them into one task.
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cells.join(members, "doc_id").repartition(partitions, "bucket", "one", "other")
    return dealt.groupBy("bucket", "one", "other").applyInArrow(compare, "a long, b long")


def common_counts(sets: list[np.ndarray], rows: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many shingles each of ``rows`` has in common with every set, counted by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingle, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1
    shared = count[place] > 1
    owner, place = owner[shared], rank[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((len(rows), len(sets)), np.float32)
    total = int(place[-1]) + 1 if len(place) else 0
    for lo in range(0, total, columns):
        part = slice(*np.searchsorted(place, [lo, lo + columns]))
        has = np.zeros((len(sets), min(columns, total - lo)), np.float32)
        has[owner[part], place[part] - lo] = 1
        both += has[rows] @ has.T
    return both
