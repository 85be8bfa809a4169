"""Spelling variants: words one edit apart, found by composing the vocabulary's acceptor with a one-edit transducer and itself."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .acceptors import Acceptor
from lakeingest.session import Scratch


def group_spellings(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, cell_words: int = 1 << 14) -> DataFrame:
    """Group the words of ``docs(text)`` under the spelling they are most likely a slip of.

    Words are maximal runs of Latin letters (``A-Z a-z`` and U+00C0 to U+00FF), with A-Z in lower case; those of ``min_length`` letters or
    more that occur ``min_count`` times or more are compared. Returns for each: ``word``; ``form``, the word one edit away (a letter inserted,
    deleted or replaced) that occurs most, ties by code points, if it occurs ``ratio`` times as often, else null; ``root``, where
    following forms ends; ``n``, its count; ``n_near``, how many words are one edit away; and ``form_n``, the form's count.

    Two such words share their first or their last ``min_length // 2`` letters. So the vocabulary is split by the state that the acceptor
    reaches after so many letters, once read forwards and once backwards, and each part is composed by itself. A part of more than ``cell_words``
    is cut into slices that meet in pairs, so the memory of a task doesn't depend on the vocabulary.

    Null and empty texts have no words. Other columns are ignored, repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession, "spellings")
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}+"), F.lit(0))).alias("run")
    spelled = docs.select(run).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    words = scratch.store(spelled.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))

    near = _cells(words, min_length // 2, cell_words).groupBy("side", "part", "one", "other").applyInArrow(
        _compare(min_length // 2), "word string, n_near long, form string, form_n long"
    )
    first = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best"))
    chosen = F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best"))
    judged = scratch.store(
        words.join(near, "word", "left").withColumn("best", chosen)
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", "best.form_n")
    )
    roots = _roots(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")), scratch)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _cells(words: DataFrame, fixed: int, cell_words: int) -> DataFrame:
    """Deal the words, as they are and reversed, into the parts and pairs of slices to compare."""
    sides = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("side")).withColumn(
        "start", F.when(F.col("side"), F.right("word", F.lit(fixed))).otherwise(F.left("word", F.lit(fixed)))
    )
    starts = sides.groupBy("side", "start").agg(F.ceil(F.count("*") / cell_words).alias("slices"))
    parts = max(1, -(-words.count() // cell_words))
    together = F.pmod(F.xxhash64("start"), F.lit(parts)).cast("string")  # small parts share a task
    slice_ = F.pmod(F.xxhash64("word"), F.col("slices"))
    return (
        sides.join(starts, ["side", "start"]).withColumn("part", F.when(F.col("slices") > 1, F.col("start")).otherwise(together)).withColumn("slice", slice_)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("side", "part", F.least("slice", "with").alias("one"), F.greatest("slice", "with").alias("other"), "slice", "word", "n")
    )


def _compare(fixed: int):
    def compare(cell: pa.Table) -> pa.Table:
        """How many words of the cell are near each other one, and the most frequent of these."""
        backwards, across = cell["side"][0].as_py(), cell["one"][0] != cell["other"][0]
        cell = cell.sort_by("word")
        words = cell["word"].to_pylist()
        order = np.arange(len(words))
        if backwards:
            order = np.array(sorted(order, key=lambda i: words[i][::-1]))
        pairs = Acceptor([words[i][::-1] if backwards else words[i] for i in order]).one_edit_pairs(fixed)
        a, b = order[np.fromiter((i for pair in pairs for i in pair), np.int64).reshape(-1, 2)].T
        keep = np.ones(len(a), bool)
        if backwards:  # words that share their start too have met when read forwards
            _, start = np.unique(np.array([w[:fixed] for w in words], object).astype(str), return_inverse=True)
            keep &= start[a] != start[b]
        if across:
            slices = cell["slice"].to_numpy()
            keep &= slices[a] != slices[b]
        word, near = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
        n = cell["n"].to_numpy()
        best = np.lexsort((near, -n[near], word))
        found, first, count = np.unique(word[best], return_index=True, return_counts=True)
        form = near[best][first]
        return pa.table({"word": cell["word"].take(pa.array(found)), "n_near": count, "form": cell["word"].take(pa.array(form)), "form_n": n[form]})
    return compare


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow ``forms(word, root)`` to the end, twice as far in each pass; counts grow along the way, so there are no circles."""
    while True:
        forms = scratch.store(forms)
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
