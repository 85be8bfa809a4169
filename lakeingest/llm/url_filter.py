"""URL filtering by rules and, where none applies, by the likelihood ratio of two character language models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeingest.session import Scratch
from .arrowtext import utf8

#: Longest context of the models in bytes; with the byte it precedes, it fits a 64-bit number.
ORDER = 5
#: N-grams that make up one in this many of all, so at most this many, are scored where the URLs are read.
COMMON = 50_000
_SMOOTHING = 4.0

Rule = tuple[str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule ``host/path`` that fits, as ``struct(size, rule, verdict)``, or null.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    found = [F.when(fits(rule), F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in rules]
    return F.array_max(F.array(*found))


def url_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every URL with the ``ORDER`` bytes before it as one number, the byte itself lowest, and its row.

    Before a URL's start stand zeros. An n-gram of a shorter context is the lower part of the number.
    """
    data, at = utf8(urls)
    data = data[at[0]:at[-1]].astype(np.int64)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(data)) - (at[:-1] - at[0])[rows]
    grams = data.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= np.where(place[back:] >= back, data[:-back], 0) << (8 * back)
    return grams, rows


def ngram_ratios(urls: DataFrame, scratch: Scratch) -> DataFrame:
    """``gram``, its number ``n`` in all of ``urls(url, accepted)``, and the log of its probability after accepted over rejected URLs.

    Rows whose ``accepted`` is null are not learned from, but their n-grams get a ratio too. Counts of every context length
    are kept per n-gram, so the models grow with the URLs. Each longer context is smoothed towards the next shorter one:
    level by level, an n-gram is joined to the one without its first byte, which at most 256 share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, rows = url_ngrams(batch.column(0))
            accepted = np.array([-1 if a is None else int(a) for a in batch.column(1).to_pylist()], np.int64)[rows]
            distinct, which = np.unique(grams, return_inverse=True)
            n, good, bad = (np.bincount(which, chosen, len(distinct)).astype(np.int64) for chosen in (accepted >= -1, accepted == 1, accepted == 0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (distinct, n, good, bad)], ["gram", "n", "good", "bad"])

    sums = [F.sum(c).alias(c) for c in ("n", "good", "bad")]
    longest = urls.select("url", "accepted").mapInArrow(count, "gram long, n long, good long, bad long").groupBy("gram").agg(*sums)
    shorter = F.expr(f"explode(sequence(0, {ORDER})) AS size")
    levels = longest.select(shorter, "*").withColumn("gram", F.expr("gram & (shiftleft(1L, 8 * (size + 1)) - 1)")).groupBy("size", "gram").agg(*sums)
    context = Window.partitionBy("size", F.shiftright("gram", 8))  # holds one row per next byte
    levels = scratch.store(levels.select("*", F.sum("good").over(context).alias("all_good"), F.sum("bad").over(context).alias("all_bad")))

    p = None
    for size in range(ORDER + 1):
        level = levels.where(F.col("size") == size)
        if p is None:
            level = level.withColumns({"p_good": F.lit(1 / 256), "p_bad": F.lit(1 / 256)})
        else:
            level = level.withColumn("rest", F.col("gram").bitwiseAND((1 << 8 * size) - 1)).join(p.drop("n").withColumnRenamed("gram", "rest"), "rest")
        p = level.select("gram", "n", *(
            ((F.col(side) + _SMOOTHING * F.col(f"p_{side}")) / (F.col(f"all_{side}") + _SMOOTHING)).alias(f"p_{side}") for side in ("good", "bad")
        ))
    return scratch.store(p.select("gram", "n", (F.log("p_good") - F.log("p_bad")).alias("ratio")))


def url_scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``id`` and ``score`` of ``urls(id, url)``: the mean log ratio over a URL's bytes. Null and empty URLs have no row.

    Every URL starts alike, so the most common n-grams are summed where the URLs are read; only the others are joined.
    """
    total = ratios.agg(F.sum("n")).first()[0] or 0
    common = ratios.where(F.col("n") * COMMON >= total).select("gram", "ratio").toPandas().sort_values("gram")
    shared = urls.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(np.int64), common["ratio"].to_numpy(float)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ratio = shared.value
        for batch in batches:
            grams, rows = url_ngrams(batch.column(1))
            if not len(grams):
                continue
            at = np.searchsorted(known, grams).clip(0, max(0, len(known) - 1))
            found = known[at] == grams if len(known) else np.zeros(len(grams), bool)
            ids, n = batch.column(0).to_numpy(), np.bincount(rows, minlength=len(batch))
            sums = np.bincount(rows[found], ratio[at[found]], len(batch))
            some = np.flatnonzero(n)
            rare = ~found
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[some], ids[rows[rare]]])),
                pa.array(np.concatenate([-1 - ids[some], grams[rare]])),  # a key of its own, which no n-gram has
                pa.array(np.concatenate([sums[some], np.zeros(rare.sum())])),
                pa.array(np.concatenate([n[some], np.zeros(rare.sum(), np.int64)])),
            ], ["id", "gram", "known", "size"])

    found = urls.select("id", "url").mapInArrow(look_up, "id long, gram long, known double, size long")
    each = found.join(ratios.select("gram", "ratio"), "gram", "left")
    return each.groupBy("id").agg((F.sum(F.col("known") + F.coalesce("ratio", F.lit(0.0))) / F.sum("size")).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score from which to accept, with the best mean of both classes' accuracies over ``scored(score, accepted)``.

    Scores are counted in steps of 0.01. With one class missing, all are accepted.
    """
    bins = (
        scored.groupBy(F.floor(F.col("score") * 100).alias("bin"))
        .agg(F.count_if(F.col("accepted")).alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("bin").toPandas()
    )
    good, bad = bins["good"].sum(), bins["bad"].sum()
    if not good or not bad:
        return -np.inf
    kept_out = (bins["bad"].cumsum() - bins["bad"]) / bad
    let_in = 1 - (bins["good"].cumsum() - bins["good"]) / good
    return float(bins["bin"][int((kept_out + let_in).argmax())]) / 100


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every row's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score``.

    ``rules`` are ``(verdict, "host/path")`` pairs; the longest that fits decides. URLs no rule fits are judged by models
    trained on four fifths of those that one does, and calibrated on the rest: one on allowed, one on blocked URLs. Null and malformed URLs have an empty host and
    path, fit no rule and are judged as they are (null: score 0).
    """
    host, path = url_parts(F.col("url"))
    scratch = Scratch(pages.sparkSession, "url-filter")
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    parts = scratch.store(parts.select(
        "*", (F.col("match.verdict") == "allow").alias("accepted"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held"), F.monotonically_increasing_id().alias("id")
    ))
    ratios = ngram_ratios(parts.select("url", F.when(~F.col("held"), F.col("accepted")).alias("accepted")), scratch)
    judged = scratch.store(parts.join(url_scores(parts, ratios), "id", "left").withColumn("score", F.coalesce("score", F.lit(0.0))))
    threshold = calibrated_threshold(judged.where("held AND accepted IS NOT NULL"))
    verdict = F.coalesce("match.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "score")
