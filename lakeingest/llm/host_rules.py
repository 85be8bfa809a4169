"""Quality rules on whole texts, judged for every document and, with shrunk failure rates, for every host."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrowtext import SPACE, texts, word_hashes
from lakeingest.session import Scratch

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: A document that fails one of these goes, whatever its host.
DOCUMENT_RULES = {"few_words": "n_words < 20", "repeated_words": "100 * n_repeat_words > 30 * n_words"}
#: These only count against the host: one such page may be fine, a host full of them isn't.
HOST_RULES = {"symbols": "10 * n_symbols > n_words", "repeated_lines": "100 * n_dup_lines > 30 * n_lines"}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WEIGHTS = np.random.Generator(np.random.PCG64(8)).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def filter_by_host(
    docs: DataFrame, host: str = "source", document_rules: Mapping[str, str] = DOCUMENT_RULES, host_rules: Mapping[str, str] = HOST_RULES,
    max_rate: float = 0.5, window: int = 8,
) -> DataFrame:
    """Judge ``docs(doc_id, text, <host>)`` by rules on each text and by how often its host breaks them.

    Rules are SQL conditions on the measures of a text: ``n_words`` between white space, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in runs of ``window``
    words that the text has twice or more). Returns these, ``failed`` (names of the rules broken), ``base_failed`` (one of them is in
    ``document_rules``), ``host_rates`` (a host's shrunk failure rate by rule) and ``kept``: no document rule broken and no rate of the host
    above ``max_rate``.

    For each rule, a beta prior is fitted to the failure rates of all hosts, so a host with few documents is judged mostly by what is
    usual and a large one by its own record. Only measures are shuffled, never texts.

    Null texts count as empty and fail for lack of words. Documents without a host are judged by themselves and have no rates. Every input
    row gives one row, repeated ones included; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "host-rules")
    rules = {**host_rules, **document_rules}
    schema = "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(_measure(window), schema)
    broken = F.array_compact(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items())))
    judged = scratch.store(measured.withColumn("failed", broken))

    failures = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("docs"), *(F.count_if(F.array_contains("failed", name)).alias(name) for name in rules)
    )
    hosts = scratch.store(failures)
    priors = {name: beta_prior(*hosts.agg(*_moments(name)).first()) for name in rules}
    rates = F.create_map(*(x for name, (a, b) in priors.items() for x in (F.lit(name), (F.col(name) + a) / (F.col("docs") + (a + b)))))
    verdicts = hosts.select("host", rates.alias("host_rates"))

    base = F.arrays_overlap("failed", F.array(*map(F.lit, document_rules))) if document_rules else F.lit(False)
    poor = F.coalesce(F.exists(F.map_values("host_rates"), lambda rate: rate > max_rate), F.lit(False))
    joined = judged.join(verdicts, "host", "left").withColumn("base_failed", base)
    return joined.select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~poor).alias("kept"), "host", "failed", "host_rates")


def _moments(rule: str) -> list:
    n, f = F.col("docs").cast("double"), F.col(rule).cast("double")
    return [F.count("*"), F.sum(n), F.sum(n * n), F.sum(f), F.sum(f * f / n)]


def beta_prior(hosts: int, docs: float | None, squares: float | None, failures: float | None, spread: float | None) -> tuple[float, float]:
    """The beta distribution whose mean and variance fit the hosts' failure rates, by moments of the beta-binomial.

    Takes the number of hosts and the sums of documents ``n``, ``n * n``, failures ``f`` and ``f * f / n``. If hosts differ no more than
    chance explains, the prior is as heavy as a million documents; if nothing or everything fails, it is uniform in weight.
    """
    mean = failures / docs if docs else 0.0
    if not 0 < mean < 1:
        return mean, 1 - mean
    free = docs - squares / docs - (hosts - 1)
    excess = (spread - mean * mean * docs) / (mean * (1 - mean)) - (hosts - 1)
    alike = min(max(excess / free if free > 0 else 0.0, 1e-6), 0.999)
    weight = 1 / alike - 1
    return mean * weight, (1 - mean) * weight


def repeated_words(words: np.ndarray, window: int) -> int:
    """How many words lie in runs of ``window`` words found twice or more, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs += words[i:n + i] * _WEIGHTS[i]
    order = np.argsort(runs)
    same = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    if not len(same):
        return 0
    change = np.zeros(len(words) + 1, np.int32)
    again = np.union1d(order[same], order[same + 1])
    change[again] += 1
    change[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure_text(text: np.ndarray, window: int) -> tuple[int, ...]:
    """The values of ``MEASURES`` for the UTF-8 bytes of one text."""
    words = word_hashes(text, cased=True)
    letters = ~SPACE[text] & ((text & 0xC0) != 0x80)  # first bytes of code points
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return len(words), int(letters.sum()), int(_SYMBOL[text].sum()), len(lines), len(lines) - len(set(lines)), repeated_words(words, window)


def _measure(window: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure_text(t, window) for t in texts(batch.column(2))], np.int64).reshape(len(batch), len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found.T)], ["doc_id", "host", *MEASURES])
    return measure
