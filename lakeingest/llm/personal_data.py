"""Personal data in whole texts by a skip-chain conditional random field over number- and address-like tokens."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .personal_patterns import KINDS, Span, pattern_spans, span_order

LABELS = ("none", *KINDS)
# A token with a digit or "@" (group 1), or else a whole word without, which is passed over at once however long it is.
_TOKEN = re.compile(r"([^\s,;:!?\"'<>0-9@]*+[0-9@][^\s,;:!?\"'<>]*+(?:[ ]\(?[0-9][0-9().-]*)*)|[^\s,;:!?\"'<>]++")
_CANDIDATE = re.compile("[0-9@]")
_FEATURES = 24
_ENDS = " .()-"


@dataclass(frozen=True)
class EntityField:
    """Log potentials: of a token's features for each label, of neighbouring labels, and of labels of similar tokens."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


@dataclass
class Tokens:
    """Candidate tokens of one text: spans, features, the label fixed by a pattern (0: free) and pairs of similar ones."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    fixed: np.ndarray
    skips: list[tuple[int, int]]


def candidate_tokens(text: str, known: list[Span]) -> Tokens:
    """Tokens with a digit or ``@`` in text order. Each later token with the same content is tied to the one before it.

    Content is the last nine digits for numbers of seven digits or more, so a number repeated without its prefix or
    with other separators counts as similar; otherwise it is the token in lower case. Ties form one chain per content,
    so their number grows with the text, not with the square of the repeats.
    """
    spans = [(a, b) for _, a, b in known]
    labels = [LABELS.index(k) for k, _, _ in known]
    taken, at = sorted(spans), 0
    for m in _TOKEN.finditer(text):
        start, end = m.span(1)
        while end > start and text[end - 1] in _ENDS:
            end -= 1
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if end > start and (at == len(taken) or taken[at][0] >= end):
            spans.append((start, end))
            labels.append(0)
    order = sorted(range(len(spans)), key=spans.__getitem__)
    spans, labels = [spans[i] for i in order], [labels[i] for i in order]
    last: dict[str, int] = {}
    skips = []
    for i, (a, b) in enumerate(spans):
        digits = "".join(c for c in text[a:b] if "0" <= c <= "9")
        content = digits[-9:] if len(digits) >= 7 and "@" not in text[a:b] and not any(map(str.isalpha, text[a:b])) else text[a:b].lower()
        if content in last:
            skips.append((last[content], i))
        last[content] = i
    return Tokens(spans, np.array([_features(text[a:b]) for a, b in spans]).reshape(-1, _FEATURES), np.array(labels, np.int64), skips)


def _features(token: str) -> list[float]:
    digits = sum("0" <= c <= "9" for c in token)
    letters, signs = sum(map(str.isalpha, token)), {c: token.count(c) for c in "@.-+( "}
    size = [0.0] * 8
    size[min(7, digits // 3)] = 1.0
    return [1.0, *size, float(letters > 0), float(letters > digits), float(token[0] == "+"), float("@" in token), float(signs["@"] == 1 and "." in token.split("@")[-1]),
            *(float(signs["."] == n) for n in (0, 1, 2, 3)), float(signs["-"] > 0), float(signs[" "] > 0), float(signs["("] > 0), float(digits == len(token)), float(len(token) > 20), float("=" in token)]


def train_entity_field(docs: DataFrame, sample_docs: int = 2000, passes: int = 200) -> EntityField:
    """Learn the potentials by pseudo-likelihood, taking what the fixed patterns find as labels.

    Training is bounded to ``sample_docs`` of the texts with a digit or ``@``: those with the smallest hash, copies once. Each token's label
    is predicted from its features, its neighbours' labels and the labels of similar tokens.
    """
    hashed = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(sample_docs).agg(F.max("h")).first()[0]
    rows = hashed.where(F.col("h") <= F.lit(last)).dropDuplicates(["h"]).orderBy("h").collect()
    x, y = [], []
    for row in rows:
        t = candidate_tokens(row.text, pattern_spans(row.text))
        near, alike = np.zeros((len(t.spans), len(LABELS))), np.zeros((len(t.spans), len(LABELS)))
        one = np.eye(len(LABELS))[t.fixed] if len(t.fixed) else near
        near[1:] += one[:-1]
        near[:-1] += one[1:]
        for a, b in t.skips:
            alike[a] += one[b]
            alike[b] += one[a]
        x.append(np.hstack([t.features, near, alike]))
        y.append(t.fixed)
    k = len(LABELS)
    w = np.zeros((_FEATURES + 2 * k, k))
    w[_FEATURES + k:] = 2 * np.eye(k)  # before any evidence, similar tokens tend to have one label
    prior = w.copy()
    if x:
        x, target = np.vstack(x), np.eye(k)[np.concatenate(y)]
        for _ in range(passes if len(x) else 0):
            score = x @ w
            p = np.exp(score - score.max(axis=1, keepdims=True))
            w += 2.0 * (x.T @ (target - p / p.sum(axis=1, keepdims=True)) / len(x) - 1e-3 * (w - prior))
    chain, skip = w[_FEATURES:_FEATURES + k], w[_FEATURES + k:]
    return EntityField(w[:_FEATURES], (chain + chain.T) / 2, (skip + skip.T) / 2)


def infer(tokens: Tokens, field: EntityField, passes: int = 10) -> np.ndarray:
    """Each token's probability per label after loopy message passing; tokens that match a pattern keep their label."""
    n, k = len(tokens.spans), len(LABELS)
    own = tokens.features @ field.unary
    known = tokens.fixed > 0
    own[known] = -50.0
    own[known, tokens.fixed[known]] = 50.0
    links = np.array([*((i, i + 1) for i in range(n - 1)), *tokens.skips], np.int64).reshape(-1, 2)
    factor = np.exp(np.concatenate([np.repeat(field.chain[None], max(0, n - 1), 0), np.repeat(field.skip[None], len(tokens.skips), 0)]).clip(-30, 30))
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    factor, back = np.concatenate([factor, factor.transpose(0, 2, 1)]), np.roll(np.arange(len(source)), len(links))
    message = np.zeros((len(source), k))
    belief = own
    for _ in range(passes if len(links) else 0):
        out = belief[source] - message[back]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        message = np.log(np.einsum("ei,eij->ej", out, factor).clip(1e-30))
        message -= message.max(axis=1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, target, message)
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def entity_spans(text: str, field: EntityField, least: float = 0.9) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that plus the tokens the field labels with a probability of ``least`` or more."""
    if not _CANDIDATE.search(text):
        return [], []
    base = pattern_spans(text)
    tokens = candidate_tokens(text, base)
    if not tokens.spans:
        return base, base
    p = infer(tokens, field)
    more = [(LABELS[j], *tokens.spans[i]) for i, j in enumerate(p.argmax(axis=1).tolist()) if j and not tokens.fixed[i] and p[i, j] >= least]
    return base, sorted(base + more, key=span_order)


def spell(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: EntityField, mask: bool = False) -> DataFrame:
    """Personal data of every row's whole text: ``doc_id``, pattern matches per kind, a digest of them, and all spans.

    Null, empty and blank texts have no spans. With ``mask``, the result has instead all columns of ``docs``,
    every span of ``text`` replaced by its kind in angle brackets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    if mask:
        @F.pandas_udf("string")
        def masked(column):
            return column.map(lambda t: _mask(t, entity_spans(t, shared.value)[1]), na_action="ignore")

        return docs.withColumn("text", masked("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spelled = defaultdict(list), [], []
            for text in batch.column(1):
                base, spans = entity_spans(text.as_py() or "", shared.value)
                for kind in KINDS:
                    counts[kind].append(sum(s[0] == kind for s in base))
                digests.append(hashlib.sha256(spell(base).encode()).hexdigest())
                spelled.append(spell(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(digests, pa.string()), pa.array(spelled, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def _mask(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text
