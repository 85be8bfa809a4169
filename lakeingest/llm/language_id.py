"""Language identification by the nearest of several centroids per language in TF-IDF n-gram space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrowtext import PIECE, texts

UNKNOWN = "und"
DIMS = 1 << 13

_rng = np.random.Generator(np.random.PCG64(5))
_CODE = _rng.integers(0, 1 << 32, (3, 256), dtype=np.uint32)
_FOLD = np.arange(256)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32  # digits, signs and controls only separate words
_CODE = _CODE[:, _FOLD]
_ASCII_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_CLASSES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (unit rows), the language of each, term weights, and the least similarity accepted by length."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floor: np.ndarray

    def predict(self, text: np.ndarray) -> tuple[str, float, bool]:
        """Language, cosine similarity to its nearest centroid, and whether that is near enough to be believed."""
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0, False
        counts = ngram_counts(text)
        near = self.centroids @ _weighted(counts, self.idf)
        best = int(np.argmax(near))
        score = float(min(1.0, max(0.0, near[best])))
        return self.languages[best], score, score >= self.floor[_length_class(counts)]


def ngram_counts(text: np.ndarray) -> np.ndarray:
    """How often each hashed run of three bytes occurs in a whole text, case and non-letters folded."""
    counts = np.zeros(DIMS, np.int64)
    for lo in range(0, len(text), PIECE):
        t = np.concatenate([[32], text[lo:lo + PIECE + 2], [32]]).astype(np.uint8) if len(text) <= PIECE else text[lo:lo + PIECE + 2]
        code = _CODE[0][t[:-2]] + _CODE[1][t[1:-1]] + _CODE[2][t[2:]]
        counts += np.bincount(code >> np.uint32(19), minlength=DIMS)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = (np.log1p(counts) * idf).astype(np.float32)
    return v / max(float(np.sqrt(v @ v)), 1e-12)


def _length_class(counts: np.ndarray) -> int:
    return int(counts.sum()).bit_length()


def _has_letter(text: np.ndarray) -> bool:
    return bool(_ASCII_LETTER[text[:256]].any() or _ASCII_LETTER[text].any() or any(map(str.isalpha, text.tobytes().decode("utf-8", "ignore"))))


def train_language_model(labelled: DataFrame, per_language: int = 1000, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Fit centroids on ``labelled(doc_id, text, lang)``.

    Training is bounded: each language contributes about ``per_language`` documents, drawn by a hash of
    their id (all, if it has no more), as whole texts; an id counts once. Each language's vectors are clustered on one
    executor. What returns to the driver is ``clusters`` vectors per language. A text is believed when its
    similarity reaches ``slack`` times the lowest one seen in training for texts of its length.
    Rows without a language, id or text are left out; without any training row every prediction is ``und``.
    """
    rows = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id").alias("h"))
    share = per_language / F.col("n")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language, like the model itself
    sample = rows.join(F.broadcast(sizes), "lang").where(F.col("h") / 2.0**64 + 0.5 < share).dropDuplicates(["lang", "h"]).select("lang", "text")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMS, np.int64), 0
        for batch in batches:
            for text in texts(batch.column(0)):
                seen += ngram_counts(text) > 0
                n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([seen.tolist()])], ["n", "seen"])

    parts = sample.select("text").coalesce(8).mapInArrow(spread, "n long, seen array<long>").collect()
    total = sum(p.n for p in parts)
    if not total:
        return LanguageModel([], np.zeros((0, DIMS), np.float32), np.ones(DIMS), np.zeros(_CLASSES))
    idf = np.log((1 + total) / (1 + np.sum([p.seen for p in parts], axis=0))) + 0.05

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        counts = [ngram_counts(np.frombuffer(t.encode(), np.uint8)) for t in group["text"]]
        vectors = np.stack([_weighted(c, idf) for c in counts])
        centres = spherical_means(vectors, clusters)
        near, floor = (vectors @ centres.T).max(axis=1), np.ones(_CLASSES)
        np.minimum.at(floor, [_length_class(c) for c in counts], near)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centres": [centres.ravel().tolist()], "floor": [floor.tolist()]})

    fitted = sorted(sample.groupBy("lang").applyInPandas(cluster, "lang string, centres array<float>, floor array<double>").collect(), key=lambda r: r.lang)
    centres = [np.array(r.centres, np.float32).reshape(-1, DIMS) for r in fitted]
    floor = np.min([r.floor for r in fitted], axis=0)
    known = np.flatnonzero(floor < 1)  # a length not seen in training takes the floor of the next shorter one
    floor = np.array([floor[known[known <= i][-1]] if (known <= i).any() else 0.0 for i in range(_CLASSES)]) * slack
    return LanguageModel([r.lang for r, c in zip(fitted, centres) for _ in c], np.concatenate(centres), idf, floor)


def spherical_means(vectors: np.ndarray, clusters: int, passes: int = 12) -> np.ndarray:
    """Cluster unit vectors by cosine; starts from vectors far from each other, so equal input gives equal centres."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        far = int(np.argmin((vectors @ centres.T).max(axis=1)))
        centres = np.vstack([centres, vectors[far]])
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)).astype(np.float32)
    return centres


def identify_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """Add to each row of ``docs`` the struct ``language(lang_pred, score, accepted)``, from its whole text alone.

    ``column`` gives it another name; a column of that name is replaced.
    ``und`` with score 0 stands for texts that are null, empty or without a letter; these are never accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(column: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in texts(pa.array(column, pa.large_string(), from_pandas=True))]
        return pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])

    return docs.withColumn(column, predict("text"))
