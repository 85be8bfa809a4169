"""Small corpora made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names operators might use themselves.
EXTRA = ", key long, size string, n long, start double, component string, slot int, x string, doc string, mix int"


def words(seed: int, n: int, vocabulary: int = 2000) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(1 + rng.randrange(vocabulary) % 4)) for _ in range(n)]


def sentence(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def frame(spark, texts, start: int = 0, extra: bool = False):
    """A table of documents; with ``extra``, it also has columns under clashing names."""
    rows = [(i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts, start)]
    return spark.createDataFrame([r + (7, "s", 7, 1.5, "c", 7, "x", "d", 7) for r in rows] if extra else rows, DOCUMENTS + (EXTRA if extra else ""))
