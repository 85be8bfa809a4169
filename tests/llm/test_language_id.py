"""Language identification: accuracy on texts kept from training, and what is rejected."""

from __future__ import annotations

import random

from lakeingest.llm.language_id import identify_language, train_language_model
from tests.llm.rows import DOCUMENTS

# Invented words in the manner of three languages.
WORDS = {
    "en": "the and of that with this was from have they which would there their been other when what your said each she how will about".split(),
    "de": "der die und das nicht mit sich auf für ist im dem auch als wird werden einer durch über straße können müssen zurück".split(),
    "fr": "les des une est que dans pour qui sur pas plus avec être tout fait même français très où déjà après mère".split(),
}


def text(lang, seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_held_out_accuracy_and_rejection(spark):
    rows = [(i, text(lang, i, 3 + i % 60), lang, "s", 1) for i, lang in enumerate([*WORDS] * 120)]
    odd = [(1000, None), (1001, ""), (1002, "123 ... !?"), (1003, "中文字符" * 30), (1004, text("de", 5, 30_000)), (1005, text("fr", 1, 40)), (1005, text("fr", 1, 40))]
    df = spark.createDataFrame(rows + [(i, t, None, None, None) for i, t in odd], DOCUMENTS)
    model = train_language_model(df.where("doc_id % 5 != 0"), per_language=80)
    got = identify_language(df, model).collect()
    held = [r for r in got if r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(r.language.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert all(r.language.accepted for r in held) and all(0 <= r.language.score <= 1 for r in got)
    by_id = {r.doc_id: r.language for r in got}
    assert [tuple(by_id[i]) for i in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert not by_id[1003].accepted
    assert (by_id[1004].lang_pred, by_id[1005].lang_pred, len(got)) == ("de", "fr", 367)


def test_without_training_rows(spark):
    df = spark.createDataFrame([(1, "the and", None, None, None)], DOCUMENTS)
    assert [tuple(r.language) for r in identify_language(df, train_language_model(df)).collect()] == [("und", 0.0, False)]
    assert identify_language(df.limit(0), train_language_model(df)).collect() == []
