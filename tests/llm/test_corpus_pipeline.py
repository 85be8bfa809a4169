"""The stages of the corpus pipeline, each on rows made up for it."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lakeingest.llm.queries import SOURCE_WEIGHTS
from tests.llm.rows import DOCUMENTS, frame, sentence

TEXTS = [sentence(i, 60) for i in range(40)]


def stage(spark, name, docs):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, "")


def test_texts_without_letters_go_and_known_languages_stay(spark):
    got = stage(spark, "language", frame(spark, [*TEXTS, None, "", "123 456"], extra=True))
    assert sorted(r.doc_id for r in got.collect()) == list(range(40)) and got.columns[-1] == "mix"


def test_one_of_each_group_stays(spark):
    got = stage(spark, "near_duplicates", frame(spark, [*TEXTS[:5], TEXTS[0], TEXTS[3] + " end", None, ""])).collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2, 3, 4, 7, 8]


def test_personal_data_is_masked_and_counted_anew(spark):
    # The address is made up for the test.
    got = {r.doc_id: r for r in stage(spark, "personal_data", frame(spark, ["write to ann@example.org now", None, "plain"])).collect()}
    assert (got[0].text, got[0].n_chars, got[1].text, got[2].text) == ("write to <email> now", 20, None, "plain")


def test_sequences_follow_the_mixture(spark, tmp_path):
    weights = [f"src{i}" for i in range(3)]
    rows = [(i, TEXTS[i % 40] * 60, None, weights[i % 3], None) for i in range(900)] + [(900, None, None, None, None)]
    mixed = stage(spark, "mixture", spark.createDataFrame(rows, DOCUMENTS).repartition(5))
    mixed.repartition(7).write.parquet(f"{tmp_path}/mixed")  # whatever order the files are read in
    packed = stage(spark, "packing", spark.read.parquet(f"{tmp_path}/mixed")).select("doc_id", "sequence_id", "length", "doc_tokens").collect()
    assert {r.doc_id for r in packed} == set(range(901))
    seen = {w: 0 for w in weights}
    for r in sorted(packed, key=lambda r: r.sequence_id)[:280]:  # further on, the largest source has run out
        if r.doc_id < 900:
            seen[weights[r.doc_id % 3]] += r.length
    share = seen["src0"] / sum(seen.values())
    target = SOURCE_WEIGHTS["src0"] / sum(SOURCE_WEIGHTS[w] for w in weights)
    assert share == pytest.approx(target, abs=0.15)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(spark, name):
    assert stage(spark, name, frame(spark, [])).collect() == []
