"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from lakeingest.llm.minhash import near_duplicates
from tests.llm.rows import DOCUMENTS, frame, sentence, words


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    group = {i: i for i, _ in rows}
    sets = [(i, shingles(t)) for i, t in rows]
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets)


def changed_copies(seed, n, copies):
    """Copies of one text, each with a few other words."""
    base, out = words(seed, n), []
    for c in range(copies):
        w = list(base)
        for k in range(c % 4):
            w[(c * 31 + k * 17) % n] = f"other{c}x{k}"
        out.append(" ".join(w))
    return out


def test_groups_equal_all_pairs(spark):
    texts = [
        *changed_copies(1, 120, 12), *changed_copies(2, 20, 8), *(sentence(s, 60) for s in range(10, 20)),
        sentence(10, 60).upper(), sentence(11, 60).replace(" ", "\t\n"), "one two", "ONE  two", "one", "", " \n ", None, None, sentence(3, 20_000), sentence(3, 20_000) + " end",
        "word " * 500, "word " * 9,
    ]
    got = near_duplicates(frame(spark, texts, extra=True)).collect()
    assert sorted(map(tuple, got)) == brute_force(list(enumerate(texts)))


def test_pairs_inside_a_family_of_looser_copies(spark):
    """Texts of one template are about 70 % alike, so they share buckets; only every eighth has a partner above 75 %."""
    rng, base, texts = random.Random(4), sentence(7, 400).split(), []

    def changed(source, count):
        out = list(source)
        for at in rng.sample(range(len(out) // 6), count):
            out[at * 6 + 3] = f"w{rng.random()}"
        return out

    for i in range(320):
        texts.append(changed(base, 8))
        if i % 8 == 0:
            texts.append(changed(texts[-1], 10))
    texts = [" ".join(t) for t in texts]
    want = brute_force(list(enumerate(texts)))
    assert 20 <= sum(not kept for *_, kept in want) <= 80
    assert sorted(map(tuple, near_duplicates(frame(spark, texts)).collect())) == want


def test_rows_without_id_or_with_the_same_id(spark):
    text = sentence(5, 40)
    rows = [(None, text), (4, text), (9, text), (9, sentence(6, 40)), (2, sentence(6, 40)), (None, None)]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)
    got = sorted(map(tuple, near_duplicates(df).select("doc_id", "component_id", "kept").collect()), key=str)
    assert got == sorted([(None, None, True), (None, None, True), (4, 2, False), (9, 2, False), (9, 2, False), (2, 2, True)], key=str)


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
