"""Measures of texts and verdicts on hosts against plain Python."""

from __future__ import annotations

import re

import pytest

from lakeingest.llm.host_rules import beta_prior, filter_by_host
from tests.llm.rows import DOCUMENTS, frame, sentence


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark):
    line = sentence(1, 12)
    texts = [
        None, "", " \n\t", "one", line, f"{line}\n{line}", f"{line}\n {line}\n\n\n{line.upper()}", "a " * 40, "é # ü|\x0b$\x1c% 漢字 <b>",
        sentence(2, 300) + " " + sentence(2, 9), "w" * 5000 + " " + "w" * 4999 + "W", " ".join([sentence(3, 8)] * 2), sentence(4, 7) + "\r\n" + sentence(4, 7),
    ]
    got = {r.doc_id: r for r in filter_by_host(frame(spark, texts, extra=True)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_hosts_full_of_failures_lose_their_other_documents(spark):
    good, bad = sentence(5, 60), "spam spam"
    rows = [(i, bad if i % 10 else good, None, "farm", None) for i in range(200)]
    rows += [(1000 + i, good if i % 20 else bad, None, f"site{i % 40}", None) for i in range(2000)]
    rows += [(5000, bad, None, "small", None), (5001, good, None, "small", None), (5002, good, None, None, None), (5003, bad, None, None, None)] * 2
    got = filter_by_host(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(got) == len(rows)
    assert not any(r.kept for r in got if r.host == "farm")
    assert all(r.kept == (r.n_words == 60) for r in got if r.host != "farm")  # one failure of two doesn't condemn a small host
    assert {r.host_rates is None for r in got if r.host is None} == {True}
    assert filter_by_host(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_prior_fits_the_spread_between_hosts():
    rates = [0.1, 0.3] * 50  # variance 0.01 around 0.2: a beta distribution of weight 15
    n = 10_000
    a, b = beta_prior(100, 100 * n, 100 * n * n, sum(rates) * n, sum(r * r * n for r in rates))
    assert a / (a + b) == pytest.approx(0.2) and a + b == pytest.approx(15, rel=0.05)
    assert sum(beta_prior(100, 100 * n, 100 * n * n, 20 * n, 4 * n)) == pytest.approx(1e6, rel=0.01)  # no difference between hosts
    assert beta_prior(0, None, None, None, None) == (0.0, 1.0)
