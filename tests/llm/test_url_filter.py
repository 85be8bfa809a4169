"""URL parts and rules against a plain reading, and verdicts of the language models where no rule fits."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lakeingest.llm import url_filter
from lakeingest.llm.url_filter import filter_urls, ngram_ratios, url_scores
from lakeingest.session import Scratch

RULES = [("allow", "good.org/"), ("block", "bad.org/"), ("block", "good.org/ads/"), ("allow", "www.bad.org/ok")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for _, r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_rules_and_model(spark):
    good = [f"https://a{i % 9}.good.org/articles/science-{i}.html" for i in range(150)]
    bad = [f"http://x{i % 9}.bad.org/casino/win-{i * 7}?bonus={i}" for i in range(150)]
    odd = [None, "", "no scheme/x", "HTTP://GOOD.ORG", "http://good.org?x=/", "http://notgood.org/", "a://b://c/d", "http://WWW.Bad.org/ok#x", "http://x.good.org/ads/1", "http:///path", "http://é.good.org/É?", "http://good.org/" + "a" * 100_000]
    unseen = ["https://other.net/articles/science-900.html", "http://other.net/casino/win-901?bonus=3"]
    urls = [*good, *bad, *odd, *unseen, unseen[0]]
    df = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, score int")
    got = {r.page_id: r for r in filter_urls(df, RULES).collect()}
    assert len(got) == len(urls)
    verdicts = {rule: verdict for verdict, rule in RULES}
    for i, url in enumerate(urls):
        host, path, rule = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict in ("allow", "block") if rule is None else got[i].verdict == verdicts[rule]
    assert [got[len(urls) - k].verdict for k in (3, 2, 1)] == ["allow", "block", "allow"]


def test_no_rows_and_no_labels(spark):
    schema = "page_id long, url string"
    assert filter_urls(spark.createDataFrame([], schema), RULES).collect() == []
    assert [r.verdict for r in filter_urls(spark.createDataFrame([(1, "http://x.net/")], schema), RULES).collect()] == ["allow"]


@pytest.mark.parametrize("common", [1, 50_000])
def test_scores_equal_plain_counting(spark, monkeypatch, common):
    monkeypatch.setattr(url_filter, "COMMON", common)  # with 1, every n-gram is joined
    rows = [("http://a.org/x1", True), ("http://a.org/x22", True), ("http://b.org/y\u00e9", False), ("http://b.org/aaaaaaaa", False), ("http://c.org/x2", None), ("", None), (None, None)]
    counts = {True: Counter(), False: Counter()}
    for url, accepted in rows:
        text = b"\0" * 5 + (url or "").encode()
        for i in range(5, len(text) if accepted is not None else 0):
            for k in range(6):
                counts[accepted].update([(text[i - k:i], text[i]), (text[i - k:i], None)])

    def probability(side, context, byte):
        p = 1 / 256
        for k in range(6):
            shorter = context[5 - k:]
            p = (counts[side][shorter, byte] + 4 * p) / (counts[side][shorter, None] + 4)
        return p

    urls = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, url string, accepted boolean")
    got = {r.id: r.score for r in url_scores(urls, ngram_ratios(urls, Scratch(spark, "test"))).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for i, score in got.items():
        text = b"\0" * 5 + rows[i][0].encode()
        want = [math.log(probability(True, text[j - 5:j], text[j]) / probability(False, text[j - 5:j], text[j])) for j in range(5, len(text))]
        assert score == pytest.approx(sum(want) / len(want))
