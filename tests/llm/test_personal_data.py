"""Personal data: the patterns against plain regular expressions, and labels that spread between similar tokens."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lakeingest.llm.personal_data import entity_spans, find_personal_data, train_entity_field
from lakeingest.llm.personal_patterns import KINDS, luhn, pattern_spans, span_order
from tests.llm.rows import frame, sentence

# All personal data here is made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return sorted(((k, *m.span()) for k in KINDS for m in re.finditer(PLAIN[k], text) if right(k, m[0])), key=span_order)


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    parts = ["a@b.c", "@", "x.y@mail.example.com", "1.2.3.4", "999.1.1.1", ".", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (226) 555-1909", "+", " ", "  ", "-", "12", "0", "b", "é", "\n", "1.2.3", "%", "("]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("1" * 50_000 + "a" * 50_000 + "@") == []


@pytest.fixture(scope="module")
def people():
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    phones = [f"+1 ({number(3)}) 555-{number(4)}" for _ in range(60)]
    return [f"{sentence(i, 8)} call {p} or {p} now, order {number(5)} mail u{i}@mail.example.com {sentence(i + 500, 5)}" for i, p in enumerate(phones)]


def test_repeated_numbers_share_their_label(spark, people):
    field = train_entity_field(frame(spark, people))
    text = "Call +1 (226) 555-1909 today. Order 12345 is late. Again: (226) 555-1909 or 226-555-1909."
    base, spans = entity_spans(text, field)
    assert [text[a:b] for _, a, b in base] == ["+1 (226) 555-1909"]
    assert [(k, re.sub("[^0-9]", "", text[a:b])[-10:]) for k, a, b in spans] == [("phone", "2265551909")] * 3
    clean = "Order 12345 of 2024-01-02, version 3.0, see 10.1 and 226-555-1909."
    assert entity_spans(clean, field) == ([], [])


def test_rows_digest_and_mask(spark, people):
    texts = [*people, None, "", "no data", "ip 10.0.0.1, ip 10.0.0.1"]
    df = frame(spark, texts, extra=True)
    field = train_entity_field(df)
    got = {r.doc_id: r for r in find_personal_data(df, field).collect()}
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in want) for k in KINDS]
        assert got[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(got[i].spans.split(","))
    masked = find_personal_data(df, field, mask=True)
    assert masked.columns == df.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()][-4:] == [None, "", "no data", "ip <ip>, ip <ip>"]


def test_no_rows_to_learn_from(spark):
    empty = frame(spark, [])
    assert find_personal_data(empty, train_entity_field(empty)).collect() == []
