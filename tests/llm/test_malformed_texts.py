"""Parsers on very long words and broken markup, whose time must grow with the text and not with its square."""

from __future__ import annotations

import re
import time

from lakeingest.llm.personal_data import candidate_tokens
from lakeingest.llm.template_html import parse


def test_long_words_and_unclosed_tags_take_little_time():
    begun = time.perf_counter()
    tokens = candidate_tokens("x" * 1_000_000 + " 12 34abc " + "y" * 1_000_000 + "7", [])
    assert [b - a for a, b in tokens.spans] == [5, 1_000_001]
    assert parse("<p>text" + "<a " * 300_000).runs[0][2].startswith("text")
    assert len(parse("<b>" * 100_000 + "</i>" * 100_000 + "end").tags) == 100_001
    assert time.perf_counter() - begun < 10


def test_tokens_equal_a_plain_search():
    text = "a1 b (2 3-4). c@d 12 34abc e5f 6 (7)8 x,9 \"10\" +55 (11) 9999-0000 né é7\t8"
    plain = re.compile(r"[^\s,;:!?\"'<>]*[0-9@][^\s,;:!?\"'<>]*(?:[ ]\(?[0-9][0-9().-]*)*")
    assert [text[a:b] for a, b in candidate_tokens(text, []).spans] == [m[0].rstrip(" .()-") for m in plain.finditer(text)]
