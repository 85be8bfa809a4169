"""Packed sequences: an exact round trip of every document's ids, whole sequences, little padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakeingest.llm.packing import first_fit_decreasing, pack_documents, tokenizer_file
from lakeingest.llm.tokens import WordTokenizer
from tests.llm.rows import frame, sentence

ODD_TEXTS = [
    "", None, "Hello, it's <|ENDOFTEXT|> x<|endoftext|>y  a", "..., . , .a a.. Ångstrom ÅB İstanbul ΑΣ. ΣΑΣ, ß ẞ ǅ é", "\t\x1c a\x85b c d,\r\nxx",
    "don't we'll 'sup s'", "123,45. a1b２ ⅷ x² 中文。中文. 'S 'T I'M", "ﬁne Ǆ. ñ, ́a ᾳ ŉ", "a\nb.\n\n c",
]


def test_words_give_the_ids_of_whole_texts():
    plain, texts = Tokenizer.from_file(tokenizer_file()), [*ODD_TEXTS, *(sentence(s, 200) for s in range(5))]
    ids, at = WordTokenizer(tokenizer_file()).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    texts = [*ODD_TEXTS, *(sentence(s, 5 + s * s % 900) for s in range(200)), sentence(1, 9000), sentence(1, 9000)]
    plain = Tokenizer.from_file(tokenizer_file())
    pieces = pack_documents(frame(spark, texts, extra=True), tokenizer_file(), length=1024, group_tokens=20_000).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(docs[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist() and {p.doc_tokens for p in own} == {len(ids)}
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        filled = sum(p.length for p in own)
        assert filled <= 1024
        padding += 0 if filled & (filled - 1) == 0 else 1024 - filled
    assert padding <= sum(p.length for p in pieces) / 64


def test_first_fit_decreasing_equals_a_plain_scan():
    sizes = np.random.default_rng(1).integers(1, 100, 300).tolist()
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = next((b for b in bins if sum(sizes[j] for j in b) + sizes[i] <= 100), None)
        bins.append([i]) if fits is None else fits.append(i)
    assert first_fit_decreasing(sizes, 100) == bins
    assert first_fit_decreasing([], 100) == []


def test_empty_table(spark):
    assert pack_documents(frame(spark, []), tokenizer_file()).collect() == []
