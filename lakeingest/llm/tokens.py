"""Token ids of whole texts with a public BPE vocabulary, tokenising each distinct word once."""

from __future__ import annotations

from array import array
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words remembered by one Python worker; beyond these, about 100 MB, it starts anew.
REMEMBER = 400_000


class WordTokenizer:
    """Ids of a tokenizer that lower-cases, drops white space and never merges across it.

    Under these rules a text's ids are those of its space-separated words in turn, so the ids of
    each word are computed once and then copied. Texts that might hold one of the vocabulary's special
    tokens are handed to the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[str, str] = {}
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {"": 0}
        self.at, self.pool = array("q", [0, 0]), array("I")  # where each word's ids start and end, and the ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array one after the other, and where each text starts (one more at the end)."""
        if len(self.rows) > REMEMBER:
            self.clear()
        column = column.fill_null("")
        whole = np.flatnonzero(pc.match_substring(column, "<|").to_numpy(zero_copy_only=False))
        plain = pc.replace_substring(pc.ascii_lower(column), "\n", " ")
        if len(whole):
            plain = pc.if_else(pc.match_substring(column, "<|"), "", plain)
        words = pc.split_pattern(plain, " ")
        flat = words.flatten().dictionary_encode()
        row = self._rows(flat.dictionary.to_pylist())[flat.indices.to_numpy()] if len(flat) else np.zeros(0, np.int64)
        bounds = np.array(self.at, np.int64)
        size = np.diff(bounds)[row]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = np.array(self.pool, np.uint32)[np.repeat(bounds[row] - ends[:-1], size) + np.arange(ends[-1])]
        starts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        if not len(whole):
            return ids, starts
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
        for i in whole:
            parts[i] = np.array(self.tokenizer.encode(column[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _rows(self, words: list[str]) -> np.ndarray:
        known, other = self.rows, []
        for word in words:
            if word not in known:
                stem = word[:-1] if word[-1] in ".," else word
                if stem.isalpha() and stem.islower() and (stem.isascii() or self._simple(stem)):
                    row = known.get(stem)
                    if row is None:
                        row = self._add(stem, [t.id for t in self.tokenizer.model.tokenize(stem if stem.isascii() else "".join(map(self._byte_level, stem)))])
                    if stem is not word:
                        self._add(word, [*self.pool[self.at[row]:self.at[row + 1]], self._mark(word[-1])])
                else:
                    other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False)):
            self._add(word, found.ids)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def _simple(self, word: str) -> bool:
        """Whether normalisation leaves a lower-case word of letters as it is."""
        return is_normalized("NFC", word) and word.lower() == word

    def _byte_level(self, letter: str) -> str:
        if letter not in self.letters:
            self.letters[letter] = self.bytes.pre_tokenize_str(letter)[0][0]
        return self.letters[letter]

    @cache
    def _mark(self, sign: str) -> int:
        return self.tokenizer.encode(sign, add_special_tokens=False).ids[0]

    def _add(self, word: str, ids: list[int]) -> int:
        self.rows[word] = row = len(self.rows)
        self.pool.extend(ids)
        self.at.append(len(self.pool))
        return row


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept between tasks."""
    return WordTokenizer(path)
