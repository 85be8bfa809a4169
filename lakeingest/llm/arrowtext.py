"""Numpy views of Arrow text columns and vectorised hashing of words and byte windows.

Hashes are 64-bit and depend on the bytes alone, so every task and every run
gives a text the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one numpy pass; bounds the temporary arrays to a few dozen MB.
PIECE = 1 << 21

_rng = np.random.Generator(np.random.PCG64(20240229))
_odd = lambda n: _rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: White space that separates words: space and the control characters tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE = _odd(256)  # a random value per byte; A-Z share those of a-z, white space counts as nothing
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[SPACE] = 0
_LOW, _HIGH = _odd(4096), _odd(4096)  # position factors: one for the low, one for the high bits
_CASED = _BYTE.copy()  # the same byte values, but A-Z have their own
_CASED[ord("A"):ord("Z") + 1] = np.random.Generator(np.random.PCG64(26)).integers(0, 1 << 63, 26, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the start offset of each row (one more at the end); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    data = column.buffers()[2] if len(column) else None
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at.astype(np.int64)


def word_hashes(text: np.ndarray, cased: bool = False) -> np.ndarray:
    """One hash per white-space separated word of one text, in order, ignoring the case of A-Z unless ``cased``."""
    out, lo = [], 0
    while lo < len(text):
        hi = min(len(text), lo + PIECE)
        if hi < len(text):  # cut at white space, or take a longer piece when a single word fills it
            gap = np.flatnonzero(SPACE[text[lo:hi]])
            while not len(gap) and hi < len(text):
                more = text[hi:hi + PIECE]
                gap = np.flatnonzero(SPACE[more]) + (hi - lo)
                hi = min(len(text), hi + PIECE)
            hi = lo + int(gap[-1]) + 1 if len(gap) else len(text)
        out.append(_hash_piece(text[lo:hi], _CASED if cased else _BYTE))
        lo = hi
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _hash_piece(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    inside = ~SPACE[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    text = text[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
    value = values[text] * _LOW[place & 4095]
    if place.max() >= 4096:
        value *= _HIGH[(place >> 12) & 4095]
    return mix(np.add.reduceat(value, starts))


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The bytes of each row of a string column, without copying."""
    data, at = utf8(column)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        yield data[lo:hi]
