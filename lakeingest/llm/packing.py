"""Packing tokenised documents into fixed-length training sequences by first-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import word_tokenizer

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class BinTree:
    """A tournament tree over bins: each node holds the largest free space below it, so the first bin that fits is found by descending."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it and return that bin."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        chosen = node - self.leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return chosen


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; every size must be at most ``capacity``."""
    tree, bins = BinTree(len(sizes), capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        chosen = tree.take(sizes[item])
        if chosen == len(bins):
            bins.append([])
        bins[chosen].append(item)
    return bins


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, group_tokens: int = 1 << 21, shuffle: bool = True
) -> DataFrame:
    """Cut and pack the ids of every text, each followed by ``end_id``, into sequences of at most ``length`` ids.

    Reads ``doc_id`` and ``text`` (null counts as empty: only the end id). Returns one row per piece: the
    document, the piece's start in it, its length and ids (little-endian unsigned 32-bit), the document's
    number of ids, and the sequence and offset it lies at. ``length`` must be a power of two.

    Full-length pieces of long documents are sequences of their own. What is left of each document is packed
    with the others of its group. Groups of about ``group_tokens`` ids are filled as a task reads its rows, so a
    task holds one group, whatever the size of the table. ``shuffle`` first deals the documents at random, to give
    every group the same mix of lengths; leave it out for tables already in random order. A sequence over 1/64 empty is
    cut into sequences whose lengths are powers of two, which need no padding.
    """
    if shuffle:
        docs = docs.select("doc_id", "text").repartition(F.rand(17))
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer, length, end_id, group_tokens), PIECES)


def _packer(tokenizer: str, length: int, end_id: int, group_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0
        for batch in _small(batches):
            ids, at = encoder.encode(batch.column(1))
            done = []
            for row, doc in enumerate(batch.column(0).to_pylist()):
                own = np.append(ids[at[row]:at[row + 1]], np.uint32(end_id)).astype("<u4")
                full = len(own) // length * length
                for start in range(0, full, length):
                    done.append((doc, start, own[start:start + length], len(own), sequence, 0))
                    sequence += 1
                if full < len(own):
                    waiting.append((doc, full, own[full:], len(own)))
                    tokens += len(own) - full
                if tokens >= group_tokens:
                    packed, sequence = _pack_group(waiting, length, sequence)
                    done += packed
                    waiting, tokens = [], 0
            yield _rows(done)
        yield _rows(_pack_group(waiting, length, sequence)[0])
        encoder.clear()  # the worker goes on to other tasks, which may need the memory
    return pack


def _small(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``most`` bytes of text, or single longer texts."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // most
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(lengths)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(lo, hi - lo)


def _pack_group(pieces: list[tuple], length: int, sequence: int) -> tuple[list[tuple], int]:
    out = []
    for items in first_fit_decreasing([len(p[2]) for p in pieces], length):
        filled = sum(len(pieces[i][2]) for i in items)
        room = length if length - filled <= length // 64 else 1 << (filled.bit_length() - 1)
        offset = 0
        for doc, start, ids, total in (pieces[i] for i in items):
            while len(ids):
                part, ids = ids[:room - offset], ids[room - offset:]
                out.append((doc, start, part, total, sequence, offset))
                start += len(part)
                offset += len(part)
                filled -= len(part)
                if offset == room and filled:
                    sequence, offset, room = sequence + 1, 0, 1 << (filled.bit_length() - 1)
        sequence += 1
    return out, sequence


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces) if pieces else [()] * 6
    long = pa.int64()
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, long), pa.array(start, long), pa.array([len(i) for i in ids], long), pa.array([i.tobytes() for i in ids], pa.binary()),
         pa.array(total, long), pa.array(sequence, long), pa.array(offset, long)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file of the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
