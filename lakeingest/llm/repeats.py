"""Removal of byte strings that occur more than once in a corpus, by grouping text positions under ever longer strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrowtext import mix, texts, utf8
from .byte_windows import Windows
from lakeingest.session import Scratch

#: Groups of more units than this are compared window by window in Spark instead of in one task.
GROUP_UNITS = 20_000


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs(doc_id, text)``.

    Texts are taken as UTF-8 bytes. Strings are judged on the input and never cross documents. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining bytes, which may
    begin or end within a character). Null texts count as empty; repeated rows are each other's repeats.

    Positions are grouped by hashes in three steps, and those alone in their group drop out after each: first by an anchor that equal
    strings are bound to share, then by all strings around one anchor occurrence, last by the single string. Groups left at the end are
    exactly the repeated strings. Most text drops out after the first step, for which one position in ninety is kept.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"), F.octet_length(text).alias("size"))
    long_texts = keyed.where(F.col("size") >= length).select("key", "size", "text")

    found = scratch.store(long_texts.mapInArrow(_first_digits(length), "key long, size int, anchor long, unit long, start int, windows int"))
    shared = found.where("anchor IS NOT NULL").groupBy("anchor").count().where("count > 1").select("anchor")
    live = scratch.store(found.join(shared, "anchor"))
    place = ["key", "size", "start", "windows"]
    units = scratch.store(live.groupBy("anchor", "unit").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in place)))
    whole = live.join(units.where("n > 1").select("anchor", "unit"), ["anchor", "unit"]).select(place)

    split = units.groupBy("anchor").agg(F.count("*").alias("units"), F.min("n").alias("least")).where("units > 1 AND least = 1").select("anchor", "units")
    asked = units.join(split, "anchor").groupBy("key", "size").agg(F.collect_list(F.struct("anchor", "units", "n", "start", "windows")).alias("asked"))
    once = long_texts.join(asked, ["key", "size"]).select("key", "size", "text", "asked")
    slices = scratch.store(once.mapInArrow(_slices(length), "key long, size int, anchor long, units long, n long, start int, bytes binary").dropDuplicates(["key", "size", "anchor", "start"]))
    some = slices.where(F.col("units") <= GROUP_UNITS).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeated_in_groups(length), "key long, size int, start int, windows int"
    )
    many = slices.where(F.col("units") > GROUP_UNITS).mapInArrow(_single_strings(length), "key long, size int, n long, start int, windows int, string long")
    again = many.groupBy("string").count().where("count > 1").select("string")

    ranges = (
        found.where("anchor IS NULL").select(place)
        .unionByName(whole).unionByName(some)
        .unionByName(many.where("n = 1").join(again, "string").select(place))
        .groupBy("key", "size").agg(F.collect_set(F.struct("start", "windows")).alias("ranges"))
    )
    return keyed.join(ranges, ["key", "size"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return edges[::2], edges[1::2] - edges[::2]


def _repeated(hashes: np.ndarray) -> np.ndarray | None:
    """Which values occur more than once, or None if none does."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(hashes, twice) if len(twice) else None


def _first_digits(length: int):
    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            rows, anchors, units, starts, sizes, known = [], [], [], [], [], []

            def add(row: int, start: np.ndarray, size: np.ndarray, anchor: np.ndarray | None = None, unit: np.ndarray | None = None) -> None:
                rows.append(np.full(len(start), row))
                starts.append(start)
                sizes.append(size)
                none = np.zeros(len(start), np.uint64)
                anchors.append(none if anchor is None else anchor)
                units.append(none if unit is None else unit)
                known.append(np.full(len(start), anchor is None))

            for row, text in enumerate(texts(batch.column(2))):
                for at, piece in windows.pieces(text):
                    hashes, first, anchor, unit = windows.units(piece)
                    add(row, first + at, np.diff(first, append=len(hashes)), anchor, unit)
                    if (here := _repeated(hashes)) is not None:  # repeats within the piece need no comparison with others
                        start, size = _runs(here)
                        add(row, start + at, size)
            if rows:
                row, mask = pa.array(np.concatenate(rows)), np.concatenate(known)
                hashed = [pa.array(np.concatenate(x).view(np.int64), mask=mask) for x in (anchors, units)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), *hashed, *(pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, sizes))],
                    ["key", "size", "anchor", "unit", "start", "windows"],
                )
    return digits


def _slices(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.int64()), ("size", pa.int32()), ("anchor", pa.int64()), ("units", pa.int64()), ("n", pa.int64()), ("start", pa.int32()), ("bytes", pa.binary())])
        for batch in batches:
            out = [
                (key, size, a["anchor"], a["units"], a["n"], a["start"], text[a["start"]:a["start"] + a["windows"] + length - 1].tobytes())
                for key, size, text, asked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch.column(2)), batch.column(3).to_pylist())
                for a in asked
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return cut


def _strings(windows: Windows, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of a batch of slices: a hash of it and its anchor, the slice's row, and where it starts in the slice."""
    data, at = utf8(batch.column("bytes"))
    size = np.diff(at) - windows.length + 1
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    start = at[:-1][row] + place
    hashes = np.zeros(len(row), np.uint64)
    done = 0
    for piece_at, piece in windows.pieces(data[at[0]:at[-1]]):  # hashed across slices; strings that leave theirs aren't asked for
        upto = np.searchsorted(start, at[0] + piece_at + len(piece) - windows.length, "right")
        hashes[done:upto] = windows.hashes(piece)[start[done:upto] - at[0] - piece_at]
        done = upto
    return mix(hashes ^ batch.column("anchor").to_numpy().view(np.uint64)[row]), row, place


def _repeated_in_groups(length: int):
    """For slices in the order of their anchors: the strings that several slices of an anchor share."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held = Windows(length), []
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            last = int(np.flatnonzero(np.diff(anchor))[-1]) + 1 if len(anchor) and anchor[0] != anchor[-1] else 0
            if last or held and len(anchor) and held[-1].column("anchor")[-1].as_py() != anchor[0]:  # all before the last anchor is complete
                yield shared(windows, [*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield shared(windows, held)

    def shared(windows: Windows, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        group = pa.Table.from_batches(parts).combine_chunks().to_batches()
        if not group:
            return parts[0].slice(0, 0).select(["key", "size", "start"]).append_column("windows", pa.array([], pa.int32()))
        strings, row, place = _strings(windows, group[0])
        again = _repeated(strings)
        wanted = (again if again is not None else np.zeros(len(row), bool)) & (group[0].column("n").to_numpy() == 1)[row]
        found = np.flatnonzero(wanted)
        first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (place[found] == 0))
        at, size = found[first], np.diff(first, append=len(found))
        own = group[0].select(["key", "size", "start"]).take(pa.array(row[at]))
        start = pa.array((own.column("start").to_numpy() + place[at]).astype(np.int32))
        return pa.RecordBatch.from_arrays([own.column("key"), own.column("size"), start, pa.array(size.astype(np.int32))], ["key", "size", "start", "windows"])
    return compare


def _single_strings(length: int):
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            strings, row, place = _strings(windows, batch)
            own = batch.select(["key", "size", "n", "start"]).take(pa.array(row))
            start = pa.array((own.column("start").to_numpy() + place).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [own.column("key"), own.column("size"), own.column("n"), start, pa.array(np.ones(len(row), np.int32)), pa.array(strings.view(np.int64))],
                ["key", "size", "n", "start", "windows", "string"],
            )
    return single


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(texts(batch.column(1)), batch.column(2)):
                gone = np.zeros(len(text), bool)
                for r in ranges.as_py() or ():
                    gone[r["start"]:r["start"] + r["windows"] + length - 1] = True
                out.append((len(text), int(gone.sum()), len(_runs(gone)[0]), text[~gone].tobytes()))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut
