"""Change-data-capture operators over a replication-log table ``(seq, lsn, xid, data)``.

``seq`` is the landing order of the log lines and is the only order used;
the textual ``lsn`` is carried through but never compared. Rows that share a
``seq`` are copies of one line (a batch landed twice) and count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeingest.functions import cdc as fx

# Ranges of seq counted in one pass when looking for a batch's end.
_RANGES = 4096


def distinct_lines(log: DataFrame) -> DataFrame:
    """Each line once. Copies agree in every column, so grouping hashes whole rows and sorts none."""
    return log.distinct()


def decode_changes(lines: DataFrame, schema: str | None = None, table: str | None = None) -> DataFrame:
    """Decode INSERT, UPDATE and DELETE lines into schema, table, op, ``cols`` and ``old_key``.

    Lines that are not row changes (transaction markers, truncates, malformed
    text) are dropped; :func:`rejects` lists them. With ``schema`` and
    ``table``, only that table's lines are kept, before their bodies are
    decoded. Everything is a built-in expression evaluated on the JVM. The
    stages are separate projections so the body is scanned once and each
    intermediate array is built once; the result is observed (metric
    ``decoded_<id>``: decoded changes), which also keeps Catalyst from
    pushing later filters on ``cols`` back into the decoding, where they
    would decode the body again.
    """
    head = fx.CHANGE_HEAD
    data = F.col("data")
    header = lines.filter(data.rlike(head)).select(
        "seq", "lsn", "xid",
        fx.unquote_ident(F.regexp_extract(data, head, 1)).alias("schema_name"),
        fx.unquote_ident(F.regexp_extract(data, head, 2)).alias("table_name"),
        F.regexp_extract(data, head, 3).alias("op"),
        data.substr(F.length(F.regexp_extract(data, head, 0)) + 1, F.length(data)).alias("__body"),
    )
    if schema is not None:
        header = header.filter(F.col("schema_name") == schema)
    if table is not None:
        header = header.filter(F.col("table_name") == table)
    toks = header.select("*", fx.tokens(F.col("__body")).alias("__toks")).drop("__body")
    entries = toks.select(
        "*", fx.part_entries(F.col("__toks"), "new").alias("__new"), fx.part_entries(F.col("__toks"), "old").alias("__old")
    ).drop("__toks")
    decoded = entries.select(
        "seq", "lsn", "xid", "schema_name", "table_name", "op",
        fx.last_wins_map(F.col("__new")).alias("cols"),
        F.when(F.col("__old").isNotNull(), fx.last_wins_map(F.col("__old"))).alias("old_key"),
    )
    return decoded.observe(f"decoded_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("changes"))


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither transaction markers nor decodable row changes, with a reason."""
    data = F.col("data")
    return lines.filter(~data.rlike(fx.MARKER) & ~data.rlike(fx.CHANGE_HEAD)).select(
        "seq", "lsn", "xid", "data",
        F.when(data.rlike(fx.TRUNCATE), F.lit("truncate")).otherwise(F.lit("unparsed")).alias("reason"),
    )


def is_commit(data: Column) -> Column:
    return data.rlike(fx.COMMIT)


def seq_range(log: DataFrame) -> tuple[int | None, int | None]:
    """The lowest and highest seq of a log; both None if it has none."""
    return tuple(log.agg(F.min("seq"), F.max("seq")).first())


def _nth_distinct_seq(log: DataFrame, first: int, last: int, n: int) -> int | None:
    """The ``n``-th distinct seq from ``first`` on, or None if fewer follow up to ``last``.

    Distinct values are counted per range of seq, at most ``_RANGES`` at a time: ahead in growing steps until a range
    holds the ``n``-th, then within that range. Only lines near the result are read, and none are sorted or ranked.
    """
    at, span = F.col("seq"), 2 * n
    while first <= last:
        width = -(-span // _RANGES)
        near = log.filter((at >= F.lit(first)) & (at < F.lit(first + span)))
        counts = near.groupBy(F.floor((at - first) / width).alias("part")).agg(F.count_distinct("seq").alias("n")).orderBy("part").collect()
        for part, found in counts:
            if found >= n:
                first, span = first + part * width, width
                break
            n -= found
        else:
            first, span = first + span, span * 4
            continue
        if width == 1:
            return first
    return None


def _next_commit(log: DataFrame, first: int, last: int, span: int) -> int | None:
    """The first COMMIT from ``first`` on, searched in growing seq ranges so that only lines near it are read."""
    while first <= last:
        near = log.filter((F.col("seq") >= F.lit(first)) & (F.col("seq") < F.lit(first + span)) & is_commit(F.col("data")))
        found = near.agg(F.min("seq")).first()[0]
        if found is not None:
            return found
        first, span = first + span, span * 4
    return None


def batch_end(log: DataFrame, offset: int | None, limit: int, ends: tuple[int | None, int | None] | None = None) -> int | None:
    """The last seq of the next batch of at most ``limit`` lines after ``offset``, or None if it runs to the end of the log.

    The batch takes the first ``limit`` distinct lines after ``offset`` in
    ``seq`` order and, if the last of them is not a COMMIT, extends through
    the next COMMIT (or to the end of the log) so a transaction is never split.
    ``ends`` is the log's :func:`seq_range`, for callers that take batch after
    batch: with it, a batch reads only lines near its own, as every ``seq``
    filter is pushed into the Parquet scan.
    """
    lowest, highest = ends or seq_range(log)
    if highest is None:
        return None
    cut = _nth_distinct_seq(log, lowest if offset is None else max(lowest, offset + 1), highest, limit)
    return None if cut is None else _next_commit(log, cut, highest, max(limit, 1000))


def log_batch(log: DataFrame, offset: int | None, limit: int, ends: tuple[int | None, int | None] | None = None) -> DataFrame:
    """The next batch of distinct log lines after ``offset`` (see :func:`batch_end`)."""
    through = batch_end(log, offset, limit, ends)
    out = log
    if offset is not None:
        out = out.filter(F.col("seq") > F.lit(offset))
    if through is not None:
        out = out.filter(F.col("seq") <= F.lit(through))
    return distinct_lines(out).select("seq", "lsn", "xid", "data")


def next_batches(log: DataFrame, offset: int | None, limit: int, ends: tuple[int | None, int | None], lines: int = 1 << 20) -> DataFrame | None:
    """``(seq, batch)`` of the lines in as many whole batches after ``offset`` as fit in ``lines`` lines, numbered from 0.

    The batches are those of :func:`batch_end`, called for one after the other. Only seq and commit marks of at most ``lines`` lines go to the task
    that deals them out. A first batch that is longer than that is returned alone; None if the log holds no more lines.
    """
    lowest, highest = ends
    first = lowest if offset is None or lowest is None else max(lowest, offset + 1)
    if first is None or first > highest:
        return None
    at = F.col("seq")
    reached = _nth_distinct_seq(log, first, highest, lines)
    through = highest if reached is None else reached
    if limit < lines or reached is None:
        marks = log.where((at >= F.lit(first)) & (at <= F.lit(through))).select("seq", is_commit(F.col("data")).alias("commit")).distinct()
        dealt = marks.coalesce(1).mapInArrow(_dealt(limit, through == highest), "seq long, batch int")
        if reached is None or not dealt.isEmpty():
            return dealt
    end = batch_end(log, offset, limit, ends)
    return log.where((at >= F.lit(first)) & (at <= F.lit(highest if end is None else end))).select("seq", F.lit(0).alias("batch")).distinct()


def _dealt(limit: int, to_the_end: bool):
    """Deal lines out to batches of ``limit``, each extended through the next COMMIT; an unfinished one counts only at the end of the log."""

    def deal(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found, pa.schema([("seq", pa.int64()), ("commit", pa.bool_())])).sort_by("seq")
        commits = np.flatnonzero(table["commit"].to_numpy())
        starts = [0]
        while (cut := np.searchsorted(commits, starts[-1] + limit - 1)) < len(commits):
            starts.append(int(commits[cut]) + 1)
        if to_the_end and starts[-1] < len(table):
            starts.append(len(table))
        numbers = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        yield pa.RecordBatch.from_arrays([table["seq"].slice(0, len(numbers)).combine_chunks(), pa.array(numbers)], ["seq", "batch"])

    return deal


def target_changes(decoded: DataFrame, schema: str, table: str) -> DataFrame:
    """Changes to exactly ``schema.table`` (names compared after unquoting, case kept)."""
    return decoded.filter((F.col("schema_name") == schema) & (F.col("table_name") == table))


def envelope(changes: DataFrame, capture_ts: Column) -> DataFrame:
    """The landed form of a change: capture time, lsn, op, column values as JSON, seq."""
    return changes.select(
        capture_ts.cast("timestamp_ntz").alias("capture_ts"),
        "lsn",
        "op",
        F.to_json("cols").alias("columns"),
        "seq",
    )


def change_summary(decoded: DataFrame) -> DataFrame:
    """Changes, transactions and seq range per schema, table and operation."""
    return decoded.groupBy("schema_name", "table_name", "op").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("xid").alias("n_transactions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def transaction_summary(lines: DataFrame) -> DataFrame:
    """Per transaction: seq range, lines, decodable changes and whether it committed."""
    data = F.col("data")
    return lines.groupBy("xid").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(data.rlike(fx.CHANGE_HEAD)).alias("n_changes"),
        F.bool_or(is_commit(data)).alias("committed"),
    )


def duplicate_lines(log: DataFrame) -> DataFrame:
    """Seqs landed more than once, and whether all their copies agree."""
    per_version = log.groupBy("seq", "lsn", "xid", "data").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("seq")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") > 1)
        .select("seq", "copies", (F.col("versions") == 1).alias("identical"))
    )


def latest_change_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Per key value (``cols[key]`` read as a whole number): the last change and the count.

    ``max`` over a struct led by ``seq`` is aggregated partially before the
    shuffle, so a very active key stays cheap.
    """
    keyed = changes.select(
        F.try_element_at("cols", F.lit(key)).try_cast("bigint").alias(key), "seq", "lsn", "op", "cols"
    ).filter(F.col(key).isNotNull())
    last = F.max(F.struct("seq", "op", "lsn", F.to_json("cols").alias("columns"))).alias("m")
    return keyed.groupBy(key).agg(last, F.count(F.lit(1)).alias("n_changes")).select(
        key, "m.op", "m.seq", "m.lsn", "m.columns", "n_changes"
    )
