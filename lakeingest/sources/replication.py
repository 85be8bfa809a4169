"""Capturing lines from a live PostgreSQL logical replication slot into a log table.

A slot is a single serial reader, so capture is a small driver-coordinated
step: peek the next lines over JDBC (without consuming them), store them
durably in the log table with consecutive ``seq`` numbers, and only then
advance the slot past the last stored line. A failure before the advance
leaves the slot where it was, and the next run peeks the same lines again.
Decoding and everything after it run on the cluster from the log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.session import path_exists
from lakeingest.sources.jdbc import READ_DEFAULTS

LOG_COLUMNS = ["seq", "lsn", "xid", "data"]


def _query(spark: SparkSession, url: str, sql: str, options: dict | None) -> DataFrame:
    return spark.read.format("jdbc").options(**READ_DEFAULTS, **(options or {})).option("url", url).option("query", sql).load()


def peek_slot(spark: SparkSession, url: str, slot: str, limit: int, options: dict | None = None) -> DataFrame:
    """The next ``limit`` changes of ``slot`` in slot order, without consuming them (one JDBC task)."""
    sql = (
        "SELECT lsn::text AS lsn, xid::bigint AS xid, data FROM pg_logical_slot_peek_changes("
        f"'{slot}', NULL, {int(limit)}, 'include-xids', '0', 'skip-empty-xacts', '1')"
    )
    return _query(spark, url, sql, options)


def advance_slot(spark: SparkSession, url: str, slot: str, lsn: str, options: dict | None = None) -> None:
    """Acknowledge everything up to ``lsn``; a slot that is already there stays where it is."""
    sql = (
        f"SELECT (pg_replication_slot_advance(slot_name, '{lsn}'::pg_lsn)).end_lsn::text AS lsn FROM pg_replication_slots "
        f"WHERE slot_name = '{slot}' AND confirmed_flush_lsn < '{lsn}'::pg_lsn"
    )
    _query(spark, url, sql, options).collect()


def _last_line(spark: SparkSession, log_path: str):
    """The stored line with the greatest ``seq``, or None."""
    return spark.read.parquet(log_path).select("seq", "lsn").orderBy(F.desc("seq")).first() if path_exists(spark, log_path) else None


def capture_slot(spark: SparkSession, url: str, slot: str, log_path: str, staging_path: str, limit: int = 1000,
                 options: dict | None = None) -> int:
    """Append the slot's next lines to the log table, then advance the slot; returns lines captured.

    A run that stored its lines but failed before acknowledging them is completed first: the slot moves past the last
    stored line, so no line is numbered twice. The peeked lines are written to ``staging_path`` first, so that the same
    lines are numbered, stored and acknowledged even if the slot receives more changes meanwhile.
    """
    last = _last_line(spark, log_path)
    if last is not None:
        advance_slot(spark, url, slot, last.lsn, options)
    peek_slot(spark, url, slot, limit, options).coalesce(1).write.mode("overwrite").parquet(staging_path)
    lines = spark.read.parquet(staging_path)
    n = lines.count()
    if n:
        first_seq = (last.seq if last is not None else 0) + 1
        numbered = lines.coalesce(1).withColumn("seq", F.monotonically_increasing_id() + F.lit(first_seq)).select(*LOG_COLUMNS)
        numbered.write.mode("append").parquet(log_path)
        advance_slot(spark, url, slot, _last_line(spark, log_path).lsn, options)
    return n
