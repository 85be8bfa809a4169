"""Change-capture jobs and reports over the replication log.

The log table holds the lines read from a logical replication slot in the
readable decoding format, one row per line with its landing ``seq``.
Customer changes (``db_loja.cliente``) are landed as dated CSV envelope
batches under ``raw/inc`` of the lake, and can be applied to the customer
snapshot to rebuild the current table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeingest.operators import cdc
from lakeingest.operators.cdc_apply import apply_changes
from lakeingest.operators.cdc_history import row_versions
from lakeingest.operators.reconcile import difference_counts, differences
from lakeingest.session import Scratch, new_run_dir, path_matches
from lakeingest.sources import lakecsv
from lakeingest.sources.tables import read_table

LOG = "replication_log"
SNAPSHOT = "loja_cliente"
LATER_SNAPSHOT = "loja_cliente_posterior"
TARGET_SCHEMA = "db_loja"
TARGET_TABLE = "cliente"
KEY = "cliente_id"
DEFAULT_LIMIT = 1000
ENVELOPE_PREFIX = "cliente_cdc"

# Run time the registered reports use, so that landed batch names and
# capture times are reproducible. Jobs called directly take their own.
REPORT_RUN_TS = dt.datetime(2025, 6, 30, 12, 0, 0)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("capture_ts", T.TimestampNTZType()),
        T.StructField("lsn", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG)


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_changes(cdc.distinct_lines(_log(spark, root)))


def cdc_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every row-change line of the log decoded into schema, table, op, cols and old_key."""
    return _decoded(spark, root)


def cdc_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that are neither transaction markers nor decodable changes."""
    return cdc.rejects(cdc.distinct_lines(_log(spark, root)))


def cdc_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changes, transactions and seq range per schema, table and operation."""
    return cdc.change_summary(_decoded(spark, root))


def _target(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_changes(cdc.distinct_lines(_log(spark, root)), TARGET_SCHEMA, TARGET_TABLE)


def cdc_latest_change(spark: SparkSession, root: str) -> DataFrame:
    """The last change to each customer id seen in the log, with its change count."""
    changes = _target(spark, root)
    return cdc.latest_change_per_key(changes, KEY)


def cdc_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines landed more than once."""
    return cdc.duplicate_lines(_log(spark, root))


def cdc_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Seq range, lines, changes and commit state of every transaction."""
    return cdc.transaction_summary(cdc.distinct_lines(_log(spark, root)))


def cdc_log_scan(spark: SparkSession, root: str, offset: int | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The next batch of log lines after ``offset`` (soft ``limit``, whole transactions)."""
    return cdc.log_batch(_log(spark, root), offset, limit)


@dataclass
class IngestResult:
    """Outcome of one change-capture batch."""

    envelope: DataFrame
    location: str | None
    rows: int
    next_offset: int | None
    rejects: DataFrame


def ingest_batch(
    log: DataFrame,
    lake_root: str,
    run_ts: dt.datetime,
    offset: int | None = None,
    limit: int = DEFAULT_LIMIT,
    schema: str = TARGET_SCHEMA,
    table: str = TARGET_TABLE,
    prefix: str = ENVELOPE_PREFIX,
    ends: tuple[int | None, int | None] | None = None,
) -> IngestResult:
    """Read one log batch, decode the target table's changes and land them as a dated envelope.

    The batch is cached while it is decoded, landed and measured, so the log
    is read once per batch. Progress (the next offset) is reported only after
    the write succeeded, so a failed run can simply be repeated. ``ends``
    saves looking for the log's lowest and highest seq again.
    """
    batch = cdc.log_batch(log, offset, limit, ends).cache()
    try:
        next_offset = batch.agg(F.max("seq")).first()[0]
        changes = cdc.decode_changes(batch, schema, table)
        env = cdc.envelope(changes, F.lit(run_ts))
        area = f"{lake_root.rstrip('/')}/raw/inc"
        location, rows = lakecsv.land_dated_batch(env, area, prefix, run_ts)
        bad = cdc.rejects(batch)
    finally:
        batch.unpersist()
    return IngestResult(env, location, rows, next_offset if next_offset is not None else offset, bad)


def read_envelopes(spark: SparkSession, lake_root: str, batches: str = f"{ENVELOPE_PREFIX}_*") -> DataFrame:
    """Landed change envelopes read back from the lake."""
    area = f"{lake_root.rstrip('/')}/raw/inc"
    return lakecsv.read_batches(spark, area, ENVELOPE_SCHEMA, batches)


def cdc_ingest(spark: SparkSession, root: str, offset: int | None = None, limit: int = DEFAULT_LIMIT,
               run_ts: dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """Land the next change batch in a fresh lake and return the envelope rows read back."""
    lake = new_run_dir(spark, "cdc_ingest")
    result = ingest_batch(_log(spark, root), lake, run_ts, offset, limit)
    if result.location is None:
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    return read_envelopes(spark, lake).select(*ENVELOPE_SCHEMA.names)


def backfill(log: DataFrame, lake_root: str, first_run_ts: dt.datetime, limit: int = DEFAULT_LIMIT,
             offset: int | None = None) -> int | None:
    """Land change batches one after another until a batch would hold no lines; return the last offset.

    Batch ``k`` is landed with run time ``first_run_ts + (k − 1)`` seconds so
    every batch gets its own name; the offset carried between iterations and the number of batches are
    the only state. An iteration decodes and lands the lines of many small batches together, each at its own place, and reads only its own part of the log.
    """
    spark, ends, done = log.sparkSession, cdc.seq_range(log), 0
    area = f"{lake_root.rstrip('/')}/raw/inc"
    scratch = Scratch(spark, "backfill")
    while (batches := cdc.next_batches(log, offset, limit, ends)) is not None:
        batches = scratch.store(batches)
        first, last, n = batches.agg(F.min("seq"), F.max("seq"), F.max("batch") + 1).first()
        lines = cdc.distinct_lines(log.where(F.col("seq").between(first, last)))
        changes = cdc.decode_changes(lines, TARGET_SCHEMA, TARGET_TABLE).join(batches, "seq")
        run_ts = F.lit(first_run_ts).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("batch") + done)
        lakecsv.land_dated_batches(cdc.envelope(changes, run_ts), area, ENVELOPE_PREFIX, "capture_ts")
        offset, done = last, done + n
    return offset


def cdc_backfill(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT,
                 first_run_ts: dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """Backfill the whole log into a fresh lake; every landed envelope row with its batch number."""
    lake = new_run_dir(spark, "cdc_backfill")
    backfill(_log(spark, root), lake, first_run_ts, limit)
    if not path_matches(spark, f"{lake}/raw/inc/data=*"):
        return spark.createDataFrame([], "batch_no int, " + ENVELOPE_SCHEMA.simpleString()[7:-1].replace(":", " "))
    env = read_envelopes(spark, lake)
    batch_no = (F.unix_seconds(F.col("capture_ts").cast("timestamp")) - F.unix_seconds(F.lit(first_run_ts).cast("timestamp")) + 1)
    return env.select(batch_no.cast("int").alias("batch_no"), *ENVELOPE_SCHEMA.names)


def cdc_apply_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The customer table after applying every decoded customer change to the snapshot."""
    return apply_changes(read_table(spark, root, SNAPSHOT), _target(spark, root), KEY)


def cdc_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each customer row has had: when the log began and ended it, and its values."""
    snapshot = read_table(spark, root, SNAPSHOT)
    versions = row_versions(snapshot, _target(spark, root), KEY, Scratch(spark, "customer-history"))
    return versions.select(KEY, "from_seq", "to_seq", *(c for c in snapshot.columns if c != KEY))


def cdc_snapshot_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """How far the customer table that the change log gives differs from a snapshot taken after it, by column."""
    return reconcile_snapshot(read_table(spark, root, SNAPSHOT), _target(spark, root), read_table(spark, root, LATER_SNAPSHOT))[1]


def reconcile_snapshot(snapshot: DataFrame, changes: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every customer that differs between the change-applied table and a later snapshot, with both values, and the counts by column."""
    applied, names = apply_changes(snapshot, changes, KEY), ("applied", "later")
    found = Scratch(snapshot.sparkSession, "reconcile").store(differences(applied, later, KEY, names))
    listed = found.where("NOT (in_applied AND in_later) OR size(differing) > 0")
    return listed, difference_counts(found, applied.columns, names)


def cdc_decode_header(spark: SparkSession, root: str) -> DataFrame:
    """Schema, table and operation of every row-change line (the header of the decoding)."""
    return _decoded(spark, root).select("seq", "schema_name", "table_name", "op")


def cdc_decode_columns(spark: SparkSession, root: str) -> DataFrame:
    """The decoded column values and old key of every row-change line."""
    return _decoded(spark, root).select("seq", "cols", "old_key")


def cdc_filter_table(spark: SparkSession, root: str) -> DataFrame:
    """Decoded changes of the customer table only (exact, case-sensitive names)."""
    return _target(spark, root)


def cdc_envelope(spark: SparkSession, root: str, run_ts: dt.datetime = REPORT_RUN_TS) -> DataFrame:
    """The landing envelope of every customer-table change in the log, one capture time per run."""
    return cdc.envelope(_target(spark, root), F.lit(run_ts))
