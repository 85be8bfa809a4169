"""Change capture as Structured Streaming jobs.

The log arrives as Parquet files of ``(seq, lsn, xid, data)`` lines in a
folder. A file-source stream picks up new files; progress lives in the
stream's checkpoint, so each run (for example a scheduled
``availableNow`` run) resumes after the last committed micro-batch.

Exactly-once output rests on two rules:

* Every micro-batch first records, under its batch id, its run time and the
  highest ``seq`` seen before it. A retried batch (same id) reads that
  record back, so it recomputes the same rows and overwrites the same
  output partition instead of adding a second copy.
* Files may arrive in any order and lines more than once. A line at or below
  the high-water mark is either a copy or late; it is looked up among what
  other micro-batches have landed, and kept if it is new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeingest.operators import cdc
from lakeingest.operators.cdc_apply import apply_changes
from lakeingest.plans.cdc import ENVELOPE_PREFIX, ENVELOPE_SCHEMA, KEY, TARGET_SCHEMA, TARGET_TABLE
from lakeingest.session import path_exists, shared_dir
from lakeingest.sources import lakecsv

LOG_SCHEMA = "seq bigint, lsn string, xid bigint, data string"
RECORD_SCHEMA = "batch_id bigint, run_ts timestamp_ntz, hwm_before bigint, hwm_after bigint"


class BatchLog:
    """Write-ahead records of micro-batches: run time and seq high-water marks, one folder per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _all(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def get(self, batch_id: int):
        records = self._all()
        if records is None:
            return None
        return records.filter(F.col("batch_id") == batch_id).first()

    def high_water_before(self, batch_id: int) -> int | None:
        records = self._all()
        if records is None:
            return None
        return records.filter(F.col("batch_id") < batch_id).agg(F.max("hwm_after")).first()[0]

    def last_batch(self) -> int | None:
        records = self._all()
        return None if records is None else records.agg(F.max("batch_id")).first()[0]

    def put(self, batch_id: int, run_ts: dt.datetime, hwm_before: int | None, hwm_after: int | None) -> None:
        row = [(batch_id, run_ts, hwm_before, hwm_after)]
        self.spark.createDataFrame(row, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _new_lines(batch: DataFrame, hwm: int | None, landed_seqs) -> DataFrame:
    """Distinct lines of a micro-batch minus copies of lines consumed before."""
    lines = cdc.distinct_lines(batch)
    if hwm is None:
        return lines
    late = lines.filter(F.col("seq") <= hwm)
    if late.isEmpty():
        return lines
    fresh = late.join(landed_seqs(), "seq", "left_anti")
    return lines.filter(F.col("seq") > hwm).unionByName(fresh)


def _log_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def envelope_writer(spark: SparkSession, lake_root: str, state_dir: str, schema: str = TARGET_SCHEMA,
                    table: str = TARGET_TABLE):
    """The micro-batch function of :func:`run_change_stream`: ``(batch, batch_id) -> None``.

    Calling it again with the same ``batch_id`` (a retry) rewrites the same
    output partition with the same rows.
    """
    area = f"{lake_root.rstrip('/')}/raw/inc"
    log = BatchLog(spark, f"{state_dir.rstrip('/')}/batches")

    def landed_seqs(own: str) -> DataFrame:
        """What other micro-batches have landed; a retried batch isn't compared with its own first output."""
        if not path_exists(spark, area):
            return spark.createDataFrame([], "seq bigint")
        return lakecsv.read_batches(spark, area, ENVELOPE_SCHEMA).filter(F.col("batch") != own).select("seq")

    def land(batch: DataFrame, batch_id: int) -> None:
        record = log.get(batch_id)
        if record is None:
            run_ts, hwm = _now(), log.high_water_before(batch_id)
        else:
            run_ts, hwm = record.run_ts, record.hwm_before
        prefix = f"{ENVELOPE_PREFIX}_{run_ts:%Y%m%d_%H%M%S}_{batch_id:06d}"
        lines = _new_lines(batch, hwm, lambda: landed_seqs(prefix)).cache()
        try:
            top = lines.agg(F.max("seq")).first()[0]
            log.put(batch_id, run_ts, hwm, max(x for x in (hwm, top) if x is not None) if (hwm, top) != (None, None) else None)
            changes = cdc.decode_changes(lines, schema, table)
            env = cdc.envelope(changes, F.lit(run_ts))
            if not env.isEmpty():
                data, _ = lakecsv.batch_names(prefix, run_ts)
                out = env.withColumns({"data": F.lit(data), "batch": F.lit(prefix)})
                lakecsv.write_csv(out, area, partition_by=("data", "batch"))
        finally:
            lines.unpersist()

    return land


def run_change_stream(spark: SparkSession, source_dir: str, lake_root: str, state_dir: str,
                      files_per_batch: int = 1, schema: str = TARGET_SCHEMA, table: str = TARGET_TABLE) -> None:
    """Consume every log file not yet consumed and land the target table's changes as CSV envelopes.

    Each micro-batch lands under ``raw/inc/data=YYYYMMDD/batch=cliente_cdc_<time>_<id>``
    with the micro-batch's processing time as ``capture_ts``. Returns when
    all files present at start are consumed; call again to resume.
    """
    query = (
        _log_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(envelope_writer(spark, lake_root, state_dir, schema, table))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_envelopes(spark: SparkSession, lake_root: str) -> DataFrame:
    return lakecsv.read_batches(spark, f"{lake_root.rstrip('/')}/raw/inc", ENVELOPE_SCHEMA).select(*ENVELOPE_SCHEMA.names)


MANIFEST_SCHEMA = "batch_id bigint, bucket int, version bigint"


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class BucketedTable:
    """A keyed table stored as versioned hash buckets: ``table/bucket=B/version=K``.

    A manifest row ``(batch_id, bucket, version)`` marks bucket ``B`` as
    rewritten by micro-batch ``K``. The current table is, per bucket, its
    latest version, or the snapshot's rows of that bucket if it was never
    rewritten. Only the (bucket, version) pairs, at most one per bucket,
    are brought to the driver to choose the partitions to read.
    """

    def __init__(self, spark: SparkSession, snapshot: DataFrame, state: str, key: str, buckets: int):
        self.spark, self.snapshot, self.key, self.buckets = spark, snapshot, key, buckets
        self.table = f"{state}/table"
        self.manifest = f"{state}/manifest"

    def _current_versions(self, before: int) -> dict[int, int]:
        if not path_exists(self.spark, self.manifest):
            return {}
        m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest)
        rows = m.filter(F.col("batch_id") < before).groupBy("bucket").agg(F.max("version").alias("v")).collect()
        return {r.bucket: r.v for r in rows}

    def rows(self, before: int, only: list[int] | None = None) -> DataFrame:
        """Rows as micro-batch ``before`` finds them, optionally of the listed buckets only."""
        versions = self._current_versions(before)
        wanted = set(range(self.buckets)) if only is None else set(only)
        base = self.snapshot.filter(_bucket(self.key, self.buckets).isin(sorted(wanted - set(versions))))
        picked = {b: v for b, v in versions.items() if b in wanted}
        if not picked:
            return base
        cond = None
        for b, v in sorted(picked.items()):
            c = (F.col("bucket") == b) & (F.col("version") == v)
            cond = c if cond is None else cond | c
        layout = T.StructType([*self.snapshot.schema.fields, T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])
        stored = self.spark.read.schema(layout).parquet(self.table)
        return base.unionByName(stored.filter(cond).select(*self.snapshot.columns))

    def write(self, rows: DataFrame, batch_id: int, touched: list[int]) -> None:
        out = rows.withColumn("bucket", _bucket(self.key, self.buckets)).withColumn("version", F.lit(batch_id).cast("bigint"))
        (
            out.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "version").parquet(self.table)
        )
        marks = [(batch_id, b, batch_id) for b in touched]
        self.spark.createDataFrame(marks, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.manifest}/batch={batch_id}")


def _linked(keys: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """``keys`` and all keys joined with them by moves ``pair``, directly or over others."""
    shared_dir(keys.sparkSession)
    moves = moves.select(F.col("pair")[0].alias("a"), F.col("pair")[1].alias("b")).distinct()
    both = moves.unionByName(moves.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    new = keys = keys.checkpoint()
    while not new.isEmpty():
        new = both.join(new, both["a"] == new[key], "left_semi").select(F.col("b").alias(key)).distinct().join(keys, key, "left_anti").checkpoint()
        keys = keys.unionByName(new)
    return keys


def _touching(changes: DataFrame, keys: DataFrame, numbers: Column, key: str) -> DataFrame:
    """Changes of any of ``keys``; both keys of a move are among them or neither is."""
    return changes.withColumn("__k", F.coalesce(numbers[0], numbers[1])).join(keys.select(F.col(key).alias("__k")), "__k", "left_semi").drop("__k")


def bucket_merger(spark: SparkSession, snapshot: DataFrame, state_dir: str, schema: str = TARGET_SCHEMA,
                  table: str = TARGET_TABLE, key: str = KEY, buckets: int = 64):
    """The micro-batch function of :func:`run_apply_stream`: ``(batch, batch_id) -> None``."""
    state = state_dir.rstrip("/")
    log = BatchLog(spark, f"{state}/batches")
    stored = BucketedTable(spark, snapshot, state, key, buckets)

    changes_path = f"{state}/changes"
    numbers = F.array(
        F.try_element_at("cols", F.lit(key)).try_cast("bigint"), F.try_element_at("old_key", F.lit(key)).try_cast("bigint")
    )

    def history(before: int) -> DataFrame | None:
        """Changes of earlier micro-batches."""
        return spark.read.parquet(changes_path).filter(F.col("batch") < before).drop("batch") if before and path_exists(spark, changes_path) else None

    def keys_of(changes: DataFrame) -> DataFrame:
        return changes.select(F.explode(numbers).alias(key)).filter(F.col(key).isNotNull()).distinct()

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.get(batch_id) is not None:
            return
        hwm, past = log.high_water_before(batch_id), history(batch_id)
        lines = cdc.distinct_lines(batch)
        changes = cdc.decode_changes(lines, schema, table)
        if past is not None:
            changes = changes.join(past.select("seq"), "seq", "left_anti")
        changes.write.mode("overwrite").parquet(f"{changes_path}/batch={batch_id}")
        changes = spark.read.parquet(f"{changes_path}/batch={batch_id}")
        keys = keys_of(changes)
        in_order = past is None or hwm is None or changes.filter(F.col("seq") <= hwm).isEmpty()
        if not in_order:  # late changes belong before some already applied: replay the keys they touch from the snapshot
            changes = past.unionByName(changes)
            keys = _linked(keys, changes.select(numbers.alias("pair")).filter("pair[0] <> pair[1]"), key)
            changes = _touching(changes, keys, numbers, key)
        touched = sorted(r[0] for r in keys.select(_bucket(key, buckets)).distinct().collect())
        if touched:
            now = stored.rows(batch_id, touched)
            if in_order:
                merged = apply_changes(now, changes, key)
            else:
                replayed = apply_changes(snapshot.join(keys, key, "left_semi"), changes, key)
                merged = now.join(keys, key, "left_anti").select(*snapshot.columns).unionByName(replayed.select(*snapshot.columns))
            stored.write(merged.select(*snapshot.columns), batch_id, touched)
        top = lines.agg(F.max("seq")).first()[0]
        log.put(batch_id, _now(), hwm, max((x for x in (hwm, top) if x is not None), default=None))

    return merge


def run_apply_stream(spark: SparkSession, source_dir: str, snapshot: DataFrame, state_dir: str, files_per_batch: int = 1,
                     schema: str = TARGET_SCHEMA, table: str = TARGET_TABLE, key: str = KEY, buckets: int = 64) -> None:
    """Keep a table current from the log stream, starting from ``snapshot``.

    Micro-batch ``k`` decodes its new changes, finds the key buckets they
    touch (new keys and moved-from keys), applies the changes in seq order
    to those buckets' current rows and writes them as version ``k``; other
    buckets are not read or rewritten. A batch whose record exists already
    finished and is skipped on retry; a retry before the record rewrites
    the same version folders. Decoded changes are kept by micro-batch, so a
    copy of a line is known as one, and a change that arrives after later
    ones has its keys replayed from the snapshot in seq order.
    """
    state = state_dir.rstrip("/")
    query = (
        _log_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(bucket_merger(spark, snapshot, state_dir, schema, table, key, buckets))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, snapshot: DataFrame, state_dir: str, key: str = KEY, buckets: int = 64) -> DataFrame:
    """The latest committed state of a table maintained by :func:`run_apply_stream`."""
    state = state_dir.rstrip("/")
    last = BatchLog(spark, f"{state}/batches").last_batch()
    return BucketedTable(spark, snapshot, state, key, buckets).rows(0 if last is None else last + 1)
