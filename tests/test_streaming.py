"""Streaming change capture: retried micro-batches, replayed lines and restarts land everything once."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from lakeingest.streaming import cdc as stream
from tests import cdc_bruteforce as ref

LOG = "seq bigint, lsn string, xid bigint, data string"
SNAPSHOT = "cliente_id bigint, nome string, saldo decimal(12,2), criado_em timestamp_ntz"

# Invented log lines for the test: inserts, an update, a key move, a delete,
# a change to another table and transaction markers.
LINES = [
    (1, "0/1", 7, "BEGIN"),
    (2, "0/2", 7, "table db_loja.cliente: INSERT: cliente_id[bigint]:10 nome[text]:'Ana' saldo[numeric]:5.50"),
    (3, "0/3", 7, "table db_loja.cliente: UPDATE: cliente_id[bigint]:1 nome[text]:'Bia'"),
    (4, "0/4", 7, "COMMIT"),
    (5, "0/5", 8, "BEGIN"),
    (6, "0/6", 8, "table db_loja.pedido: INSERT: pedido_id[bigint]:3"),
    (7, "0/7", 8, "table db_loja.cliente: UPDATE: old-key: cliente_id[bigint]:2 new-tuple: cliente_id[bigint]:20 saldo[numeric]:1.00"),
    (8, "0/8", 8, "table db_loja.cliente: DELETE: cliente_id[bigint]:10"),
    (9, "0/9", 8, "COMMIT"),
]


def _snapshot(spark):
    rows = [(1, "Ana Maria", decimal.Decimal("2.00"), dt.datetime(2024, 1, 1)), (2, "Caio", decimal.Decimal("3.00"), dt.datetime(2024, 2, 1))]
    return spark.createDataFrame(rows, SNAPSHOT)


def test_retried_and_replayed_batches_land_once(spark, tmp_path):
    land = stream.envelope_writer(spark, str(tmp_path / "lake"), str(tmp_path / "state"))
    first = spark.createDataFrame(LINES[:4] + [LINES[1]], LOG)
    land(first, 0)
    land(first, 0)
    second = spark.createDataFrame(LINES[4:] + [LINES[2]], LOG)
    land(second, 1)
    rows = stream.read_stream_envelopes(spark, str(tmp_path / "lake")).collect()
    assert sorted(r.seq for r in rows) == [2, 3, 7, 8]
    assert {r.seq: json.loads(r.columns) for r in rows}[7] == {"cliente_id": "20", "saldo": "1.00"}


def test_bucketed_apply_matches_replay_and_skips_retries(spark, tmp_path):
    snap = _snapshot(spark)
    merge = stream.bucket_merger(spark, snap, str(tmp_path / "state"), buckets=4)
    first = spark.createDataFrame(LINES[:4], LOG)
    merge(first, 0)
    merge(first, 0)
    merge(spark.createDataFrame(LINES[4:] + [LINES[1]], LOG), 1)
    got = {r.cliente_id: r.asDict() for r in stream.current_table(spark, snap, str(tmp_path / "state"), buckets=4).collect()}
    changes = []
    for seq, _, _, data in LINES:
        d = ref.decode(data)
        if d and d[:2] == ("db_loja", "cliente"):
            changes.append((seq, d[2], d[3], d[4]))
    types = {"cliente_id": "bigint", "nome": "string", "saldo": "decimal(12,2)", "criado_em": "timestamp"}
    expected = ref.replay({r.cliente_id: r.asDict() for r in snap.collect()}, types, changes)
    assert got == expected


def test_file_stream_resumes_after_restart(spark, tmp_path):
    source, lake, state = str(tmp_path / "log"), str(tmp_path / "lake"), str(tmp_path / "state")
    spark.createDataFrame(LINES[:4], LOG).coalesce(1).write.mode("append").parquet(source)
    stream.run_change_stream(spark, source, lake, state)
    spark.createDataFrame(LINES[4:] + [LINES[1]], LOG).coalesce(1).write.mode("append").parquet(source)
    stream.run_change_stream(spark, source, lake, state)
    stream.run_change_stream(spark, source, lake, state)
    assert sorted(r.seq for r in stream.read_stream_envelopes(spark, lake).collect()) == [2, 3, 7, 8]


def _expected(spark, snap):
    changes = []
    for seq, _, _, data in LINES:
        d = ref.decode(data)
        if d and d[:2] == ("db_loja", "cliente"):
            changes.append((seq, d[2], d[3], d[4]))
    types = {"cliente_id": "bigint", "nome": "string", "saldo": "decimal(12,2)", "criado_em": "timestamp"}
    return ref.replay({r.cliente_id: r.asDict() for r in snap.collect()}, types, changes)


def test_lines_may_arrive_in_any_order(spark, tmp_path):
    snap = _snapshot(spark)
    merge = stream.bucket_merger(spark, snap, str(tmp_path / "state"), buckets=4)
    land = stream.envelope_writer(spark, str(tmp_path / "lake"), str(tmp_path / "state2"))
    parts = [[LINES[7], LINES[0]], [LINES[6], LINES[3], LINES[7]], [LINES[1], LINES[8]], [LINES[2], LINES[4], LINES[5], LINES[6]]]
    for i, part in enumerate(parts):
        df = spark.createDataFrame(part, LOG)
        for _ in range(2):  # every batch is tried twice
            merge(df, i)
            land(df, i)
    got = {r.cliente_id: r.asDict() for r in stream.current_table(spark, snap, str(tmp_path / "state"), buckets=4).collect()}
    assert got == _expected(spark, snap)
    assert sorted(r.seq for r in stream.read_stream_envelopes(spark, str(tmp_path / "lake")).collect()) == [2, 3, 7, 8]
