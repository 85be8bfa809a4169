"""Change-log jobs checked against a sequential, line-by-line reference over whole logs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lakeingest.operators import cdc as ops
from lakeingest.plans import cdc
from tests import cdc_bruteforce as ref
from tests.conftest import data_root

ROOTS = ["sf0.01", "odd"]


def _log_rows(root):
    return pq.read_table(f"{root}/replication_log.parquet").to_pylist()


@pytest.fixture(scope="module", params=ROOTS)
def case(request):
    root = f"{data_root()}/{request.param}"
    rows = _log_rows(root)
    lines = ref.distinct_lines(rows)
    decoded = {}
    for r in lines:
        d = ref.decode(r["data"])
        if d:
            decoded[r["seq"]] = (r, d)
    return root, rows, lines, decoded


def test_golden_lines(spark):
    # Hand-written change lines covering quoting, NULLs, toast values, arrays,
    # quoted names, line breaks and key changes; invented for this test.
    lines = [
        "table db_loja.cliente: INSERT: id[integer]:1 nome[character varying]:'João Silva'",
        "table db_loja.cliente: UPDATE: id[integer]:1 nome[text]:''",
        "table db_loja.cliente: DELETE: (no-tuple-data)",
        "table db_loja.cliente: UPDATE: id[integer]:1 obs[text]:unchanged-toast-datum",
        "table db_loja.cliente: INSERT: a[text]:null b[text]:'null'",
        "table db_loja.cliente: INSERT: nome[text]:'D''Avila'",
        "table db_loja.cliente: INSERT: obs[text]:'ver item[1] hoje'",
        "table db_loja.cliente: INSERT: id[integer]:1 tags[text[]]:'{a,b}'",
        'table db_loja.cliente: INSERT: id[integer]:1 "Nome"[text]:\'x\'',
        "table db_loja.cliente: INSERT: obs[text]:'a\nb'",
        "table db_loja.cliente: UPDATE: old-key: id[integer]:1 new-tuple: id[integer]:2",
        "table db_loja.cliente: INSERT: id[integer]:1 id[integer]:7",
        'table db_loja."Cli""ente": DELETE: id[integer]:3',
    ]
    expected = [
        ({"id": "1", "nome": "João Silva"}, None), ({"id": "1", "nome": ""}, None), ({}, None),
        ({"id": "1", "obs": "unchanged-toast-datum"}, None), ({"a": None, "b": "null"}, None),
        ({"nome": "D'Avila"}, None), ({"obs": "ver item[1] hoje"}, None), ({"id": "1", "tags": "{a,b}"}, None),
        ({"id": "1", "Nome": "x"}, None), ({"obs": "a\nb"}, None), ({"id": "2"}, {"id": "1"}),
        ({"id": "7"}, None), ({"id": "3"}, None),
    ]
    rows = [(i + 1, f"0/{i + 1:X}", 9, d) for i, d in enumerate(lines)]
    rows += [(100, "0/100", 9, "table db_loja.cliente: TRUNCATE: (no-flags)"), (101, "0/101", 9, "BEGIN 9"), (102, "0/102", 9, "oops")]
    log = spark.createDataFrame(rows, "seq bigint, lsn string, xid bigint, data string")
    got = {r.seq: (r.cols, r.old_key, r.table_name) for r in ops.decode_changes(log).collect()}
    assert len(got) == len(lines)
    for i, (cols, old) in enumerate(expected):
        assert got[i + 1][0] == cols and got[i + 1][1] == old
    assert got[13][2] == 'Cli"ente'
    assert {(r.seq, r.reason) for r in ops.rejects(log).collect()} == {(100, "truncate"), (102, "unparsed")}


def test_decode_matches_reference(spark, case):
    root, _, _, decoded = case
    got = {r.seq: r for r in cdc.cdc_decode(spark, root).collect()}
    assert set(got) == set(decoded)
    for seq, (line, (schema, table, op, cols, old)) in decoded.items():
        g = got[seq]
        assert (g.lsn, g.xid, g.schema_name, g.table_name, g.op) == (line["lsn"], line["xid"], schema, table, op), seq
        assert g.cols == cols and g.old_key == old, seq


def test_rejects(spark, case):
    root, _, lines, decoded = case
    expected = {
        r["seq"]: ("truncate" if (ref.parse_header(r["data"]) or (0, 0, ""))[2] == "TRUNCATE" else "unparsed")
        for r in lines
        if r["seq"] not in decoded and not ref.MARKER.match(r["data"])
    }
    got = {r.seq: r.reason for r in cdc.cdc_rejects(spark, root).collect()}
    assert got == expected


def test_summaries(spark, case):
    root, rows, lines, decoded = case
    groups = defaultdict(list)
    for seq, (line, (s, t, op, _, _)) in decoded.items():
        groups[(s, t, op)].append((seq, line["xid"]))
    expected = {k: (len(v), len({x for _, x in v}), min(s for s, _ in v), max(s for s, _ in v)) for k, v in groups.items()}
    got = {(r.schema_name, r.table_name, r.op): (r.n_changes, r.n_transactions, r.first_seq, r.last_seq)
           for r in cdc.cdc_change_summary(spark, root).collect()}
    assert got == expected

    tx = defaultdict(list)
    for r in lines:
        tx[r["xid"]].append(r)
    expected_tx = {
        x: (min(r["seq"] for r in v), max(r["seq"] for r in v), len(v), sum(r["seq"] in decoded for r in v),
            any(ref.is_commit(r["data"]) for r in v))
        for x, v in tx.items()
    }
    got_tx = {r.xid: (r.first_seq, r.last_seq, r.n_lines, r.n_changes, r.committed)
              for r in cdc.cdc_transaction_summary(spark, root).collect()}
    assert got_tx == expected_tx

    copies = Counter(r["seq"] for r in rows)
    versions = defaultdict(set)
    for r in rows:
        versions[r["seq"]].add((r["lsn"], r["xid"], r["data"]))
    expected_dup = {s: (c, len(versions[s]) == 1) for s, c in copies.items() if c > 1}
    got_dup = {r.seq: (r.copies, r.identical) for r in cdc.cdc_duplicate_lines(spark, root).collect()}
    assert got_dup == expected_dup


def _customer_changes(decoded):
    return [
        (seq, op, cols, old)
        for seq, (_, (s, t, op, cols, old)) in sorted(decoded.items())
        if s == "db_loja" and t == "cliente"
    ]


def test_latest_change(spark, case):
    root, _, _, decoded = case
    expected, counts = {}, Counter()
    for seq, op, cols, _ in _customer_changes(decoded):
        k = ref.cast(cols.get("cliente_id"), "bigint")
        if k is None:
            continue
        counts[k] += 1
        expected[k] = (op, seq, cols)
    got = {r.cliente_id: (r.op, r.seq, json.loads(r.columns), r.n_changes) for r in cdc.cdc_latest_change(spark, root).collect()}
    assert got == {k: (op, seq, cols, counts[k]) for k, (op, seq, cols) in expected.items()}


@pytest.mark.parametrize("offset,limit", [(None, 1000), (None, 7), (500, 250), (10**12, 1000)])
def test_log_scan(spark, case, offset, limit):
    root, _, lines, _ = case
    expected = [r["seq"] for r in ref.log_batch(lines, offset, limit)]
    got = sorted(r.seq for r in cdc.cdc_log_scan(spark, root, offset, limit).collect())
    assert got == expected


def test_ingest_lands_one_batch(spark, case):
    root, _, lines, decoded = case
    batch = {r["seq"] for r in ref.log_batch(lines, None, 1000)}
    expected = {seq: (op, cols) for seq, op, cols, _ in _customer_changes(decoded) if seq in batch}
    df = cdc.cdc_ingest(spark, root)
    rows = df.collect()
    assert {r.seq: (r.op, json.loads(r.columns)) for r in rows} == expected
    assert {r.capture_ts for r in rows} == {cdc.REPORT_RUN_TS}


def test_backfill_covers_log_once(spark, case):
    root, _, lines, decoded = case
    expected_batch, offset, n = {}, None, 0
    while True:
        b = ref.log_batch(lines, offset, 1000)
        if not b:
            break
        n += 1
        for r in b:
            expected_batch[r["seq"]] = n
        offset = b[-1]["seq"]
    expected = {seq: (expected_batch[seq], op, cols) for seq, op, cols, _ in _customer_changes(decoded)}
    rows = cdc.cdc_backfill(spark, root).collect()
    got = {r.seq: (r.batch_no, r.op, json.loads(r.columns)) for r in rows}
    assert len(rows) == len(got)
    assert got == expected
    for r in rows:
        assert r.capture_ts == cdc.REPORT_RUN_TS + dt.timedelta(seconds=r.batch_no - 1)


@pytest.mark.parametrize(("limit", "lines"), [(3, 50), (10, 10), (40, 25), (7, 1000), (1000, 50)])
def test_batches_dealt_out_together_are_those_taken_one_by_one(spark, limit, lines):
    # An invented log with gaps, copies and an unfinished end.
    log = [{"seq": 3 * i + i % 2, "lsn": "0/1", "xid": 1, "data": "COMMIT" if i % 9 == 4 else "BEGIN"} for i in range(200)]
    df = spark.createDataFrame([tuple(r.values()) for r in log + log[20:60]], "seq bigint, lsn string, xid bigint, data string")
    expected, offset = [], None
    while batch := ref.log_batch(log, offset, limit):
        expected.append([r["seq"] for r in batch])
        offset = batch[-1]["seq"]
    got, offset, ends = [], None, ops.seq_range(df)
    while (dealt := ops.next_batches(df, offset, limit, ends, lines)) is not None:
        rows = sorted(dealt.collect())
        got += [[r.seq for r in rows if r.batch == b] for b in range(rows[-1].batch + 1)]
        offset = rows[-1].seq
    assert got == expected


def test_apply_snapshot_matches_replay(spark, case):
    root, _, _, decoded = case
    snap = pq.read_table(f"{root}/loja_cliente.parquet").to_pylist()
    types = {
        "cliente_id": "bigint", "nome": "string", "email": "string", "telefone": "string", "cidade": "string",
        "uf": "string", "saldo": "decimal(12,2)", "ativo": "boolean", "obs": "string", "criado_em": "timestamp",
        "atualizado_em": "timestamp",
    }
    expected = ref.replay({r["cliente_id"]: r for r in snap}, types, _customer_changes(decoded))
    got = {r.cliente_id: r.asDict() for r in cdc.cdc_apply_snapshot(spark, root).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        assert got[k] == row, k


def test_decoding_steps_agree_with_reference(spark, case):
    root, _, _, decoded = case
    header = {r.seq: (r.schema_name, r.table_name, r.op) for r in cdc.cdc_decode_header(spark, root).collect()}
    assert header == {seq: d[:3] for seq, (_, d) in decoded.items()}
    columns = {r.seq: (r.cols, r.old_key) for r in cdc.cdc_decode_columns(spark, root).collect()}
    assert columns == {seq: (d[3], d[4]) for seq, (_, d) in decoded.items()}
    customer = {seq for seq, (_, d) in decoded.items() if d[0] == "db_loja" and d[1] == "cliente"}
    assert {r.seq for r in cdc.cdc_filter_table(spark, root).collect()} == customer
    env = cdc.cdc_envelope(spark, root).collect()
    assert {r.seq: json.loads(r.columns) for r in env} == {seq: decoded[seq][1][3] for seq in customer}
    assert {r.capture_ts for r in env} == {cdc.REPORT_RUN_TS}


def test_log_batch_with_heavy_copies(spark):
    # An invented log where one line was landed 500 times: the batch must still
    # take the first distinct lines in seq order.
    rows = [(s, f"0/{s:X}", s // 3, "COMMIT" if s % 3 == 0 else "BEGIN" if s % 3 == 1 else "x") for s in range(1, 61)]
    rows += [(5, "0/5", 1, "x")] * 500
    log = spark.createDataFrame(rows, "seq bigint, lsn string, xid bigint, data string")
    from lakeingest.operators import cdc as ops

    lines = [{"seq": s, "data": d} for s, _, _, d in rows]
    for offset, limit in ((None, 10), (None, 7), (4, 9), (40, 50)):
        expected = [r["seq"] for r in ref.log_batch(ref.distinct_lines(lines), offset, limit)]
        assert sorted(r.seq for r in ops.log_batch(log, offset, limit).collect()) == expected


def test_log_batch_with_gaps_and_wide_ranges(spark):
    # An invented log of 9,000 lines with gaps between, and one very wide gap, so that ends are found over several ranges.
    from lakeingest.operators import cdc as ops

    seqs = [s * 7 + s % 5 for s in range(6000)] + [10_000_000 + 3 * s for s in range(3000)]
    lines = [{"seq": s, "data": f"COMMIT {i}" if i % 4 == 3 else f"BEGIN {i}"} for i, s in enumerate(seqs)]
    log = spark.createDataFrame([(r["seq"], "0/1", 1, r["data"]) for r in lines], "seq bigint, lsn string, xid bigint, data string")
    ends = ops.seq_range(log)
    for offset, limit in ((None, 5001), (20_000, 4000), (41_000, 2500), (10_000_500, 5000), (seqs[-1], 3)):
        expected = [r["seq"] for r in ref.log_batch(lines, offset, limit)]
        assert sorted(r.seq for r in ops.log_batch(log, offset, limit, ends).collect()) == expected


def test_quoted_names_may_hold_brackets(spark):
    # Invented line with a quoted column name containing "]:" and "[".
    line = 'table s.t: INSERT: "we]:ird[x"[text]:\'v]:1\' id[int]:2'
    log = spark.createDataFrame([(1, "0/1", 1, line)], "seq bigint, lsn string, xid bigint, data string")
    from lakeingest.operators import cdc as ops

    (row,) = ops.decode_changes(log).collect()
    assert row.cols == {"we]:ird[x": "v]:1", "id": "2"} == ref.decode(line)[3]


def test_line_break_after_a_marker_is_a_reject(spark):
    lines = spark.createDataFrame([(1, "0/1", 1, "COMMIT\n"), (2, "0/2", 1, "COMMIT 7")], "seq bigint, lsn string, xid bigint, data string")
    assert [r.seq for r in ops.rejects(lines).collect()] == [1]
