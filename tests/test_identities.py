"""Persons behind customer rows, and differences between two versions of a table."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from lakeingest.operators.clean import same_entity
from lakeingest.operators.reconcile import difference_counts, differences
from lakeingest.plans import cdc, shop


def test_chains_and_common_values(spark):
    rows = [(i, [("email", f"e{i // 2}"), ("phone", f"p{(i + 1) // 2}")]) for i in range(100, 300)]  # each shares one value with the next
    rows += [(i, [("email", "common"), ("phone", None)]) for i in range(1000, 3000)] + [(5, [("email", None), ("phone", None)]), (6, [("email", "p60")])]
    got = same_entity(spark.createDataFrame(rows, "id long, shared array<struct<kind:string,value:string>>"), "id", "shared").collect()
    want = [(i, 100, 200) for i in range(100, 300)] + [(i, 1000, 2000) for i in range(1000, 3000)] + [(5, 5, 1), (6, 6, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_customer_identities_equal_joining_one_by_one(spark, sf001, odd):
    for root in (sf001, odd):
        person, holder = {}, {}

        def find(i):
            while person[i] != i:
                i = person[i]
            return i

        customers = pq.read_table(f"{root}/loja_cliente.parquet", columns=["cliente_id", "email", "telefone"]).to_pylist()
        for c in customers:
            i = c["cliente_id"]
            person.setdefault(i, i)
            phone = re.sub("[^0-9]", "", c["telefone"] or "")
            phone = phone[2:] if len(phone) > 11 and phone.startswith("55") else phone
            for value in (("email", (c["email"] or "").strip().lower()), ("phone", phone)):
                if value[1]:
                    a, b = find(i), find(holder.setdefault(value, i))
                    person[max(a, b)] = min(a, b)
        people = [find(c["cliente_id"]) for c in customers]
        want = [(c["cliente_id"], p, people.count(p)) for c, p in zip(customers, people)]
        assert sorted(map(tuple, shop.customer_identities(spark, root).collect())) == sorted(want)


def test_reconciling_customers(spark, sf0001, odd):
    for root in (sf0001, odd):
        applied = {r.cliente_id: r.asDict() for r in cdc.cdc_apply_snapshot(spark, root).collect()}
        later = {r["cliente_id"]: r for r in pq.read_table(f"{root}/loja_cliente_posterior.parquet").to_pylist()}
        both = applied.keys() & later.keys()
        unlike = {k: {c for c in later[k] if applied[k][c] != later[k][c]} for k in both}
        want = [
            (c, len(both), sum(c in u for u in unlike.values()), sum(map(bool, unlike.values())), len(applied.keys() - both), len(later.keys() - both))
            for c in next(iter(later.values()))
        ]
        assert sorted(map(tuple, cdc.cdc_snapshot_reconcile(spark, root).collect())) == sorted(want)


def test_every_difference_is_listed_with_both_values(spark):
    one = spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, "c", 3)], "id long, t string, n int")
    other = spark.createDataFrame([(1, "a ", 0), (2, "b", 2), (4, "", None)], "id long, t string, n int")
    found = {r.id: [tuple(d) for d in r.differing] for r in differences(one, other, "id").collect()}
    assert found == {1: [("t", "a", "a "), ("n", None, "0")], 2: [], 3: [("id", "3", None), ("t", "c", None), ("n", "3", None)], 4: [("id", None, "4"), ("t", None, "")]}
    same = difference_counts(differences(one, one, "id"), one.columns).collect()
    assert [tuple(r) for r in same] == [(c, 3, 0, 0, 0, 0) for c in ("id", "t", "n")]
