"""Row versions against a replay of the changes one by one."""

from __future__ import annotations

import random
from lakeingest.plans import cdc
from tests import cdc_bruteforce as ref

TYPES = {"id": "bigint", "a": "string", "b": "bigint"}


def replayed(snapshot, types, changes, key):
    """``{(key, from_seq): (to_seq, row)}`` by applying each change to the whole table."""
    table = {k: dict(v) for k, v in snapshot.items()}
    open_, out = {k: None for k in table}, {}
    for change in changes:
        after = ref.replay(table, types, [change], key)
        for k in table.keys() | after.keys():
            if table.get(k) != after.get(k):
                if k in table:
                    out[k, open_.pop(k)] = (change[0], table[k])
                if k in after:
                    open_[k] = change[0]
        table = after
    return out | {(k, since): (None, table[k]) for k, since in open_.items()}


def by_version(rows, key):
    found = [r.asDict() for r in rows]
    out = {(r[key], r.pop("from_seq")): (r.pop("to_seq"), r) for r in found}
    assert len(out) == len(found)
    return out


def test_standing_versions_are_the_current_table(spark, sf0001, odd):
    for root in (sf0001, odd):
        versions = cdc.cdc_customer_history(spark, root)
        now = cdc.cdc_apply_snapshot(spark, root)
        standing = versions.where("to_seq IS NULL").select(*now.columns)
        assert standing.exceptAll(now).isEmpty() and now.exceptAll(standing).isEmpty()
