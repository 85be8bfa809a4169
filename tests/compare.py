"""Compare a Spark result with a DuckDB statement as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(t, tuple) for t in v):
            return tuple(sorted((k, _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df: DataFrame, digits: int = 9) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x, digits) for x in r))
    return out


def rows_of_duckdb(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x, digits) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df: DataFrame, con, sql: str, digits: int = 9) -> None:
    cols, expected = rows_of_duckdb(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df, digits)
    got_s, exp_s = sorted(got, key=_key), sorted(expected, key=_key)
    if got_s != exp_s:
        missing = [r for r in exp_s if r not in got_s][:5]
        extra = [r for r in got_s if r not in exp_s][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
        )
