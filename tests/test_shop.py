"""Shop reports and checks compared with their DuckDB definitions."""

from __future__ import annotations

import pytest

from lakeingest.plans import reference_sql, shop
from tests.compare import assert_same, duckdb_for

REPORTS = [
    "parquet_scan", "select_columns", "filter_equals", "derive_column", "group_mean",
    "stock_value_by_category", "describe_numeric", "profile_columns", "check_nulls",
    "check_unique", "check_rules", "check_foreign_key", "check_schema", "clean_columns",
    "email_duplicates", "normalize_utc", "sales_by_month", "sales_by_category",
    "customer_order_summary", "order_status_funnel",
]


def test_deduplicate_keeps_latest(spark, sf001):
    """Ties on both ordering columns may keep any row, so compare the ordering columns only."""
    con = duckdb_for(sf001)
    df = shop.deduplicate(spark, sf001).select("cliente_id", "lote_em", "atualizado_em")
    sql = "SELECT cliente_id, lote_em, atualizado_em FROM (" + reference_sql("deduplicate") + ")"
    assert_same(df, con, sql)


def test_describe_approx_within_rank_error(spark, sf001):
    con = duckdb_for(sf001)
    got = {r["column_name"]: r for r in shop.describe_numeric_approx(spark, sf001).collect()}
    for col in ("quantidade", "valor_total"):
        values = sorted(v for (v,) in con.execute(f"SELECT CAST({col} AS DOUBLE) FROM loja_pedido WHERE {col} IS NOT NULL").fetchall())
        n = len(values)
        assert got[col]["count"] == n
        for p, q in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i for i, v in enumerate(values) if v == got[col][q]]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n


def test_filter_reaches_scan(spark, sf001):
    plan = shop.filter_equals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(categoria), EqualTo(categoria," in plan


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_upsert_matches_sql_outside_ties(spark, root_name):
    """Staging rows that tie on both ordering columns may resolve either way; check the rest exactly."""
    from tests.conftest import data_root

    root = f"{data_root()}/{root_name}"
    con = duckdb_for(root)
    tied = [k for (k,) in con.execute(
        "SELECT cliente_id FROM (SELECT *, rank() OVER (PARTITION BY cliente_id ORDER BY lote_em DESC, "
        "atualizado_em DESC NULLS LAST) AS r FROM (SELECT DISTINCT * FROM loja_cliente_lote)) WHERE r = 1 "
        "GROUP BY cliente_id HAVING count(*) > 1"
    ).fetchall()]
    outside = f"cliente_id NOT IN ({', '.join(str(k) for k in tied)})" if tied else "TRUE"
    df = shop.upsert(spark, root)
    assert df.count() == df.select("cliente_id").distinct().count()
    from pyspark.sql import functions as F

    exact = df.filter(~F.col("cliente_id").isin(tied)) if tied else df
    assert_same(exact, con, f"SELECT * FROM ({reference_sql('upsert')}) WHERE {outside}")
    loose = df.select("cliente_id", "atualizado_em")
    assert_same(loose, con, f"SELECT cliente_id, atualizado_em FROM ({reference_sql('upsert')})")
