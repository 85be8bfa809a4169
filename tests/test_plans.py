"""Physical plans: pushdown and pruning reach the scans, decoding stays on the JVM, no pair explosions."""

from __future__ import annotations

import pytest

from lakeingest.plans import cdc, lake, racing, shop

PURE_REPORTS = [
    (shop, n) for n in (
        "parquet_scan", "select_columns", "filter_equals", "derive_column", "group_mean", "stock_value_by_category",
        "describe_numeric", "describe_numeric_approx", "profile_columns", "check_nulls", "check_unique", "check_rules",
        "check_foreign_key", "clean_columns", "email_duplicates", "deduplicate", "upsert", "normalize_utc",
        "sales_by_month", "sales_by_category", "customer_order_summary", "order_status_funnel",
    )
] + [
    (racing, n) for n in (
        "lap_times", "fastest_laps", "lap_time_stats", "sector_bests", "lap_speed_profile", "stint_summary",
        "pit_stop_summary", "race_results", "positions_gained", "weather_summary", "race_control_flags",
        "team_radio_counts", "telemetry_speed_stats", "telemetry_speed_quantiles", "drs_usage", "latest_position",
        "interval_gaps", "race_meetings", "race_sessions", "driver_roster", "session_leaderboard", "meeting_calendar",
        "api_endpoint_volume", "drop_missing_keys", "stint_lap_pace", "bronze_schema_drift",
    )
] + [(lake, n) for n in ("lake_inventory", "lake_landing_check", "lake_partition_summary", "verify_sizes", "bronze_coverage")] + [
    (cdc, n) for n in ("cdc_decode", "cdc_rejects", "cdc_change_summary", "cdc_latest_change", "cdc_duplicate_lines", "cdc_transaction_summary")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PURE_REPORTS, ids=[n for _, n in PURE_REPORTS])
def test_no_cartesian_or_nested_loop(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_endpoint_filter_and_pruning_reach_scan(spark, sf001):
    plan = _plan(racing.telemetry_speed_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,car_data)]" in plan
    assert "ReadSchema: struct<endpoint:string,param_value:bigint,payload:string>" in plan


def test_projection_prunes_scan(spark, sf001):
    assert "ReadSchema: struct<nome:string>" in _plan(shop.select_columns(spark, sf001))


def test_decoding_runs_without_python(spark, sf001):
    plan = _plan(cdc.cdc_decode(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_log_batch_pushes_seq_range(spark, sf001):
    from lakeingest.operators import cdc as ops
    from lakeingest.sources.tables import read_table

    batch = ops.log_batch(read_table(spark, sf001, "replication_log"), 500, 100)
    assert "GreaterThan(seq,500)" in _plan(batch) and "LessThanOrEqual(seq," in _plan(batch)
