"""Lake listing reports compared with their DuckDB definitions."""

from __future__ import annotations

import pytest

from lakeingest.plans import lake, reference_sql
from tests.compare import assert_same, duckdb_for
from tests.conftest import data_root

REPORTS = ["lake_inventory", "lake_landing_check", "lake_partition_summary", "verify_sizes", "bronze_coverage"]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, root_name, name):
    root = f"{data_root()}/{root_name}"
    assert_same(getattr(lake, name)(spark, root), duckdb_for(root), reference_sql(name))
