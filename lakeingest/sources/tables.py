"""Reading the input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared Parquet types.

    Projections and filters applied later are pushed into the Parquet scan by
    Catalyst, so callers never need to pre-select columns here.
    """
    return spark.read.parquet(table_path(root, name))
