"""Cleaning, de-duplication, merging and time-zone normalisation of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeingest.functions.text import clean_text
from lakeingest.functions.time import wall_clock_to_utc
from lakeingest.operators.components import connected_components
from lakeingest.session import Scratch


def clean_columns(df: DataFrame, text: Mapping[str, str | None], casts: Mapping[str, str] | None = None) -> DataFrame:
    """Strip and normalise text columns, then ``try_cast`` any listed columns.

    ``text`` maps a column to ``None``, ``"lower"`` or ``"upper"``. Stripping
    removes leading and trailing white space (including tabs and line
    breaks); an empty result becomes NULL. The transformation is idempotent.
    A value that does not cast becomes NULL instead of failing the job.
    """
    out = df.withColumns({c: clean_text(F.col(c), case) for c, case in text.items()})
    if casts:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (NULL lowest).

    Implemented as ``max`` over a struct led by the ordering columns, which
    Spark aggregates partially on each partition before the shuffle. A hot key
    therefore costs one small buffer per partition instead of a window sort
    of all its rows in one task. Exact copies are interchangeable; among
    different rows that tie on ``order`` the greatest row wins.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])


def upsert(target: DataFrame, staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge: target rows whose key is absent from staging, plus every staging row.

    Staging must already hold one row per key. Applying the same staging
    batch twice gives the same table.
    """
    staged = staging.select(*target.columns)
    kept = target.join(staged.select(*keys), list(keys), "left_anti")
    return kept.unionByName(staged)


def to_utc(df: DataFrame, column: str, source_zone: str, alias: str) -> DataFrame:
    """Add ``alias``: the naive UTC wall-clock time of ``column`` read in ``source_zone``."""
    return df.withColumn(alias, wall_clock_to_utc(F.col(column), source_zone))


def month_text(c: Column) -> Column:
    """Calendar month of a timestamp as ``YYYY-MM``."""
    return F.date_format(c, "yyyy-MM")


def same_entity(rows: DataFrame, key: str, shared: str) -> DataFrame:
    """Group rows that share a value, directly or over any number of other rows: ``key``, ``entity`` and ``n_rows``.

    ``key`` is a whole number, once per row; ``shared`` an array of ``(kind, value)``, of which nulls link nobody. An entity is named by its
    smallest key. Each value links its rows to one of them only, so a value may be shared by any number of rows.
    """
    scratch = Scratch(rows.sparkSession, "same-entity")
    values = rows.select(key, F.explode(shared).alias("v")).where("v.value IS NOT NULL")
    first = values.groupBy("v").agg(F.min(key).alias("b"), F.max(key).alias("last")).where("b < last").select("v", "b")
    groups = connected_components(values.join(first, "v").select(F.col(key).alias("a"), "b"), scratch)
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    found = groups.join(sizes, "component").select(F.col("node").alias(key), "component", "n")
    return rows.select(key).join(found, key, "left").select(
        key, F.coalesce("component", key).alias("entity"), F.coalesce("n", F.lit(1)).cast("long").alias("n_rows")
    )
