"""Comparing two versions of a keyed table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(one: DataFrame, other: DataFrame, key: str, names: tuple[str, str] = ("one", "other")) -> DataFrame:
    """One row per key of either table: ``in_<one>``, ``in_<other>`` and, for keys in both, ``differing(column_name, <one>, <other>)``.

    Both tables have the columns of ``one`` and each key once. Null equals only null; values are given as text. Rows that lie in both tables
    without a difference have an empty list, and for rows missing on one side it lists the other side's values.
    """
    columns = one.columns
    sides = [df.select(F.col(key).alias("key"), F.struct(*columns).alias(side)) for df, side in zip((one, other), "ab")]
    unlike = [
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"a.{c}").cast("string").alias(names[0]), F.col(f"b.{c}").cast("string").alias(names[1])
        )) for c in columns
    ]
    return sides[0].join(sides[1], "key", "full_outer").select(
        F.col("key").alias(key), F.col("a").isNotNull().alias(f"in_{names[0]}"), F.col("b").isNotNull().alias(f"in_{names[1]}"),
        F.array_compact(F.array(*unlike)).alias("differing"),
    )


def difference_counts(found: DataFrame, columns: list[str], names: tuple[str, str] = ("one", "other")) -> DataFrame:
    """How many keys of :func:`differences` differ in each of ``columns``, in any of them, or are missing on one side."""
    one, other = (F.col(f"in_{n}") for n in names)
    counted = found.agg(
        F.count_if(one & other).alias("n_compared"),
        *(F.count_if(one & other & F.array_contains("differing.column_name", c)).alias(f"n_{i}") for i, c in enumerate(columns)),
        F.count_if(one & other & (F.size("differing") > 0)).alias("n_rows_differing"),
        F.count_if(one & ~other).alias(f"n_only_{names[0]}"), F.count_if(other & ~one).alias(f"n_only_{names[1]}"),
    )
    by_column = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n_differing")) for i, c in enumerate(columns))))
    return counted.withColumn("c", by_column).select(
        "c.column_name", "n_compared", "c.n_differing", "n_rows_differing", f"n_only_{names[0]}", f"n_only_{names[1]}"
    )
