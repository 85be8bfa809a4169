"""Profiling and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _present(df: DataFrame, name: str) -> Column:
    """The column as double with NULL and NaN both treated as missing."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def group_mean(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per ``key``; NaN counts as missing, a NULL key is its own group.

    Runs as a partial (map-side) and a final hash aggregate, so a hot key never
    concentrates raw rows in one task.
    """
    return df.groupBy(key).agg(F.avg(_present(df, value)).alias(alias))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], buckets: int = 1000) -> dict[str, list[float | None]]:
    """Exact quantiles (linear interpolation at ``p × (n − 1)``) of each column, computed distributedly.

    NULL and NaN are ignored. Values are first reduced to distinct values
    with counts; a sketch splits each column's values into about ``buckets``
    ranges; per-range counts (at most ``buckets`` rows per column) locate
    the ranges holding the needed ranks, and only those ranges are sorted.
    No task or driver ever holds all values of a column.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), _present(df, c).alias("x")) for c in columns])).alias("e"))
    counts = long.select("e.c", "e.x").filter(F.col("x").isNotNull()).groupBy("c", "x").agg(F.count(F.lit(1)).alias("n"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = {r.c: sorted(set(r.q or [])) for r in counts.groupBy("c").agg(
        F.percentile_approx("x", fractions, 10 * buckets).alias("q")).collect()}
    cut_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in cuts.get(c, [])]).cast("array<double>"))])
    bucketed = counts.withColumn("b", F.size(F.filter(F.element_at(cut_map, F.col("c")), lambda t: t < F.col("x"))))
    totals = {(r.c, r.b): r.n for r in bucketed.groupBy("c", "b").agg(F.sum("n").alias("n")).collect()}
    out: dict[str, list[float | None]] = {}
    wanted: dict[tuple[str, int], set[int]] = {}
    plan: dict[str, list[tuple[int, int, float]]] = {}
    for c in columns:
        per = sorted((b, n) for (cc, b), n in totals.items() if cc == c)
        total = sum(n for _, n in per)
        if total == 0:
            out[c] = [None] * len(probs)
            continue
        starts, acc = {}, 0
        for b, n in per:
            starts[b] = acc
            acc += n
        plan[c] = []
        for p in probs:
            pos = p * (total - 1)
            lo, hi = int(pos // 1), int(-(-pos // 1))
            plan[c].append((lo, hi, pos - lo))
            for r in (lo, hi):
                b = max(b for b, _ in per if starts[b] <= r)
                wanted.setdefault((c, b), set()).add(r - starts[b])
    values: dict[tuple[str, int], float] = {}
    if wanted:
        keys = F.struct(F.col("c"), F.col("b"))
        chosen = bucketed.filter(keys.isin(*[F.struct(F.lit(c).alias("c"), F.lit(b).alias("b")) for c, b in wanted]))
        w = Window.partitionBy("c", "b").orderBy("x")
        ranked = chosen.withColumn("end", F.sum("n").over(w)).withColumn("start", F.col("end") - F.col("n"))
        need = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(b).alias("b"), F.lit(r).alias("r")) for (c, b), rs in wanted.items() for r in rs])
        hits = ranked.select("c", "b", "x", "start", "end", F.explode(need).alias("q")).filter(
            (F.col("q.c") == F.col("c")) & (F.col("q.b") == F.col("b")) & (F.col("start") <= F.col("q.r")) & (F.col("q.r") < F.col("end"))
        )
        for r in hits.select("c", "b", "x", F.col("q.r").alias("r")).collect():
            values[(r.c, r.b, r.r)] = r.x
    for c, entries in plan.items():
        per_b = sorted(b for (cc, b) in totals if cc == c)
        starts, acc = {}, 0
        for b in per_b:
            starts[b] = acc
            acc += totals[(c, b)]
        def at(r):
            b = max(b for b in per_b if starts[b] <= r)
            return values[(c, b, r - starts[b])]
        out[c] = [at(lo) + (at(hi) - at(lo)) * frac for lo, hi, frac in entries]
    return out


def describe(df: DataFrame, columns: Sequence[str] | None = None, approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75 and max for each numeric column.

    Quartiles interpolate linearly at position ``p × (count − 1)``, computed
    exactly by :func:`exact_quantiles` (distributed; a few small jobs run
    when this is called). With ``approx_accuracy`` they come from
    ``percentile_approx`` instead, a mergeable sketch whose rank error is at
    most ``count / approx_accuracy``, in the same single pass as the other
    statistics.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    exact = exact_quantiles(df, cols, QUARTILES) if approx_accuracy is None else {}
    aggs = []
    for i, name in enumerate(cols):
        v = _present(df, name)
        if approx_accuracy is None:
            q = F.array(*[F.lit(x).cast("double") for x in exact[name]])
        else:
            q = F.percentile_approx(v, list(QUARTILES), approx_accuracy)
        aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                q.alias("q"),
                F.max(v).alias("max"),
            ).alias(f"s{i}")
        )
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(cols))])).alias("s"))
    return long.select(
        "s.column_name",
        F.col("s.count").cast("bigint").alias("count"),
        F.col("s.mean").alias("mean"),
        F.col("s.std").alias("std"),
        F.col("s.min").alias("min"),
        F.col("s.q")[0].cast("double").alias("q25"),
        F.col("s.q")[1].cast("double").alias("q50"),
        F.col("s.q")[2].cast("double").alias("q75"),
        F.col("s.max").alias("max"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Row count, and each column's Spark type and non-NULL count, in one pass."""
    aggs = [F.count(F.col(f"`{name}`")).alias(f"n{i}") for i, (name, _) in enumerate(df.dtypes)]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    entries = [
        F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), F.col(f"n{i}").alias("non_null"))
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e"), "n_rows").select(
        "e.column_name", "e.data_type", "e.non_null", "n_rows"
    )
