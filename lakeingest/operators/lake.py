"""Bookkeeping over object-store listings: inventory, landing checks and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_segment(name: Column) -> Column:
    return F.element_at(F.split(name, "/"), -1)


def data_objects(listing: DataFrame) -> DataFrame:
    """Objects whose last path segment starts with neither ``_`` nor ``.`` (no markers or temporaries)."""
    last = last_segment(F.col("object_name"))
    return listing.filter(~last.startswith("_") & ~last.startswith("."))


def split_bucket(listing: DataFrame) -> DataFrame:
    """``bucket`` (first path segment) and ``object_key`` (the rest) of each object."""
    name = F.col("object_name")
    return listing.select(
        F.substring_index(name, "/", 1).alias("bucket"),
        F.expr("substring(object_name, length(substring_index(object_name, '/', 1)) + 2)").alias("object_key"),
        "size",
    )


def latest_entry(manifest: DataFrame, tie: str) -> DataFrame:
    """One manifest row per object name: the latest ``written_at``; ties broken by ``tie``.

    ``tie`` is ``"min_job"`` or ``"max_size"``. A partial aggregate, so an
    object written many times stays cheap.
    """
    if tie == "min_job":
        # Greatest written_at, then the smallest job text: min_by over (−written_at, job).
        ranked = manifest.select("object_name", "written_at", "size", "job")
        order = F.struct((-F.unix_micros(F.col("written_at").cast("timestamp"))).alias("t"), "job")
        best = F.min_by(F.struct("written_at", "size", "job"), order).alias("b")
        return ranked.groupBy("object_name").agg(best).select("object_name", "b.written_at", "b.size", "b.job")
    best = F.max(F.struct("written_at", "size", "job")).alias("b")
    return manifest.groupBy("object_name").agg(best).select("object_name", "b.written_at", "b.size", "b.job")


def missing_objects(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest names with no object of exactly that name in the listing."""
    latest = latest_entry(manifest, "min_job")
    return latest.join(listing.select("object_name"), "object_name", "left_anti").select(
        "object_name", "job", F.col("written_at").alias("last_written")
    )


def size_mismatches(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed objects whose size differs from the size recorded by the latest manifest entry."""
    latest = latest_entry(manifest, "max_size").select("object_name", F.col("size").alias("manifest_size"))
    listed = listing.select("object_name", F.col("size").alias("listed_size"))
    return latest.join(listed, "object_name").filter(F.col("manifest_size") != F.col("listed_size"))


def partition_summary(listing: DataFrame) -> DataFrame:
    """Objects, partitions, bytes and latest change per dataset prefix."""
    segs = F.split(F.col("object_name"), "/")
    first_part = F.array_position(F.transform(segs, lambda s: s.contains("=")), True)
    n = F.size(segs)
    dataset = F.array_join(F.slice(segs, F.lit(1), F.when(first_part > 0, first_part - 1).otherwise(n)), "/")
    partition = F.array_join(F.filter(segs, lambda s: s.contains("=")), "/")
    return (
        listing.select(dataset.alias("dataset"), partition.alias("partition"), "size", "last_modified")
        .groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.count_distinct("partition").alias("n_partitions"),
            F.sum("size").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


BRONZE_SESSION_OBJECT = r"^pitwall/bronze/year=(\d+)/meeting_key=(\d+)/session_key=(\d+)/dataset_name=([^/]+)/[^/]+$"


def session_coverage(listing: DataFrame, standard: Sequence[str], high_volume: Sequence[str]) -> DataFrame:
    """Per landed session: datasets present, standard ones missing, any high-volume one present."""
    name = F.col("object_name")
    objs = listing.filter(name.rlike(BRONZE_SESSION_OBJECT)).select(
        F.regexp_extract(name, BRONZE_SESSION_OBJECT, 1).try_cast("int").alias("year"),
        F.regexp_extract(name, BRONZE_SESSION_OBJECT, 2).try_cast("bigint").alias("meeting_key"),
        F.regexp_extract(name, BRONZE_SESSION_OBJECT, 3).try_cast("bigint").alias("session_key"),
        F.regexp_extract(name, BRONZE_SESSION_OBJECT, 4).alias("dataset_name"),
    ).filter(F.col("year").isNotNull() & F.col("meeting_key").isNotNull() & F.col("session_key").isNotNull())
    per = objs.distinct().groupBy("year", "meeting_key", "session_key").agg(
        F.count(F.lit(1)).alias("n_datasets"), F.collect_set("dataset_name").alias("__present")
    )
    std = F.array(*[F.lit(e) for e in sorted(standard)])
    return per.select(
        "year", "meeting_key", "session_key", "n_datasets",
        F.array_sort(F.array_except(std, F.col("__present"))).alias("missing"),
        F.arrays_overlap(F.col("__present"), F.array(*[F.lit(e) for e in high_volume])).alias("has_high_volume"),
    )
