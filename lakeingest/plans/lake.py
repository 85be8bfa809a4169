"""Reports over the object-store listing and the jobs' landing manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeingest.operators import lake
from lakeingest.operators.racing import HIGH_VOLUME_ENDPOINTS, STANDARD_ENDPOINTS
from lakeingest.sources.tables import read_table

LISTING = "lake_objects"
MANIFEST = "landing_manifest"


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stored data objects with bucket, key and size; markers and temporaries left out."""
    return lake.split_bucket(lake.data_objects(read_table(spark, root, LISTING)))


def lake_landing_check(spark: SparkSession, root: str) -> DataFrame:
    """Objects the jobs recorded as written that the listing does not hold."""
    return lake.missing_objects(read_table(spark, root, MANIFEST), read_table(spark, root, LISTING))


def lake_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Objects, partitions, bytes and latest change per dataset."""
    return lake.partition_summary(read_table(spark, root, LISTING))


def verify_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects whose stored size differs from the recorded one."""
    return lake.size_mismatches(read_table(spark, root, MANIFEST), read_table(spark, root, LISTING))


def bronze_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed racing session: datasets present and standard ones missing."""
    return lake.session_coverage(read_table(spark, root, LISTING), STANDARD_ENDPOINTS, HIGH_VOLUME_ENDPOINTS)
