"""Spark-native data-lake ingestion and analytics.

Snapshots database tables over JDBC, decodes logical-replication change logs in
batch or as a stream, crawls a REST API into a Hive-partitioned bronze layer,
lands dated CSV batches, and cleans, profiles, validates and aggregates the
resulting tables. Every job is a DataFrame plan; no table data passes through
the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
