"""Readers and writers: Parquet tables, CSV lake batches, JDBC, REST and object listings."""
