"""Structured Streaming jobs over the replication log delivered as files."""
