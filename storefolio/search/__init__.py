"""Batch search over a Parquet-backed index, using the same query plan regardless of the number of requests."""
