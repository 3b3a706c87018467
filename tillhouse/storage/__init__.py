"""Parquet table storage with atomic commits per run."""
