"""Keyed counts stores: a versioned Parquet table and a JDBC upsert writer."""

__all__ = []
