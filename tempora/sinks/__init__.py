"""Sinks: keyed Parquet table with upserts, JDBC append and upsert."""
