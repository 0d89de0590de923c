"""Temporal enrichment on Spark: versioned tables, as-of joins, upserts and streaming pricing."""
