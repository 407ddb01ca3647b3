"""Readers and writers of the store: input tables, raw CSV, curated Parquet."""
