"""Readers and writers for Parquet tables, CSV, daily snapshots, databases and HTTP."""
