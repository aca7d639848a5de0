"""Readers: Parquet and CSV files, external tables, monthly trip files,
landed feed pages, seed lookups and message topics."""
