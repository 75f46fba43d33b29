"""Readers and writers: Parquet tables, the exported punch CSV and the staged punches."""
