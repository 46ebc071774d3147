"""Readers and writers: Parquet tables, CSV files, topics, folders, landing tables."""
