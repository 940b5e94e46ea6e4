"""Readers and writers for text folders, Parquet tables and tables maintained by upserts."""
