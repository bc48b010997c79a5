"""Readers and writers: Parquet tables, delivered text feeds and text summaries."""
