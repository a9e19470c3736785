"""Readers and writers: Parquet tables, CSV text lines and table sinks."""
