"""Readers and writers: Parquet tables, landed feed files, text sinks."""
