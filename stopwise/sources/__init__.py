"""Readers and writers: Parquet tables, tab-separated files, graph stores and JDBC."""
