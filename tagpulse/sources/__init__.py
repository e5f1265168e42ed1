"""Readers and writers: Parquet tables, raw feed payloads, JDBC."""
