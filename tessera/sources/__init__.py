"""Readers and writers: Parquet tables, text, JSON, CSV, SequenceFiles, JDBC and the catalog."""
