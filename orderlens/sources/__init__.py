"""Readers and writers: Parquet tables with declared schemas, CSV, JSON reports, JDBC."""
