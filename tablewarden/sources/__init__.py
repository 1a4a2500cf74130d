"""Readers and writers for Parquet tables and streams, CSV exports, relational databases and keyed tables."""
