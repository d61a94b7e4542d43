"""Readers and writers for Parquet tables, SQL databases, incoming text files and CSV exports."""
