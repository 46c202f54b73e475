"""Readers and writers for Parquet tables, SQL databases, CSV files and job folders."""
