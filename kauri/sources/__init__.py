"""Readers and writers: Parquet table folders and archives, CSV files and JDBC tables."""
