"""Readers and writers for Parquet directories, CSV files, relational databases and the warehouse."""
