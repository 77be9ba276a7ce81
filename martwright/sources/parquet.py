"""Parquet write options shared by all stored and intermediate tables."""

from pyspark.sql import DataFrame, DataFrameWriter

# Parquet v2 pages delta-encode integers, so a sorted ID takes a few bits instead of several bytes.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_WRITE_OPTIONS)
