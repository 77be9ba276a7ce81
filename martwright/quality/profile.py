"""Exact statistics for every column of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when
from pyspark.sql.types import NumericType, StringType, StructField

from martwright.functions.money import sum_or_zero
from martwright.functions.text import trim_spaces
from martwright.operators.unions import union_with_label


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, numeric range, max string length and padded string count.

    Each column is scanned separately and aggregated to value frequencies first. Computing several exact distinct
    counts in one aggregation would instead expand every full row once per column.
    """
    return union_with_label(
        "column_name", {field.name: _profile_column(df, field) for field in df.schema}
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = col(field.name)
    frequency = col("count")
    is_string = isinstance(field.dataType, StringType)
    is_numeric_measure = isinstance(
        field.dataType, NumericType
    ) and not field.name.endswith("_id")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, frequency))

    null = lit(None)
    min_value, max_value = (
        (F.min(value), F.max(value)) if is_numeric_measure else (null, null)
    )
    max_length, padded_count = (
        (F.max(length(value)), count_rows_where(value != trim_spaces(value)))
        if is_string
        else (null, null)
    )
    return (
        df.groupBy(value)
        .count()
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            min_value.cast("decimal(12,2)").alias("min_value"),
            max_value.cast("decimal(12,2)").alias("max_value"),
            max_length.cast("int").alias("max_length"),
            padded_count.cast("bigint").alias("padded_count"),
        )
    )
