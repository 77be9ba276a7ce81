"""Month-over-month distribution drift in order lines, which count and range checks do not detect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.money import sum_or_zero
from martwright.operators.joins import skew_join
from martwright.operators.ordered import with_running_totals
from martwright.sources.scratch import materialize

NUMERIC_COLUMNS = ("quantity", "unit_price")
CATEGORICAL_COLUMNS = ("status", "country", "category", "product_id")

_GROUP_KEYS = ["order_month", "column_name"]
_CELL_SCHEMA = "struct<column_name: string, number: decimal(22,2), label: string>"


def compute_monthly_drift(
    lines: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_COLUMNS,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Return each column's distribution `distance` (0 to 1) between consecutive months that both have order lines.

    Numeric columns use the Kolmogorov-Smirnov statistic, the maximum difference between the two empirical CDFs.
    Categorical columns use total variation distance, the fraction of lines that would have to change category.
    Nulls are excluded, and the distance is null if either month has only nulls. Value counts are pre-aggregated
    before the first shuffle.
    """
    frequencies = materialize(
        _compare_monthly_frequencies(lines, numeric_cols, categorical_cols)
    )
    has_value = isnotnull("number") | isnotnull("label")
    sample_sizes = (
        frequencies.groupBy(_GROUP_KEYS)
        .agg(
            sum_or_zero(when(has_value, col("now"))).alias("value_count"),
            sum_or_zero(when(has_value, col("before"))).alias("previous_count"),
            (least(F.sum("now"), F.sum("before")) > 0).alias("both_have_lines"),
        )
        .filter("both_have_lines")
        .drop("both_have_lines")
    )
    cumulative_cols = {"up_to_now": col("now"), "up_to_before": col("before")}
    numeric_df = with_running_totals(
        frequencies.filter("number IS NOT NULL"),
        ["number"],
        cumulative_cols,
        by=_GROUP_KEYS,
    )
    categorical_df = frequencies.filter("label IS NOT NULL").select(
        *_GROUP_KEYS, "now", "before"
    )
    # Add a zero-count row per group to keep all-null columns in the result without affecting any distance.
    combined_df = categorical_df.union(
        numeric_df.select(*_GROUP_KEYS, *cumulative_cols)
    ).union(sample_sizes.select(*_GROUP_KEYS, lit(0), lit(0)))

    abs_diff = F.abs(
        try_divide("now", "value_count") - try_divide("before", "previous_count")
    )
    distance = when(col("column_name").isin(*numeric_cols), F.max(abs_diff)).otherwise(
        F.sum(abs_diff) / 2
    )
    return (
        skew_join(combined_df, sample_sizes, _GROUP_KEYS)
        .groupBy(sample_sizes.columns)
        .agg(distance.alias("distance"))
    )


def _compare_monthly_frequencies(
    lines: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Count order lines per column value for each month (`now`) and its previous month (`before`)."""

    def to_cell_struct(name: str) -> Column:
        number, label = (
            (col(name), lit(None)) if name in numeric_cols else (lit(None), col(name))
        )
        return struct(lit(name), number, label).cast(_CELL_SCHEMA)

    return (
        lines.filter("order_date IS NOT NULL")
        .select(
            month_start("order_date").alias("month"),
            inline(array(*map(to_cell_struct, [*numeric_cols, *categorical_cols]))),
        )
        .groupBy("month", "column_name", "number", "label")
        .count()
        .selectExpr(
            "*",
            "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (order_month, now, before)",
        )
        .groupBy(*_GROUP_KEYS, "number", "label")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
