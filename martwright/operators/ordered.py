"""Row numbers, running totals, lag and exact quantiles for groups too large for one task.

A window function sorts each group in a single task, or the whole table if it is unpartitioned. These operators
split the rows into evenly sized range partitions, regardless of group boundaries. Each partition uses a regular
window, and state from the preceding partitions is carried over through small per-partition summaries.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from martwright.sources.scratch import materialize

_SLICE, _GROUP = "_slice", "_group"

SortOrder = Sequence[Column | str]


def _range_partition(
    rows: DataFrame, by: Sequence[str], order: SortOrder, numbered: bool = False
) -> DataFrame:
    """Assign range partition ids in sort order. Bounds are sampled, so materializing keeps them stable on retries.

    If `numbered` is set, add `_row`, which increases in sort order within each partition.
    """
    partitioned = rows.repartitionByRange(*by, *order)
    if numbered:
        partitioned = partitioned.sortWithinPartitions(*by, *order).withColumn(
            "_row", monotonically_increasing_id()
        )
    return materialize(
        partitioned.withColumns(
            {_SLICE: spark_partition_id(), _GROUP: struct(*by) if by else lit(0)}
        )
    )


def _sum_preceding_partitions(amount_col: str) -> Column:
    """Sum `amount_col` over a group's preceding partitions, in a summary with one row per group and partition."""
    window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount_col).over(window), lit(0))


def with_position(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Prepend `position`, the 1-based row number in the given order, either globally or within each group."""
    partitioned = _range_partition(rows, by, order, numbered=True)
    offsets = (
        partitioned.groupBy(_GROUP, _SLICE)
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .withColumn("_rows_before", _sum_preceding_partitions("_rows"))
    )
    position = expr("_rows_before + _row - _first_row + 1 AS position")
    return partitioned.join(offsets, [_GROUP, _SLICE]).select(position, *rows.columns)


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's running total, including the current row, as `<name>` and its group total as `<name>_total`.

    Amounts must not be null. Rows that tie in `order` are summed in nondeterministic order.
    """
    partitioned = _range_partition(rows, by, order)
    offsets = (
        partitioned.groupBy(_GROUP, _SLICE)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            _GROUP,
            _SLICE,
            *[
                _sum_preceding_partitions(name).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(Window.partitionBy(_GROUP)).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    window = (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"_before_{name}") + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, [_GROUP, _SLICE])
        .withColumns(running_totals)
        .select(*rows.columns, *amounts, *[f"{name}_total" for name in amounts])
    )


def with_previous_row(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the group's preceding row in ascending order, or null for the group's first row."""
    partitioned = _range_partition(rows, by, order)
    sort_key = [*by, *order]
    row_struct = struct(
        *sort_key, *[name for name in rows.columns if name not in sort_key]
    )
    # Only a partition's first and last groups can cross a partition boundary.
    boundaries = (
        partitioned.groupBy(_SLICE)
        .agg(
            F.min(_GROUP).alias("_first_group"),
            F.max(_GROUP).alias("_last_group"),
            F.max(row_struct).alias("_last"),
        )
        .withColumn(
            _GROUP, explode(array_distinct(array("_first_group", "_last_group")))
        )
    )
    carryover = boundaries.select(
        _GROUP,
        _SLICE,
        lag("_last").over(Window.partitionBy(_GROUP).orderBy(_SLICE)).alias("_lent"),
    )
    previous = coalesce(
        lag(row_struct).over(Window.partitionBy(_GROUP, _SLICE).orderBy(*order)),
        "_lent",
    )
    return partitioned.join(carryover, [_GROUP, _SLICE], "left").select(
        *rows.columns, previous.alias("previous")
    )


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null values at ascending rank ceil(probability * n), with `value_count` and `value_sum`.

    Equal values are counted before the shuffle. Unlike with `percentile`, no task holds all of a group's values.
    """
    counts = (
        rows.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(count("*").alias("_rows"))
    )
    ranked = with_running_totals(counts, [value_col], {"_rank": col("_rows")}, by)

    def quantile(probability: Fraction) -> Column:
        meets_target_rank = (
            col("_rank") * probability.denominator
            >= col("_rank_total") * probability.numerator
        )
        return F.min(when(meets_target_rank, col(value_col)))

    return ranked.groupBy(*by).agg(
        F.sum("_rows").alias("value_count"),
        F.sum(col(value_col) * col("_rows").cast("decimal(19,0)")).alias("value_sum"),
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )
