"""Skew-tolerant joins that split hot keys across tasks.

These joins never force a broadcast. Spark broadcasts a side only if its size is under the session's threshold;
otherwise both sides are shuffled, and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from martwright.session import enable_skew_splitting


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that is already
    partitioned by the join key, such as a per-product total, is not reshuffled, which silently disables
    splitting. Wrapping the key in `greatest(key, key)` preserves its value and hides that partitioning.
    """
    enable_skew_splitting(left.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: greatest(key, key) for key in join_keys}
    return left.withColumns(wrapped_keys).join(
        right.withColumns(wrapped_keys), join_keys, how
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, as_of_col: str, valid_from_col: str
) -> DataFrame:
    """Left join each fact to its key's latest version on or before `as_of_col`, with nulls if there is none.

    `versions` must have one row per key and `valid_from_col` date, with all keys sharing a small set of dates, such
    as full extract dates. Each fact is mapped to the latest of these on or before its own date, giving an equi-join
    that distributes a hot key across dates. A version is replicated only for dates on which its key has no row.
    """
    epoch_days = sorted(
        row[0]
        for row in versions.select(unix_date(valid_from_col))
        .dropna()
        .distinct()
        .collect()
    )
    next_period = lead("_period", 1, len(epoch_days) + 1).over(
        Window.partitionBy(key).orderBy("_period")
    )
    version_periods = (
        versions.filter(isnotnull(valid_from_col))
        .withColumn("_period", _count_days_on_or_before(epoch_days, valid_from_col))
        .withColumn("_period", sequence("_period", next_period - 1))
        .withColumn("_period", explode("_period"))
    )
    fact_periods = facts.withColumn(
        "_period", _count_days_on_or_before(epoch_days, as_of_col)
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast these rows.
    return skew_join(
        fact_periods, version_periods.hint("merge"), [key, "_period"], "left"
    ).drop("_period")


def _count_days_on_or_before(epoch_days: Sequence[int], date_col: str) -> Column:
    """Count the sorted `epoch_days` on or before `date_col` using binary search. A null date gives 0."""
    days_array = from_json(lit(str(list(epoch_days))), "array<int>")
    steps = lit([1 << bit for bit in range(len(epoch_days).bit_length(), -1, -1)])

    def search_step(acc: Column, step: Column) -> Column:
        return acc + when(
            get(days_array, acc + step - 1) <= unix_date(date_col), step
        ).otherwise(0)

    return aggregate(steps, lit(0), search_step)
