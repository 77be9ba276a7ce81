"""Cleaning steps applied to every source before it is written to the landing layer."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from martwright.functions.text import BYTE_ORDER_MARK
from martwright.schemas import DATABASE_ENTITIES, FILE_ENTITIES, Tables

# Approximate row count at which a key is considered hot, and the sampling fraction used to detect hot keys.
CROWDED_ROWS, _PROBED_SHARE = 50_000, 0.001


class HeaderError(ValueError):
    """Raised when a source's column names cannot be loaded as they are."""


def normalize_column_names(names: Sequence[str]) -> list[str]:
    """Strip and lowercase column names, raising `HeaderError` if the normalized names collide."""
    normalized = [name.removeprefix(BYTE_ORDER_MARK).strip().lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise HeaderError(
            f"Column names collide once stripped and lower-cased: {', '.join(duplicates)}"
        )
    return normalized


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*normalize_column_names(df.columns))


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return distinct rows (nulls compare equal) with their counts. Duplicates are combined before the shuffle."""
    return df.groupBy(*[f"`{column}`" for column in df.columns]).agg(
        F.count("*").alias(count_col)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of `key` that occur in more than one row.

    The keys are produced by an aggregate expression, so joining back to `df` pushes no filter below the
    aggregation. Both sides of that join can then reuse a single computation of `df`.
    """
    duplicate_key = when(F.count("*") > 1, col(key)).alias("_repeated")
    return df.groupBy(key).agg(duplicate_key).select("_repeated").dropna().toDF(key)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    sample_counts = df.select(key).sample(_PROBED_SHARE, seed=0).groupBy(key).count()
    return sample_counts.filter(col("count") >= CROWDED_ROWS * _PROBED_SHARE).select(
        key
    )


def deduplicate_and_flag_conflicts(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Deduplicate rows and add `flag_col`, which is true if another distinct row has the same non-null `key`.

    Both steps share one shuffle by key. Rows with a hot or null key are salted with a row hash, and their conflicts
    are detected by aggregation. Sampling for hot keys therefore affects only partitioning, never the result.
    """
    key_col = col(key)
    row_struct = struct(*[f"`{name}`" for name in df.columns])
    hot_keys = [row[0] for row in _find_hot_keys(df, key).collect()]
    non_null_hot_keys = [value for value in hot_keys if value is not None]
    conflicts = (
        df.filter(key_col.isin(non_null_hot_keys))
        .groupBy(key)
        .agg(F.min(row_struct) != F.max(row_struct))
    )
    conflicting_keys = (
        [value for value, differs in conflicts.collect() if differs]
        if non_null_hot_keys
        else []
    )
    needs_salt = key_col.isNull() | key_col.isin(non_null_hot_keys)
    # Deduplicate hot-key rows first, since identical rows get the same salt and would all go to one task.
    if hot_keys:
        df = df.filter(~needs_salt).union(df.filter(needs_salt).distinct())
    salted = df.withColumn(
        "_spread", when(needs_salt, F.hash(row_struct)).otherwise(0)
    ).repartition(key, "_spread")
    has_multiple_rows = F.count("*").over(Window.partitionBy(key, "_spread")) > 1
    has_conflict = when(
        needs_salt, key_col.isNotNull() & key_col.isin(conflicting_keys)
    ).otherwise(has_multiple_rows)
    return salted.distinct().withColumn(flag_col, has_conflict).drop("_spread")


def deduplicate_tables(tables: Tables) -> Tables:
    """Return deduplicated views of the four tables. Those with a primary key are unique and need no shuffle."""
    return {
        name: df if name in DATABASE_ENTITIES else df.distinct()
        for name, df in tables.items()
    }


def deduplicate_tables_by_order(tables: Tables) -> Tables:
    """Apply `deduplicate_tables` ahead of a join on `order_id`, dropping rows with a null `order_id`.

    Duplicates share an `order_id`, so deduplication and the join can use the same shuffle. That would send a hot
    order to a single task, so if sampling finds one, the join keeps its own shuffle, which can be split for skew.
    """
    file_tables = {
        name: tables[name].filter("order_id IS NOT NULL") for name in FILE_ENTITIES
    }
    order_ids = (
        file_tables["orders"]
        .select("order_id")
        .union(file_tables["order_items"].select("order_id"))
    )
    if _find_hot_keys(order_ids, "order_id").isEmpty():
        file_tables = {
            name: df.repartition("order_id") for name, df in file_tables.items()
        }
    return deduplicate_tables({**tables, **file_tables})


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def fill_null_text(
    df: DataFrame, fill_value: str, count_col: str | None = None
) -> DataFrame:
    """Replace null strings with `fill_value`, optionally adding `count_col` with the replacement count per row.

    This hides missing values from the quality checks, so use it only for consumers that cannot read nulls.
    """
    string_cols = {name: col(f"`{name}`") for name in get_string_columns(df)}
    if count_col:
        df = df.withColumn(
            count_col,
            sum(
                (column.isNull().cast("int") for column in string_cols.values()), lit(0)
            ),
        )
    return df.withColumns(
        {
            name: coalesce(column, lit(fill_value))
            for name, column in string_cols.items()
        }
    )
