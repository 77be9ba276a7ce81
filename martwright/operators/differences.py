"""Compare two tables with the same columns, by key or by entire row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from martwright.functions.logic import first_matching_label
from martwright.functions.text import concat_matching_names


def compare_rows(current: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Return the keys added, removed or changed between two versions of a table with one row per key.

    `changed_columns` lists what changed; the structs `was` and `now` hold the old and new rows. Null keys match.
    """
    columns = [name for name in current.columns if name != key]
    joined = current.select(
        struct(key).alias("_key"), struct(*columns).alias("now")
    ).join(
        previous.select(struct(key).alias("_key"), struct(*columns).alias("was")),
        "_key",
        "full",
    )
    change_type = first_matching_label(
        {"added": isnull("was"), "removed": isnull("now")}, "changed"
    )
    changed_cols = concat_matching_names(
        {name: ~col(f"now.{name}").eqNullSafe(col(f"was.{name}")) for name in columns}
    )
    return joined.filter("now IS DISTINCT FROM was").select(
        f"_key.{key}",
        change_type.alias("difference"),
        when(change_type == "changed", changed_cols).alias("changed_columns"),
        "was",
        "now",
    )


def compare_row_frequencies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in two tables with the same columns as `left_copies` and `right_copies`."""
    is_left = col("_is_left")
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        count_if(is_left).alias("left_copies"), count_if(~is_left).alias("right_copies")
    )
