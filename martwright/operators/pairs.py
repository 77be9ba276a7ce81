"""Pair generation within groups using fixed-size blocks, for results that must list the individual pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from martwright.operators.joins import skew_join
from martwright.session import get_task_count

BLOCK_SIZE = 256


def build_member_blocks(
    df: DataFrame, group_col: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Hash each group's distinct members into arrays of about `block_size`, regardless of group size.

    The result has the group column, `group_size`, `blocks` (block count), `block` (block index) and `members`.
    """
    group_sizes = df.groupBy(group_col).agg(count("*").alias("group_size"))
    large_groups = group_sizes.filter(col("group_size") > block_size)
    num_blocks = coalesce(ceil(col("group_size") / block_size), lit(1))
    return (
        skew_join(df, large_groups, group_col, "left")
        .groupBy(
            group_col,
            "group_size",
            num_blocks.alias("blocks"),
            pmod(xxhash64(member_col), num_blocks).alias("block"),
        )
        .agg(sort_array(collect_list(member_col)).alias("members"))
        .withColumn("group_size", coalesce("group_size", size("members")))
    )


def explode_block_pairs(
    block_pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Repartition block pairs across all tasks, then explode each row's two arrays into their Cartesian product."""
    repartitioned = block_pairs.repartition(get_task_count(block_pairs.sparkSession))
    return repartitioned.withColumn(left_col, explode(left_col)).withColumn(
        right_col, explode(right_col)
    )
