"""Find strings within a Levenshtein distance of 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.functions.logic import all_of
from martwright.session import get_task_count
from martwright.sources.scratch import materialize


def find_pairs_within_one_edit(
    df: DataFrame, text_col: str, same: Sequence[str] = ()
) -> DataFrame:
    """Return row pairs, as structs `a` and `b`, with equal `same` columns and a `text_col` edit `distance` of 0 or 1.

    Each string is expanded into itself and its single-character deletions. Two strings differ by a substitution if
    they match after deleting the same position, and by an insertion if a deletion from one equals the other. The
    join therefore yields only true matches, however similar the strings are, and shuffles only hashes and row ids.
    """
    repartitioned = df.repartition(get_task_count(df.sparkSession))
    indexed = materialize(
        repartitioned.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    text = col(f"row.{text_col}")
    deletion_pos = col("gap")
    variant = when(deletion_pos == 0, text).otherwise(
        overlay(text, lit(""), deletion_pos, 1)
    )
    variants = indexed.withColumn(
        "gap", explode(sequence(lit(0), length(text)))
    ).select(
        xxhash64(*[f"row.{name}" for name in same], variant).alias("variant"),
        "gap",
        "row_no",
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast these rows.
    candidates = (
        variants.toDF("variant", "gap_a", "no_a")
        .hint("merge")
        .join(variants.toDF("variant", "gap_b", "no_b"), "variant")
        .filter("no_a < no_b AND (gap_a = gap_b OR gap_a = 0 OR gap_b = 0)")
        .select("no_a", "no_b")
        .distinct()
    )
    return (
        candidates.join(indexed.toDF("a", "no_a"), "no_a")
        .join(indexed.toDF("b", "no_b"), "no_b")
        .select(
            "a", "b", levenshtein(f"a.{text_col}", f"b.{text_col}").alias("distance")
        )
        .filter(
            (col("distance") <= 1)
            & all_of(col(f"a.{name}") == col(f"b.{name}") for name in same)
        )
    )
