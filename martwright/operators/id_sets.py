"""Exact semi and anti joins against a set of integer ids, without shuffling the rows when the set is compact.

The set is encoded as a bitmap with 64 consecutive ids per word, so tens of millions of densely packed ids are small
enough to broadcast. Larger bitmaps fall back to a shuffle join. Null is treated as a regular id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    shiftright,
)

from martwright.session import enable_skew_splitting

MAX_BROADCAST_WORDS = 2_000_000
_NULL_WORD_INDEX = 1 << 60


def semi_join_ids(
    rows: DataFrame, ids: DataFrame, key: str, num_words: int | None = None
) -> DataFrame:
    """Return the rows whose `key` is in `ids`. Pass `num_words` from `estimate_bitmap_words` to skip an `ids` scan."""
    return _bitmap_join(rows, ids, key, "left_semi", num_words)


def anti_join_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `ids`."""
    return _bitmap_join(rows, ids, key, "left_anti", None)


def estimate_bitmap_words(key: str) -> Column:
    """Return an aggregate expression that estimates the number of words in a column's bitmap."""
    return approx_count_distinct(_word(key))


def _bitmap_join(
    rows: DataFrame, ids: DataFrame, key: str, how: str, num_words: int | None
) -> DataFrame:
    enable_skew_splitting(rows.sparkSession)
    num_words = (
        ids.agg(estimate_bitmap_words(key)).first()[0]
        if num_words is None
        else num_words
    )
    mask = expr(f"shiftleft(1L, int(coalesce(bigint(`{key}`), 0) & 63))")
    bitmap = ids.groupBy(_word(key).alias("_word")).agg(bit_or(mask).alias("_bits"))
    if num_words <= MAX_BROADCAST_WORDS:
        bitmap = broadcast(bitmap)
    # As in `skew_join`, `greatest` hides the bitmap's partitioning, which would otherwise prevent skew splitting.
    return rows.join(
        bitmap,
        (_word(key) == greatest("_word", "_word"))
        & (mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def _word(key: str) -> Column:
    return coalesce(shiftright(col(key).cast("bigint"), 6), lit(_NULL_WORD_INDEX))
