"""Detect gaps in sequential ids, the only sign of lost rows in files and feeds that have no source row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.operators.ordered import with_previous_row
from martwright.operators.unions import union_with_label

# Input tables whose ids are assigned sequentially upstream.
SEQUENTIAL_ID_COLUMNS = {
    "raw_orders": "order_id",
    "raw_order_items": "item_id",
    "order_updates": "update_id",
    "order_item_updates": "update_id",
}


def find_id_gaps(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return each maximal range of missing ids between two existing ids, given a single-column DataFrame per table.

    Each block of 64 consecutive ids is packed into a bitmap before the shuffle. Only the bitmaps are sorted, and
    only those that may border a gap are unpacked.
    """
    bitmaps = (
        union_with_label(
            "table_name",
            {name: df.toDF("id").dropna() for name, df in ids_by_table.items()},
        )
        .groupBy("table_name", expr("id & -64").alias("block_start"))
        .agg(
            expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"),
            F.max("id").alias("last_id"),
        )
    )
    present_ids_sql = "filter(sequence(block_start, last_id), (id, place) -> bit_get(bits, place) = 1)"
    return (
        with_previous_row(bitmaps, ["table_name"], ["block_start"])
        .filter("bit_count(bits) < 64 OR previous.last_id + 1 < block_start")
        .selectExpr(
            "table_name", f"array_prepend({present_ids_sql}, previous.last_id) AS ids"
        )
        .selectExpr(
            "table_name",
            "inline(arrays_zip(ids, slice(ids, 2, 64))) AS (before, after)",
        )
        .filter("before + 1 < after")
        .selectExpr(
            "table_name",
            "before + 1 AS first_missing",
            "after - 1 AS last_missing",
            "CAST(CAST(after AS decimal(20,0)) - before - 1 AS decimal(20,0)) AS missing_ids",
        )
    )
