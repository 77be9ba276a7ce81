"""Streaming reconciliation of the order feed against the item feed.

Spark's built-in stream-stream outer join would delay unmatched orders until the watermark advances, drop late
data, and join all updates for a hot order key in a single task. Instead, both feeds are stored in one table
bucketed by order ID, and each micro-batch recomputes matches only for the orders it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from martwright.functions.dates import hours_interval
from martwright.functions.money import line_amount, total
from martwright.functions.text import trim_spaces
from martwright.operators.ordered import with_running_totals
from martwright.sources.bucketed import IDS_PER_BUCKET, BucketedTable
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Layer, Writes
from martwright.streaming.monitors import is_on_time
from martwright.streaming.runner import Stream

PENDING_MATCHES_TABLE = "pending_order_matches"


def match_orders_and_items(
    order_updates: DataFrame,
    item_updates: DataFrame,
    layer: Layer,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> Stream:
    """Maintain one row per on-time 'pending' order update, aggregating its on-time item updates within one hour."""
    common_columns = ("update_id", "order_id", "changed_at", "exported_at")
    orders_df = order_updates.filter(trim_spaces("status") == "pending").select(
        *common_columns, "total_amount"
    )
    items_df = item_updates.filter("is_deleted IS NOT TRUE").select(
        *common_columns, line_amount().alias("amount")
    )
    updates_df = orders_df.withColumn("is_item", lit(False)).unionByName(
        items_df.withColumn("is_item", lit(True)), allowMissingColumns=True
    )
    events = BucketedTable(layer, "feed_events", "order_id", ids_per_bucket)
    matches = BucketedTable(layer, PENDING_MATCHES_TABLE, "order_id", ids_per_bucket)

    def process_batch(batch_df: DataFrame) -> Writes:
        combined_df = events.with_stored_rows(batch_df, keys=batch_df)
        deduped_df = materialize(
            combined_df.groupBy(batch_df.columns).agg(
                bool_or("is_stored").alias("is_stored")
            )
        )
        return {
            events.name: lambda: events.appended(
                deduped_df.filter("NOT is_stored").drop("is_stored")
            ),
            PENDING_MATCHES_TABLE: lambda: matches.with_keys_replaced(
                batch_df, aggregate_items_in_window(deduped_df)
            ),
        }

    return Stream(
        updates_df.filter(is_on_time() & isnotnull("order_id")).drop("exported_at"),
        layer,
        process_batch,
    )


def aggregate_items_in_window(
    events_df: DataFrame, tolerance_hours: int = 1
) -> DataFrame:
    """For each order event, count and sum that order's item events within `tolerance_hours` before or after it.

    Avoids a range join by subtracting the items' running totals at the start of each order event's window from
    those at the end.
    """
    event_time = col("changed_at")
    is_item = col("is_item")
    # On tied timestamps, window starts (-1) sort before items (0) and window ends (1) after, so bounds are inclusive.
    timeline_df = events_df.withColumn(
        "edge", explode(when(is_item, lit([0])).otherwise(lit([-1, 1])))
    )
    timeline_df = timeline_df.withColumn(
        "changed_at", event_time + hours_interval(tolerance_hours) * col("edge")
    )
    measures = {
        "items_so_far": is_item.cast("int"),
        "amount_so_far": coalesce("amount", lit(0)),
    }
    return (
        with_running_totals(
            timeline_df, ["changed_at", "edge", "update_id"], measures, by=["order_id"]
        )
        .filter(~is_item)
        .groupBy("update_id", "order_id", "total_amount")
        .agg(
            F.sum(expr("edge * items_so_far")).alias("matched_updates"),
            total(expr("edge * amount_so_far")).alias("matched_amount"),
        )
        .withColumn(
            "balanced", expr("matched_updates > 0 AND matched_amount <=> total_amount")
        )
    )
