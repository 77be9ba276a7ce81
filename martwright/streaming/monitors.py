"""Streaming monitors for order updates: status summary, sliding windows, hourly data quality and stalled orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    when,
    window,
    year,
)

from martwright.functions.dates import epoch_micros, hour_start, hours_interval
from martwright.functions.logic import any_null
from martwright.functions.money import total_or_zero
from martwright.functions.text import trim_spaces
from martwright.schemas import ORDER_STATUSES
from martwright.sources.bucketed import IDS_PER_BUCKET, BucketedTable
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Layer, Writes
from martwright.streaming.runner import SeenUpdates, Stream, merge_batch_totals

# Tables maintained by these streams.
SUMMARY = "orders_by_status"
WINDOWS = "status_windows"
UNTIMELY = "untimely_updates"
HOURLY_QUALITY = "hourly_quality"
STALLED = "stalled_orders"
WATCHLIST = "watchlist"


def is_on_time(max_delay_hours: int = 24) -> Column:
    """Check that an update has an event time and was exported at most `max_delay_hours` after it."""
    return coalesce(
        col("exported_at") <= col("changed_at") + hours_interval(max_delay_hours),
        lit(False),
    )


def _year_month(timestamp_col: str) -> Column:
    return (year(timestamp_col) * 100 + month(timestamp_col)).alias("month")


def summarize_statuses(
    updates: DataFrame, layer: Layer, ids_per_bucket: int = IDS_PER_BUCKET
) -> Stream:
    """Maintain the order count and total amount per current status.

    Each new latest state of an order is appended to a state table. A micro-batch looks up only its own order IDs,
    then subtracts changed orders from their previous status and adds them to the new one. No large table is rewritten.
    """
    state_table = BucketedTable(layer, "order_states", "order_id", ids_per_bucket)
    # Structs compare field by field with nulls first, which matches the order in which updates are applied.
    state = struct("changed_at", "update_id", "status", "total_amount")

    def apply_batch(batch_df: DataFrame) -> Writes:
        changed_df = materialize(
            state_table.with_stored_rows(batch_df, keys=batch_df)
            .groupBy("order_id")
            .agg(
                F.max(state).alias("now"),
                F.max(when(col("is_stored"), state)).alias("was"),
            )
            .filter("now IS DISTINCT FROM was")
        )
        additions_df = changed_df.selectExpr(
            "now.status", "1 AS nb_orders", "now.total_amount AS amount"
        )
        retractions_df = changed_df.filter("was IS NOT NULL").selectExpr(
            "was.status", "-1", "-was.total_amount"
        )
        combined_df = additions_df.union(retractions_df)
        if layer.exists(SUMMARY):
            combined_df = combined_df.unionByName(layer.read(SUMMARY))
        summary_df = combined_df.groupBy("status").agg(
            F.sum("nb_orders").alias("nb_orders"),
            total_or_zero("amount").alias("amount"),
        )
        return {
            state_table.name: lambda: state_table.appended(
                changed_df.select("order_id", "now.*")
            ),
            SUMMARY: lambda: layer.write(SUMMARY, summary_df.filter("nb_orders > 0")),
        }

    status = trim_spaces("status").alias("status")
    stream_df = updates.select(
        "order_id", "changed_at", "update_id", status, "total_amount"
    )
    return Stream(stream_df.filter("order_id IS NOT NULL"), layer, apply_batch)


def count_status_windows(
    updates: DataFrame, layer: Layer, ids_per_bucket: int = IDS_PER_BUCKET
) -> Stream:
    """Count on-time updates per status in six-hour windows that slide hourly; write the rest to a separate table.

    Windows are updated incrementally, so the latest ones are visible before they close.
    """
    seen = SeenUpdates(layer, ids_per_bucket)
    late_table = BucketedTable(layer, UNTIMELY, "update_id", ids_per_bucket)

    def apply_batch(batch_df: DataFrame) -> Writes:
        new_df = seen.first_arrivals(batch_df)
        agg_df = (
            new_df.filter(is_on_time() & isnotnull("order_id"))
            .groupBy(
                hour_start("changed_at").alias("hour"),
                trim_spaces("status").alias("status"),
            )
            .agg(count("*").alias("updates"), F.sum("total_amount").alias("amount"))
            .withColumn("window_start", window("hour", "6 hours", "1 hour").start)
            .groupBy(_year_month("window_start"), "window_start", "status")
            .agg(
                F.sum("updates").alias("updates"),
                total_or_zero("amount").alias("amount"),
            )
        )
        return {
            WINDOWS: lambda: merge_batch_totals(
                layer, WINDOWS, agg_df, ["month", "window_start", "status"], "month"
            ),
            UNTIMELY: lambda: late_table.appended(new_df.filter(~is_on_time())),
            **seen.remembering(new_df),
        }

    return Stream(updates, layer, apply_batch)


def monitor_quality(
    updates: DataFrame, layer: Layer, ids_per_bucket: int = IDS_PER_BUCKET
) -> Stream:
    """Count rows, duplicates, missing values, invalid statuses and late updates per export hour."""
    seen = SeenUpdates(layer, ids_per_bucket)
    quality_checks = {
        "missing_count": any_null(
            ["order_id", "customer_id", "status", "total_amount"]
        ),
        "invalid_count": ~col("status").isin(*ORDER_STATUSES),
        "late_count": isnotnull("changed_at") & ~is_on_time(),
    }

    def apply_batch(batch_df: DataFrame) -> Writes:
        new_df = seen.first_arrivals(batch_df)
        is_new = col("is_new")
        agg_df = (
            batch_df.withColumn("is_new", lit(False))
            .unionByName(new_df.withColumn("is_new", lit(True)))
            .groupBy(
                _year_month("exported_at"),
                hour_start("exported_at").alias("export_hour"),
            )
            .agg(
                count_if(~is_new).alias("row_count"),
                (count_if(~is_new) - count_if(is_new)).alias("copies"),
                *[
                    count_if(is_new & condition).alias(name)
                    for name, condition in quality_checks.items()
                ],
            )
        )
        return {
            HOURLY_QUALITY: lambda: merge_batch_totals(
                layer, HOURLY_QUALITY, agg_df, ["month", "export_hour"], "month"
            ),
            **seen.remembering(new_df),
        }

    return Stream(updates, layer, apply_batch)


def hourly_quality(layer: Layer) -> DataFrame:
    """Return the hourly data quality metrics with a pass/fail outcome for each hour."""
    outcome = expr("IF(missing_count + invalid_count = 0, 'pass', 'fail')")
    return layer.read(HOURLY_QUALITY).drop("month").withColumn("outcome", outcome)


def flag_stalled_orders(
    updates: DataFrame,
    layer: Layer,
    patience_hours: int = 72,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> Stream:
    """Maintain a table of orders that did not progress within `patience_hours` of first becoming pending.

    The maximum event time in the feed acts as a watermark, so an order can be flagged without receiving another
    update. Orders stay on the watchlist only until their deadline, so it holds just a few days of orders. The flag
    is cleared if a late update shows that the order progressed in time.
    """
    status = trim_spaces("status")
    event_time = col("changed_at")
    deadline = col("pending_since") + hours_interval(patience_hours)
    stalled_table = BucketedTable(layer, STALLED, "order_id", ids_per_bucket)
    milestone_table = BucketedTable(
        layer, "order_milestones", "order_id", ids_per_bucket
    )

    def get_earliest_milestones(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            *(F.min(name).alias(name) for name in ("pending_since", "moved_at"))
        )

    def apply_batch(batch_df: DataFrame) -> Writes:
        progress_df = materialize(
            get_earliest_milestones(
                milestone_table.with_stored_rows(batch_df, keys=batch_df)
            )
        )
        pending_df = progress_df.filter(
            deadline.isNotNull() & (isnull("moved_at") | (col("moved_at") > deadline))
        )
        prev_watermark = None
        if watchlist := layer.snapshot().tables.get(WATCHLIST):
            pending_df = pending_df.union(
                layer.open(WATCHLIST, watchlist).join(
                    progress_df, "order_id", "left_anti"
                )
            )
            prev_watermark = watchlist.notes["clock"]
        watermark = batch_df.agg(
            greatest(F.max(epoch_micros(event_time)), lit(prev_watermark))
        ).first()[0]
        is_overdue = epoch_micros(deadline) < watermark
        stalled_df = pending_df.filter(is_overdue)
        return {
            milestone_table.name: lambda: milestone_table.appended(
                get_earliest_milestones(batch_df)
            ),
            WATCHLIST: lambda: layer.write(
                WATCHLIST, pending_df.filter(~is_overdue), clock=watermark
            ),
            STALLED: lambda: stalled_table.with_keys_replaced(
                progress_df.union(stalled_df), stalled_df
            ),
        }

    cols = {
        "pending_since": when(status == "pending", event_time),
        "moved_at": when(status.isin("shipped", "delivered", "cancelled"), event_time),
    }
    stream_df = (
        updates.dropna(subset=["order_id", "changed_at"])
        .withColumns(cols)
        .select("order_id", event_time, *cols)
    )
    return Stream(stream_df, layer, apply_batch)
