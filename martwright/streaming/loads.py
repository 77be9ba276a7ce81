"""Streaming versions of the batch loads: order ingestion and incremental mart updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull

from martwright.functions.logic import all_not_null
from martwright.functions.money import total
from martwright.incremental.feeds import MergedTable
from martwright.incremental.maintenance import CurrentShop
from martwright.models.lines import is_revenue_order, order_lines
from martwright.models.marts import CATEGORY_MART, MARTS
from martwright.models.staging import stage
from martwright.operators.id_sets import semi_join_ids, anti_join_ids
from martwright.schemas import ORDER_STATUSES, Tables
from martwright.sources.bucketed import IDS_PER_BUCKET, BucketedTable
from martwright.sources.scratch import materialize
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Layer, Warehouse, Writes
from martwright.streaming.runner import Stream, merge_batch_totals

ACCEPTED_ORDERS = "orders"
REJECTED_ORDERS = "quarantined_orders"


def land_orders(
    orders: DataFrame, layer: Layer, ids_per_bucket: int = IDS_PER_BUCKET
) -> Stream:
    """Deduplicate order rows, appending valid ones to the landing table and invalid ones to the quarantine table."""
    is_valid = all_not_null(
        ["order_id", "customer_id", "status", "total_amount"]
    ) & col("status").isin(*ORDER_STATUSES)
    landing = BucketedTable(layer, ACCEPTED_ORDERS, "order_id", ids_per_bucket)
    quarantine = BucketedTable(layer, REJECTED_ORDERS, "order_id", ids_per_bucket)

    def process_batch(batch_df: DataFrame) -> Writes:
        return {
            landing.name: lambda: landing.appended(
                landing.unseen(batch_df.filter(is_valid))
            ),
            quarantine.name: lambda: quarantine.appended(
                quarantine.unseen(batch_df.filter(~is_valid))
            ),
        }

    return Stream(orders, layer, process_batch)


def update_category_mart(
    items: DataFrame,
    orders: MergedTable,
    master_data: Tables,
    layer: Layer,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> Stream:
    """Join incoming items to the current orders, customers and products, and aggregate them into the category mart.

    Units and revenue are additive. Each order counts once per category, so a state table tracks the (order, category)
    pairs already counted. Each micro-batch reads only the buckets containing its orders from the large tables.

    Items with no matching order are buffered, then counted by the first batch or run after the order is merged.
    Counted items are not retracted if their order changes later; `refresh_marts` handles that.
    """
    seen_items = BucketedTable(layer, "order_items", "order_id", ids_per_bucket)
    counted_orders = BucketedTable(layer, "counted_orders", "order_id", ids_per_bucket)
    item_buffer = BucketedTable(layer, "waiting_items", "order_id", ids_per_bucket)

    def orders_have_changed() -> bool:
        return item_buffer.note("orders_version") not in (None, orders.version())

    def process_batch(batch_df: DataFrame) -> Writes:
        orders_version = orders.version()
        new_df = materialize(
            seen_items.unseen(batch_df).sortWithinPartitions("order_id", "item_id")
        )
        retry_df = new_df.limit(0)
        if orders_have_changed():
            retry_df = materialize(
                item_buffer.rows_of(
                    orders.written_since(item_buffer.note("orders_version"))
                )
            )
        uncounted_df = new_df.unionByName(retry_df)
        orders_df = materialize(orders.rows_of(uncounted_df))
        resolved_df = semi_join_ids(retry_df, orders_df, "order_id")
        orphan_df = anti_join_ids(new_df, orders_df, "order_id")

        sales_df = order_lines(
            stage({**master_data, "orders": orders_df, "order_items": uncounted_df})
        ).filter(is_revenue_order())
        order_totals_df = materialize(
            counted_orders.with_stored_rows(sales_df, keys=uncounted_df)
            .groupBy("order_id", "category")
            .agg(
                F.sum("quantity").alias("units"),
                F.sum("line_total").alias("amount"),
                (~bool_or("is_stored")).alias("is_new"),
            )
            .sortWithinPartitions("order_id")
        )
        category_totals_df = order_totals_df.groupBy("category").agg(
            count_if("is_new").alias("total_orders"),
            F.sum("units").alias("units_sold"),
            total("amount").alias("total_revenue"),
        )
        newly_counted_df = order_totals_df.filter("is_new").select(
            "order_id", "category"
        )
        return {
            seen_items.name: lambda: seen_items.appended(new_df, cheap_scans=True),
            item_buffer.name: lambda: item_buffer.changed(
                resolved_df, orphan_df
            ).noting(orders_version=orders_version),
            counted_orders.name: lambda: counted_orders.appended(
                newly_counted_df, cheap_scans=True
            ),
            CATEGORY_MART: lambda: merge_batch_totals(
                layer, CATEGORY_MART, category_totals_df, ["category"]
            ),
        }

    def retry_buffered_items() -> None:
        if orders_have_changed():
            layer.apply(process_batch(literal_table(layer.spark, [], items.schema)))

    return Stream(
        items.dropna(subset=["item_id", "order_id", "product_id"]),
        layer,
        process_batch,
        retry_buffered_items,
    )


def refresh_marts(
    order_updates: DataFrame,
    item_updates: DataFrame,
    warehouse: Warehouse,
    layer: Layer,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> Stream:
    """Incrementally refresh the three dashboard marts from both change feeds, bootstrapping from the landing tables.

    Updated, moved and deleted lines are retracted from their previous groups. An item that arrives before its order
    is counted once the order arrives. The marts are published atomically after each micro-batch.
    """
    shop = CurrentShop(warehouse, list(MARTS), layer, ids_per_bucket)

    def bootstrap_from_landing() -> None:
        shop.follow_landing()
        shop.publish_marts()

    def process_batch(batch_df: DataFrame) -> Writes:
        shop.follow_landing()
        return shop.changes(
            *(
                batch_df.filter(isnotnull(feed)).select(f"{feed}.*")
                for feed in ("orders", "items")
            )
        )

    orders_df = order_updates.selectExpr("struct(*) AS orders")
    items_df = item_updates.selectExpr("struct(*) AS items")
    updates_df = orders_df.unionByName(items_df, allowMissingColumns=True)
    return Stream(
        updates_df, layer, process_batch, bootstrap_from_landing, shop.publish_marts
    )
