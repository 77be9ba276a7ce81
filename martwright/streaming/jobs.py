"""Jobs that replay source tables through the streaming pipelines.

Each job writes its table, unchanged, to an inbox in several deliveries. After each one, the stream resumes from its
checkpoint, processes the available data and stops, as when a scheduler runs `martwright stream` on a live inbox.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from martwright.dashboard.panels import Dashboard
from martwright.incremental.feeds import ExportSpans, MergedTable
from martwright.models.marts import CATEGORY_MART, MART_KEYS, MART_REVENUE, STATUS_MART
from martwright.operators.unions import union_with_label
from martwright.plans.ingest import ingest
from martwright.schemas import DATABASE_ENTITIES, TABLE_SCHEMAS
from martwright.session import tune_shuffle_partitions
from martwright.sources.bucketed import BUCKET
from martwright.sources.tables import read_raw, read_table
from martwright.sources.warehouse import Layer, Warehouse
from martwright.streaming import loads, matching, monitors
from martwright.streaming.runner import Inbox

NUM_DELIVERIES = 3
CHANGE_FEEDS = ("order_updates", "order_item_updates")


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate orders as files arrive, quarantining rows that fail row-level validation."""
    layer = _replay_export(spark, data_dir, "raw_orders", loads.land_orders, "csv")
    accepted_df = layer.read(loads.ACCEPTED_ORDERS).withColumn("accepted", lit(True))
    return accepted_df.union(
        layer.read(loads.REJECTED_ORDERS).withColumn("accepted", lit(False))
    ).drop(BUCKET)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the category mart by joining streaming order items to stored orders, customers and products."""
    orders = MergedTable(Warehouse(spark), "orders")
    master_data = read_raw(spark, data_dir, DATABASE_ENTITIES)
    orders.load(read_table(spark, data_dir, "raw_orders"))
    build_stream = partial(
        loads.update_category_mart, orders=orders, master_data=master_data
    )
    return _replay_export(spark, data_dir, "raw_order_items", build_stream).read(
        CATEGORY_MART
    )


def stream_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and total value of orders by current status."""
    return _replay_feeds(
        spark, data_dir, ["order_updates"], monitors.summarize_statuses
    ).read(monitors.SUMMARY)


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order changes per status in six-hour sliding windows, excluding updates that arrive too late."""
    layer = _replay_feeds(
        spark, data_dir, ["order_updates"], monitors.count_status_windows
    )
    return layer.read(monitors.WINDOWS).drop("month")


def stream_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order feed's duplicates, missing values, invalid statuses and late rows per delivery hour."""
    layer = _replay_feeds(spark, data_dir, ["order_updates"], monitors.monitor_quality)
    return monitors.hourly_quality(layer)


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were still pending 72 hours after first entering that status."""
    layer = _replay_feeds(
        spark, data_dir, ["order_updates"], monitors.flag_stalled_orders
    )
    return layer.read(monitors.STALLED).drop(BUCKET)


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile pending orders against the item feed to find missing items and mismatched totals."""
    layer = _replay_feeds(
        spark, data_dir, CHANGE_FEEDS, matching.match_orders_and_items
    )
    return layer.read(matching.PENDING_MATCHES_TABLE).drop(BUCKET)


def stream_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh all three marts from both change feeds and return the rows served to the dashboard."""
    warehouse = Warehouse(spark)
    ingest(read_raw(spark, data_dir), warehouse)
    _replay_feeds(
        spark,
        data_dir,
        CHANGE_FEEDS,
        partial(loads.refresh_marts, warehouse=warehouse),
        warehouse,
    )
    dashboard = Dashboard(warehouse)
    marts = {
        name: dashboard.mart(name).select(
            col(key).cast("string").alias("group_key"),
            col("nb_orders" if name == STATUS_MART else "total_orders").alias(
                "order_count"
            ),
            expr("units_sold" if name == CATEGORY_MART else "bigint(NULL)").alias(
                "units_sold"
            ),
            col(MART_REVENUE[name]).alias("revenue"),
        )
        for name, key in MART_KEYS.items()
    }
    return union_with_label("mart", marts)


def _replay_export(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_stream: Callable,
    file_format: str = "parquet",
) -> Layer:
    """Replay a table that has no delivery timestamp, spreading duplicates across deliveries.

    Rows are assigned to deliveries by hashing their file path and row index, so the assignment is deterministic
    regardless of how the scan is split.
    """
    df = read_table(spark, data_dir, table_name)
    tune_shuffle_partitions(spark, df.count())
    delivery_index = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"), lit(NUM_DELIVERIES)
    )
    batches = [df.filter(delivery_index == i) for i in range(NUM_DELIVERIES)]
    return _replay(Warehouse(spark), {table_name: batches}, build_stream, file_format)


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    build_stream: Callable,
    warehouse: Warehouse | None = None,
) -> Layer:
    """Replay change feeds in export order."""
    feeds = {name: read_table(spark, data_dir, name) for name in names}
    spans = ExportSpans.covering(feeds.values(), NUM_DELIVERIES)
    return _replay(
        warehouse or Warehouse(spark),
        {name: spans.split(df) for name, df in feeds.items()},
        build_stream,
    )


def _replay(
    warehouse: Warehouse,
    deliveries: Mapping[str, list[DataFrame]],
    build_stream: Callable,
    file_format: str = "parquet",
) -> Layer:
    spark = warehouse.spark
    layer = warehouse.layer("stream")
    inboxes = [
        Inbox(spark, f"{warehouse.root}/inbox/{name}", TABLE_SCHEMAS[name], file_format)
        for name in deliveries
    ]
    for batches in zip(*deliveries.values(), strict=True):
        for inbox, batch_df in zip(inboxes, batches, strict=True):
            inbox.deliver(batch_df)
        build_stream(*[inbox.stream() for inbox in inboxes], layer=layer).run()
    return layer
