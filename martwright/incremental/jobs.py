"""Incremental load jobs. Each runs an initial load of the source data, then applies its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.incremental.feeds import ExportSpans, MergedTable
from martwright.incremental.history import CustomerHistory, get_extract_dates
from martwright.incremental.maintenance import (
    LINES_TABLE,
    CurrentShop,
    compare_monthly_totals,
)
from martwright.models.marts import CUSTOMER_MART
from martwright.plans.ingest import ingest
from martwright.sources.tables import read_raw, read_table
from martwright.sources.warehouse import Warehouse


def orders_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the orders, then upsert the order change feed in batches."""
    return _load_and_merge(
        Warehouse(spark, warehouse), data_dir, "orders", "order_updates"
    )


def order_items_merge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the order items, then merge the change feed's inserts, updates and deletes in batches."""
    return _load_and_merge(
        Warehouse(spark, warehouse), data_dir, "order_items", "order_item_updates"
    )


def customer_mart_incremental(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the customer mart, then recompute only the customers affected by the change feeds."""
    shop = _initialize_shop(Warehouse(spark, warehouse), data_dir, CUSTOMER_MART)
    shop.update(*_read_change_feeds(spark, data_dir))
    return shop.read(CUSTOMER_MART).drop("refreshed_at")


def order_lines_backfill(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load order lines by month, backfill only partitions with late changes, and compare totals before and after."""
    shop = _initialize_shop(Warehouse(spark, warehouse), data_dir, LINES_TABLE)
    before = shop.read(LINES_TABLE)
    shop.update(*_read_change_feeds(spark, data_dir))
    return compare_monthly_totals(before, shop.read(LINES_TABLE))


def customer_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the SCD2 history from the earlier customer extracts, then merge the latest extract into it."""
    extracts = read_table(spark, data_dir, "customer_extracts")
    history = CustomerHistory(Warehouse(spark, warehouse))
    latest_date = max(get_extract_dates(extracts), default=None)
    history.load(extracts.filter(col("extracted_on") < latest_date))
    history.merge(extracts.filter(col("extracted_on") == latest_date))
    return history.read()


def _load_and_merge(
    warehouse: Warehouse, data_dir: str, entity: str, feed_name: str
) -> DataFrame:
    table = MergedTable(warehouse, entity)
    feed = read_table(warehouse.spark, data_dir, feed_name)
    table.load(read_table(warehouse.spark, data_dir, f"raw_{entity}"))
    for batch in ExportSpans.covering([feed]).split(feed):
        table.merge(batch)
    return table.read()


def _initialize_shop(
    warehouse: Warehouse, data_dir: str, derived_table: str
) -> CurrentShop:
    ingest(read_raw(warehouse.spark, data_dir), warehouse)
    shop = CurrentShop(warehouse, [derived_table])
    shop.follow_landing()
    return shop


def _read_change_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, feed_name)
        for feed_name in ("order_updates", "order_item_updates")
    ]
