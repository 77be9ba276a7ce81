"""Job entry points that run each model against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.models.lines import (
    order_lines,
    read_staged,
    read_staged_by_order,
    read_staged_table,
)
from martwright.models.marts import CATEGORY_MART, CUSTOMER_MART, STATUS_MART, MartBuild
from martwright.models.star import build_star, read_point_in_time_sales
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with a non-null id, a parsed date and a trimmed status."""
    return read_staged_table(spark, data_dir, "orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order items with a non-null id and a computed line total."""
    return read_staged_table(spark, data_dir, "order_items")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with trimmed text columns and a lowercased email."""
    return read_staged_table(spark, data_dir, "customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a trimmed name and category."""
    return read_staged_table(spark, data_dir, "products")


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with order, customer and product attributes."""
    return order_lines(read_staged(spark, data_dir))


def mart_revenue_by_customer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the mart of orders and revenue per customer, excluding cancelled orders."""
    return _rebuild_mart(spark, data_dir, warehouse, CUSTOMER_MART)


def mart_revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the mart of orders, units and revenue per category, excluding cancelled orders."""
    return _rebuild_mart(spark, data_dir, warehouse, CATEGORY_MART)


def mart_orders_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the mart of orders and revenue per status, including cancelled orders."""
    return _rebuild_mart(spark, data_dir, warehouse, STATUS_MART)


def sales_star_schema(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the star schema with versioned dimensions and return sales with point-in-time country and category."""
    layer = Warehouse(spark, warehouse).layer("star")
    extracts = {
        f"{entity}s": read_table(spark, data_dir, f"{entity}_extracts")
        for entity in ("customer", "product")
    }
    build_star(read_staged(spark, data_dir), extracts, layer)
    return read_point_in_time_sales(layer)


def _rebuild_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None, mart_name: str
) -> DataFrame:
    staged = read_staged_by_order(spark, data_dir)
    published = MartBuild(
        staged, Warehouse(spark, warehouse).analytics, [mart_name]
    ).publish()
    return published[mart_name].drop("refreshed_at")
