"""Analytics jobs that run on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import customers, fulfilment, products, revenue, sketches
from martwright.models.lines import read_sales
from martwright.operators.unions import union_with_label
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, buyers and revenue, with rolling 7-day and month-to-date revenue."""
    return revenue.compute_daily_revenue(read_sales(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by month, country and category, with all subtotals."""
    return revenue.build_sales_cube(read_sales(spark, data_dir))


def order_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order totals by country; the customer mart only has line-level averages."""
    return revenue.summarize_order_values(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by cumulative share."""
    return products.assign_abc_classes(read_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and category."""
    return products.get_monthly_top_products(read_sales(spark, data_dir))


def discount_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with list prices as of the order date, per category."""
    return products.compute_category_discounts(
        read_sales(spark, data_dir), read_table(spark, data_dir, "product_extracts")
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Compare each product's stock with its pending orders and demand in the 90 days ending on `as_of`."""
    return products.days_of_cover(
        read_table(spark, data_dir, "raw_products"), read_sales(spark, data_dir), as_of
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        customers.build_rfm_profiles(read_sales(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.retention(read_table(spark, data_dir, "raw_orders"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the counts and durations of order status transitions."""
    return fulfilment.summarize_status_transitions(
        read_table(spark, data_dir, "order_updates")
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per month and category, and merge them to estimate distinct buyers at every grain."""
    layer = Warehouse(spark, warehouse).layer("sketches")
    return sketches.estimate_distinct_buyers(
        layer.replace(
            "buyers", sketches.build_buyer_sketches(read_sales(spark, data_dir))
        )
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per category."""
    return sketches.estimate_amount_quantiles(read_sales(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers with at least 1% of the rows in the order tables, without counting every id."""
    return union_with_label(
        "dimension",
        {
            "product": sketches.find_heavy_hitters(
                read_table(spark, data_dir, "raw_order_items"), "product_id"
            ),
            "customer": sketches.find_heavy_hitters(
                read_table(spark, data_dir, "raw_orders"), "customer_id"
            ),
        },
    )
