"""Product revenue rankings, discounts and stock cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.logic import first_matching_label
from martwright.functions.money import sum_or_zero, total_or_zero
from martwright.operators.joins import as_of_join
from martwright.operators.ordered import with_running_totals

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and add their cumulative revenue share and ABC class."""
    revenue = (
        sales.groupBy("product_id")
        .agg(total_or_zero("line_total").alias("revenue"))
        .filter("revenue > 0")
    )
    amounts = {"position": lit(1), "so_far": col("revenue")}
    ranked = with_running_totals(revenue, [desc("revenue"), "product_id"], amounts)
    cumulative = col("so_far")
    total = col("so_far_total")
    classes = {
        name: (cumulative - col("revenue")) * 100 < total * threshold
        for name, threshold in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        first_matching_label(classes, "C").alias("abc_class"),
    )


def get_monthly_top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per month and category. Each task keeps only its local top N per group."""
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        sales.filter("order_date IS NOT NULL")
        .groupBy(
            month_start("order_date").alias("order_month"),
            "category",
            "product_id",
            "product_name",
        )
        .agg(
            sum_or_zero("quantity").alias("units_sold"),
            total_or_zero("line_total").alias("revenue"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "order_month",
            "category",
            "position",
            "product_id",
            "product_name",
            "units_sold",
            "revenue",
        )
    )


def compute_category_discounts(
    sales: DataFrame, product_extracts: DataFrame
) -> DataFrame:
    """Compare actual revenue with list-price revenue per category, using list prices as of the order date."""
    prices = product_extracts.select(
        "product_id", "extracted_on", col("unit_price").alias("list_price")
    )
    is_priced = expr("list_price > 0 AND quantity > 0 AND unit_price > 0")
    return (
        as_of_join(sales, prices, "product_id", "order_date", "extracted_on")
        .groupBy("category")
        .agg(
            count_if(is_priced).alias("priced_lines"),
            (count("*") - count_if(is_priced)).alias("unpriced_lines"),
            count_if(is_priced & expr("unit_price < list_price")).alias(
                "discounted_lines"
            ),
            total_or_zero(when(is_priced, expr("quantity * list_price"))).alias(
                "list_revenue"
            ),
            total_or_zero(when(is_priced, col("line_total"))).alias("paid_revenue"),
        )
    )


def days_of_cover(products: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Compute days of cover per product from stock net of pending units and trailing 90-day demand."""
    is_recent = col("order_date").between(as_of - timedelta(days=89), as_of)
    is_pending = col("status") == "pending"
    demand = (
        sales.filter(is_recent | is_pending)
        .groupBy("product_id")
        .agg(
            F.sum(when(is_pending, col("quantity"))).alias("pending_units"),
            F.sum(when(is_recent, col("quantity"))).alias("units_90d"),
        )
    )
    available = col("stock") - col("pending_units")
    cover = when(
        available.isNotNull() & (col("units_90d") > 0),
        90 * greatest(available, lit(0)) / col("units_90d"),
    )
    return (
        products.select("product_id", "stock")
        .join(demand, "product_id", "left")
        .fillna(0, ["pending_units", "units_90d"])
        .withColumns({"days_of_cover": cover, "oversold": available < 0})
    )
