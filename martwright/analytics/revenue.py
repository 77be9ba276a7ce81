"""Revenue aggregations by date, country and category."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    first,
    grouping,
    grouping_id,
    isnull,
    last,
    row_number,
    struct,
    unix_date,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.money import sum_or_zero, total_or_zero
from martwright.operators.ordered import exact_quantiles
from martwright.schemas import TOTAL


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily orders, buyers and revenue, with rolling 7-day and month-to-date revenue."""
    daily_totals = (
        sales.filter("order_date IS NOT NULL")
        .groupBy("order_id", "order_date", "customer_id")
        .agg(F.sum("line_total").alias("amount"))
        .groupBy("order_date")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("customer_id").alias("customers"),
            total_or_zero("amount").alias("revenue"),
        )
    )
    # Replicate each month's last six days into the next month so that the rolling window can be partitioned by month.
    order_month = month_start("order_date")
    partition_months = array_distinct(
        array(order_month, month_start(date_add("order_date", 6)))
    )
    month_window = Window.partitionBy("month").orderBy(unix_date("order_date"))
    is_order_month = col("month") == order_month
    return (
        daily_totals.withColumn("month", explode(partition_months))
        .withColumn(
            "revenue_7d", F.sum("revenue").over(month_window.rangeBetween(-6, 0))
        )
        .withColumn(
            "revenue_month_to_date",
            F.sum(when(is_order_month, col("revenue"))).over(month_window),
        )
        .filter(is_order_month)
        .drop("month")
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Compute exact order counts, units and revenue for all eight grouping sets of month, country and category.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for month, 2 for country and 1 for category.

    A plain cube with a distinct count would shuffle every line eight times. Nearly all orders have a single month
    and country, so their counts can be pre-aggregated per cell and summed. Only orders spanning multiple months
    or countries need a distinct count of their ids in the cube.
    """
    dimensions = ("order_month", "country", "category")
    order_window = Window.partitionBy("order_id").orderBy(*dimensions)
    full_order_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_country = struct("order_month", "country")
    spans_groups = first(month_country).over(full_order_window) != last(
        month_country
    ).over(full_order_window)
    is_additive = isnull("scattered_id")
    cell_totals = (
        sales.groupBy(
            "order_id",
            month_start("order_date").alias("order_month"),
            "country",
            "category",
        )
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("amount"))
        .withColumns(
            {
                "scattered_id": when(spans_groups, col("order_id")),
                "cell_no": row_number().over(order_window),
            }
        )
        .groupBy(*dimensions, "scattered_id")
        .agg(
            count_if(is_additive).alias("orders_in_category"),
            count_if(is_additive & (col("cell_no") == 1)).alias("orders_once"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
        )
    )
    additive_count = when(grouping("category") == 1, F.sum("orders_once")).otherwise(
        F.sum("orders_in_category")
    )
    return (
        cell_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            (additive_count + count_distinct("scattered_id")).alias("total_orders"),
            sum_or_zero("units").alias("units_sold"),
            total_or_zero("amount").alias("total_revenue"),
        )
        .select("rolled_up", *dimensions, "total_orders", "units_sold", "total_revenue")
    )


def summarize_order_values(sales: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of order totals per country."""
    orders = sales.groupBy("order_id", "customer_id", "country").agg(
        sum_or_zero("line_total").alias("value")
    )
    quantiles = {"median_value": Fraction(1, 2), "p90_value": Fraction(9, 10)}
    return exact_quantiles(orders, ["country"], "value", quantiles).select(
        "country",
        col("value_count").alias("total_orders"),
        (col("value_sum").cast("double") / col("value_count")).alias("mean_value"),
        *[col(name).cast(TOTAL) for name in quantiles],
    )
