"""Audit reports for diagnosing failed checks and finding rows that the models silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from martwright.functions.logic import first_matching_label
from martwright.functions.money import total, total_or_zero
from martwright.functions.text import concat_matching_names, trim_spaces
from martwright.models.lines import is_revenue_order
from martwright.operators.differences import compare_row_frequencies
from martwright.operators.joins import skew_join
from martwright.schemas import ORDER_STATUSES, TOTAL, Tables


def audit_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate `key` value with its row count and the columns that have conflicting values.

    Duplicates are detected from the key column alone; only the matching rows are compared across all columns.
    """
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in df.columns
        if name != key
    }
    return (
        skew_join(df, duplicate_keys, key, "left_semi")
        .groupBy(col(key).cast("string").alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
        )
    )


def audit_status_values(landing_orders: DataFrame) -> DataFrame:
    """Return each distinct status and whether it is valid in landing (untrimmed) and staging (trimmed)."""
    validity_flags = {
        f"passes_{layer}": isnull(column) | col(column).isin(*ORDER_STATUSES)
        for layer, column in (("landing", "status"), ("staging", "staged_status"))
    }
    return (
        landing_orders.groupBy("status")
        .agg(count("*").alias("landed_rows"), count("order_id").alias("staged_rows"))
        .select(
            "status",
            trim_spaces("status").alias("staged_status"),
            "landed_rows",
            "staged_rows",
        )
        .withColumns(validity_flags)
    )


def find_orphans(staged: Tables) -> DataFrame:
    """Return the unmatched join keys that cause the order line join to drop rows."""
    orders = staged["orders"]
    items = staged["order_items"]
    return (
        _find_unmatched_keys(
            orders, staged["customers"], "customer_id", "unknown_customer"
        )
        .union(
            _find_unmatched_keys(
                items, staged["products"], "product_id", "unknown_product"
            )
        )
        .union(
            _find_unmatched_keys(
                items,
                orders,
                "order_id",
                "unknown_order",
                if_unused="order_without_items",
            )
        )
    )


def _find_unmatched_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    if_unknown: str,
    if_unused: str | None = None,
) -> DataFrame:
    """Return keys present in only one table, labeled by problem type. Compares key counts instead of joining."""
    problem = when(col("right_copies") == 0, if_unknown).when(
        col("left_copies") == 0, if_unused
    )
    return (
        compare_row_frequencies(child_df.select(key), parent_df.select(key))
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "problem",
            f"{key} AS reference_id",
            "left_copies + right_copies AS row_count",
        )
    )


def build_revenue_bridge(staged: Tables) -> DataFrame:
    """Reconcile item revenue to mart revenue, grouped by whether it is dropped, counted once or overcounted."""
    match_flag = lit(True)
    customers = staged["customers"].select(
        "customer_id", match_flag.alias("known_customer")
    )
    products = staged["products"].select(
        "product_id", match_flag.alias("known_product")
    )
    orders = (
        skew_join(staged["orders"], customers, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            count("known_customer").alias("rows_with_customer"),
            count_if(col("known_customer") & is_revenue_order()).alias("rows_counted"),
        )
    )
    items = (
        skew_join(staged["order_items"], products, "product_id", "left")
        .groupBy("order_id", "known_product")
        .agg(count("*").alias("items"), F.sum("line_total").alias("amount"))
    )
    bridge_category = first_matching_label(
        {
            "no_order": isnull("rows_counted"),
            "no_product": isnull("known_product"),
            "no_customer": col("rows_with_customer") == 0,
            "not_counted": col("rows_counted") == 0,
            "counted_once": col("rows_counted") == 1,
        },
        "counted_repeatedly",
    )
    return (
        items.join(orders, "order_id", "left")
        .groupBy(bridge_category.alias("fate"))
        .agg(
            F.sum("items").alias("item_rows"),
            total_or_zero("amount").alias("item_revenue"),
            total_or_zero(
                when(col("known_product"), expr("amount * rows_counted"))
            ).alias("mart_revenue"),
        )
    )


def find_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return staged orders whose `total_amount` does not match the sum of their staged items to the cent."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_rows"), total("line_total").alias("items_total")
    )
    difference = (col("total_amount") - col("items_total")).cast(TOTAL)
    return (
        skew_join(orders, item_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            "item_rows",
            "items_total",
            difference.alias("difference"),
        )
        .fillna(0, ["item_rows"])
        .filter("difference IS DISTINCT FROM 0")
    )
