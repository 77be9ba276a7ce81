"""The order line view used by all marts and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, octet_length

from martwright.functions.money import sum_or_zero
from martwright.models.staging import stage
from martwright.operators.cleaning import (
    deduplicate_tables,
    deduplicate_tables_by_order,
)
from martwright.operators.id_sets import semi_join_ids
from martwright.schemas import Tables
from martwright.session import enable_skew_splitting
from martwright.sources.tables import read_raw, read_table

LINE_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "customer_id",
    "customer_name",
    "country",
    "item_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "line_total",
)
CUSTOMER_ATTRIBUTE_COLUMNS = ("customer_name", "country")

# Memory limit for broadcasting product ids and their categories: about three million products.
MAX_CATALOGUE_BYTES = 160 * 2**20
_BYTES_PER_PRODUCT = 40


def order_lines(
    staged: Tables, by_order: bool = True, keep: Sequence[str] = (), buyers: bool = True
) -> DataFrame:
    """Join order items to orders, customers and products, dropping unmatched rows. `unit_price` is the price paid.

    The two large sides are joined last, on `order_id`. This leaves the result partitioned by order, so counting
    distinct orders downstream needs no further shuffle of the lines. Each join uses a different key, so adaptive
    query execution can split partitions skewed by the guest account, a best-selling product or a very large order.

    With `by_order=False`, products are joined last to avoid shuffling product names with the items. `keep` lists
    extra order or product columns. `buyers=False` avoids shuffling orders by customer and requires unique customer
    ids. It leaves `CUSTOMER_ATTRIBUTE_COLUMNS` null until `with_customer_attributes` populates them.
    """
    enable_skew_splitting(staged["orders"].sparkSession)
    extra_product_columns = [
        name for name in keep if name in staged["products"].columns
    ]
    products = staged["products"].select(
        "product_id", "product_name", "category", *extra_product_columns
    )
    if buyers:
        orders = staged["orders"].join(
            _select_customer_attributes(staged["customers"]), "customer_id"
        )
    else:
        null_columns = dict.fromkeys(
            CUSTOMER_ATTRIBUTE_COLUMNS, lit(None).cast("string")
        )
        # Without the hint, Spark broadcasts these narrow orders, and counting them then shuffles more than the items.
        orders = (
            semi_join_ids(staged["orders"], staged["customers"], "customer_id")
            .withColumns(null_columns)
            .hint("merge")
        )
    if not by_order:
        return (
            staged["order_items"]
            .join(orders, "order_id")
            .join(products, "product_id")
            .select(*LINE_COLUMNS, *keep)
        )
    items = staged["order_items"].join(products, "product_id")
    return items.join(orders, "order_id").select(*LINE_COLUMNS, *keep)


def _select_customer_attributes(customers: DataFrame) -> DataFrame:
    full_name = concat("first_name", lit(" "), "last_name")
    return customers.select("customer_id", full_name.alias("customer_name"), "country")


def with_customer_attributes(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Populate `CUSTOMER_ATTRIBUTE_COLUMNS` with a left join on `customer_id`."""
    return (
        df.drop(*CUSTOMER_ATTRIBUTE_COLUMNS)
        .join(_select_customer_attributes(customers), "customer_id", "left")
        .select(df.columns)
    )


def build_category_lookup(products: DataFrame) -> DataFrame:
    """Return the products for a category-only join, with a broadcast hint if the ids and categories are small enough.

    Spark estimates size from the source files, so it would shuffle all items by product even when a broadcast fits.
    """
    size_bytes = sum_or_zero(
        coalesce(octet_length("category"), lit(0)) + _BYTES_PER_PRODUCT
    )
    return (
        broadcast(products)
        if products.agg(size_bytes).first()[0] <= MAX_CATALOGUE_BYTES
        else products
    )


def is_revenue_order() -> Column:
    """Return a predicate for staged orders that count as sales: status is non-null and not exactly 'cancelled'."""
    return col("status") != "cancelled"


def read_staged(spark: SparkSession, data_dir: str) -> Tables:
    """Build the four staging views directly from the source tables, without writing a landing layer."""
    return stage(deduplicate_tables(read_raw(spark, data_dir)))


def read_staged_by_order(spark: SparkSession, data_dir: str) -> Tables:
    """Build the staging views for marts, with orders and items filtered to non-null `order_id` and ready to join on it."""
    return stage(deduplicate_tables_by_order(read_raw(spark, data_dir)))


def read_staged_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Build a single staging view, for jobs that must not depend on the other source tables."""
    return stage(
        deduplicate_tables({entity: read_table(spark, data_dir, f"raw_{entity}")})
    )[entity]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revenue-generating order lines from the source tables."""
    return order_lines(read_staged(spark, data_dir)).filter(is_revenue_order())
