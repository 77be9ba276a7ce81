"""Export source tables as CSV directories, or as a sample that preserves referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    xxhash64,
)

from martwright.functions.money import sum_or_zero
from martwright.operators.cleaning import get_string_columns
from martwright.operators.differences import compare_row_frequencies
from martwright.operators.joins import skew_join
from martwright.schemas import Tables
from martwright.session import map_concurrently
from martwright.sources.csv_files import read_csv, replace_csv
from martwright.sources.warehouse import Layer


def export_tables(
    spark: SparkSession, tables: Tables, folder: str, compression: str | None = None
) -> Tables:
    """Write each table as CSV to `<folder>/<name>`, overwriting any previous export, and read it back."""

    def export_table(name: str) -> DataFrame:
        df = tables[name]
        path = replace_csv(df, folder, name, compression)
        return read_csv(spark, path, df.schema, multi_line=bool(get_string_columns(df)))

    return map_concurrently(spark, tables, export_table)


def audit_export(source_df: DataFrame, exported_df: DataFrame) -> DataFrame:
    """Return one row with the export's row, null and character counts, and the unmatched row count for both sides."""
    source_count = col("left_copies")
    exported_count = col("right_copies")
    null_count = sum(
        (isnull(name).cast("bigint") for name in source_df.columns), lit(0)
    )
    char_count = sum(
        (coalesce(length(name), lit(0)) for name in get_string_columns(source_df)),
        lit(0),
    )
    return compare_row_frequencies(source_df, exported_df).agg(
        sum_or_zero(exported_count).alias("row_count"),
        sum_or_zero(null_count * exported_count).alias("null_cells"),
        sum_or_zero(char_count * exported_count).alias("text_chars"),
        sum_or_zero(F.abs(exported_count - source_count)).alias("rows_differing"),
    )


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a deterministic sampling predicate based only on a hash of `customer_id` and the seed."""
    return isnotnull("customer_id") & (
        pmod(xxhash64(lit(seed), "customer_id"), 2**30) < fraction * 2**30
    )


def write_linked_subset(
    sources: Tables, layer: Layer, fraction: float = 0.1, seed: int = 1
) -> Tables:
    """Write a sample of customers with all their distinct orders, those orders' items and the referenced products."""
    in_sample = is_sampled(fraction, seed)
    table_files = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table_files[name] = layer.write(name, df.select(*sources[name].columns))
        return layer.open(name, table_files[name])

    customers = write_table("customers", sources["customers"].filter(in_sample))
    orders = write_table(
        "orders",
        skew_join(
            sources["orders"].filter(in_sample), customers, "customer_id", "left_semi"
        ).distinct(),
    )
    order_ids = orders.select("order_id").distinct()
    items = write_table(
        "order_items",
        skew_join(
            sources["order_items"], order_ids, "order_id", "left_semi"
        ).distinct(),
    )
    product_ids = items.select("product_id").distinct()
    products = write_table(
        "products", sources["products"].join(product_ids, "product_id", "left_semi")
    )
    layer.commit(table_files)
    return {
        "orders": orders,
        "order_items": items,
        "customers": customers,
        "products": products,
    }


def count_rows_per_customer(tables: Tables) -> DataFrame:
    """Count the order rows and item rows for each customer."""
    order_counts = (
        tables["orders"]
        .groupBy("customer_id", "order_id")
        .agg(count("*").alias("orders"))
    )
    item_counts = (
        tables["order_items"].groupBy("order_id").agg(count("*").alias("items"))
    )
    customer_counts = (
        skew_join(order_counts, item_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("orders").alias("order_rows"), F.sum("items").alias("item_rows"))
    )
    return (
        tables["customers"]
        .select("customer_id")
        .join(customer_counts, "customer_id", "left")
        .fillna(0)
    )
