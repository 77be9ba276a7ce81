"""Machine learning jobs that run on a directory of input tables.

Jobs that take a `cutoff` train only on data before that date and return predictions alongside the later
actual outcomes, so that model quality can be evaluated.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.analytics.customers import build_rfm_profiles, filter_purchases
from martwright.learning import (
    cancellation,
    categories,
    demand,
    recommendations,
    repurchase,
    segments,
)
from martwright.models.lines import read_sales, read_staged_table
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

CUTOFF = date(2025, 10, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Train and save a five-segment model on recency, order count and revenue, and assign each buyer a segment."""
    profiles = build_rfm_profiles(read_sales(spark, data_dir))
    layer = Warehouse(spark, warehouse).layer("segment_model")
    segments.train(profiles, layer)
    return segments.assign(profiles, layer)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save a cancellation model, and score orders placed on or after `cutoff`."""
    staged_tables = [
        read_staged_table(spark, data_dir, entity) for entity in ("orders", "customers")
    ]
    orders = materialize(cancellation.build_labelled_orders(*staged_tables))
    layer = Warehouse(spark, warehouse).layer("cancellation_model")
    cancellation.train(orders.filter(col("order_date") < cutoff), layer)
    scored_orders = cancellation.score(
        orders.filter(col("order_date") >= cutoff), layer
    )
    return scored_orders.select("order_id", "cancelled", "risk")


def repurchase_likelihood(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save a 90-day repurchase model, and score customers to identify those at risk of churn."""
    orders = filter_purchases(read_table(spark, data_dir, "raw_orders"))
    layer = Warehouse(spark, warehouse).layer("repurchase_model")
    repurchase.train(orders, cutoff, layer)
    return repurchase.score(orders, cutoff, layer)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Save the top ten recommendations for each buyer, excluding products they have already purchased."""
    training_sales = read_sales(spark, data_dir).filter(col("order_date") < cutoff)
    return (
        Warehouse(spark, warehouse)
        .layer("recommendations")
        .replace("products", recommendations.recommend(training_sales))
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily units per category."""
    return demand.forecast_units(read_sales(spark, data_dir), cutoff)


def product_category_suggestions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Train and save a product name classifier to suggest values for missing categories that fail the mart checks."""
    products = read_table(spark, data_dir, "raw_products")
    extracts = read_table(spark, data_dir, "product_extracts")
    named_products = categories.prepare_named_products(products, extracts)
    layer = Warehouse(spark, warehouse).layer("category_model")
    categories.train(
        named_products.filter("category IS NOT NULL AND NOT held_out"), layer
    )
    return categories.suggest_categories(named_products, layer).select(
        "product_id", "category", "held_out", "suggested_category"
    )
