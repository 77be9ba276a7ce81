"""Predict which customers will order again soon from their order recency, frequency and tenure."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    log1p,
    when,
)

from martwright.learning.logistic import fit_weights, probability
from martwright.sources.warehouse import Layer

HORIZON_DAYS = 90


def build_customer_snapshot(purchases: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate each buyer's orders before `as_of_date`, and label whether they `ordered_again` within the horizon."""
    age_days = datediff(lit(as_of_date), "order_date")
    return (
        purchases.filter(age_days > -HORIZON_DAYS)
        .groupBy("customer_id", "order_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("age"),
            bool_or(age_days <= 0).alias("ahead"),
        )
        .groupBy("customer_id")
        .agg(
            count("age").alias("past_orders"),
            count_if(col("age") <= 90).alias("orders_in_quarter"),
            count_if(col("age") <= 365).alias("orders_in_year"),
            F.min("age").alias("days_since_last"),
            F.max("age").alias("days_since_first"),
            bool_or("ahead").alias("ordered_again"),
        )
        .filter("past_orders > 0")
    )


def train(purchases: DataFrame, as_of_date: date, layer: Layer) -> None:
    """Train on the latest complete horizon before `as_of_date`; orders on or after that date are excluded."""
    examples = build_customer_snapshot(
        purchases, as_of_date - timedelta(days=HORIZON_DAYS)
    )
    layer.replace("weights", fit_weights(examples, _build_features(), "ordered_again"))


def score(purchases: DataFrame, as_of_date: date, layer: Layer) -> DataFrame:
    likelihood = probability(layer.read("weights"), _build_features()).alias(
        "likelihood"
    )
    return build_customer_snapshot(purchases, as_of_date).select(
        "customer_id", "past_orders", "ordered_again", likelihood
    )


def _build_features() -> dict[str, Column]:
    count_cols = (
        "past_orders",
        "orders_in_quarter",
        "orders_in_year",
        "days_since_last",
        "days_since_first",
    )
    # Time since the last order, relative to the customer's typical interval between orders.
    overdue = expr(
        "days_since_last * past_orders / (days_since_first - days_since_last + 90)"
    )
    return {**{name: log1p(name) for name in count_cols}, "overdue": log1p(overdue)}
