"""Anomaly detection for outliers that the quality gates do not catch."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    dayofweek,
    explode,
    isnotnull,
    sequence,
    when,
)

from martwright.functions.dates import iso_date
from martwright.functions.logic import first_matching_label
from martwright.operators.joins import skew_join
from martwright.operators.ordered import exact_quantiles
from martwright.sources.scratch import materialize


def detect_price_anomalies(items: DataFrame, factor: int = 5) -> DataFrame:
    """Return staged items whose price is non-positive or more than `factor` times above or below the product median."""
    price = col("unit_price")
    median = col("usual_price")
    valid_items = items.filter((price > 0) & isnotnull("product_id"))
    median_prices = exact_quantiles(
        valid_items, ["product_id"], "unit_price", {"usual_price": Fraction(1, 2)}
    )
    anomaly = first_matching_label(
        {
            "not_positive": price <= 0,
            "too_high": price > median * factor,
            "too_low": price * factor < median,
        }
    )
    return (
        skew_join(items, median_prices, "product_id", "left")
        .select(
            "item_id", "order_id", "product_id", price, median, anomaly.alias("anomaly")
        )
        .filter("anomaly IS NOT NULL")
    )


def detect_volume_anomalies(orders: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Compare each day's order count with the mean for the same weekday over the previous `lookback_weeks` weeks.

    Days with no orders are included because they may indicate an outage. The window runs over daily aggregates,
    so its size depends on the date range rather than the data volume.
    """
    daily_counts = materialize(
        orders.select("order_id", iso_date("order_date").alias("order_date"))
        .dropna()
        .groupBy("order_date")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    date_spine = daily_counts.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    window = (
        Window.partitionBy(dayofweek("order_date"))
        .orderBy("order_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    count = col("order_count")
    baseline = col("baseline")
    conditions = {
        "unknown": baseline.isNull(),
        "low": count < baseline / 2,
        "high": count > baseline * 2,
    }
    return (
        date_spine.select(explode("days").alias("order_date"))
        .join(daily_counts, "order_date", "left")
        .fillna(0, ["order_count"])
        .withColumn(
            "baseline",
            when(F.count("*").over(window) == lookback_weeks, avg(count).over(window)),
        )
        .withColumn("verdict", first_matching_label(conditions, "normal"))
    )
