"""Predict order cancellation risk from the order amount and customer and country cancellation rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, log, log1p

from martwright.functions.text import lower_case
from martwright.learning.logistic import fit_weights, probability
from martwright.operators.cleaning import find_duplicate_keys
from martwright.operators.joins import skew_join
from martwright.sources.warehouse import Layer

# Smoothing strength: the order count at which a country's or customer's own rate weighs as much as the prior.
COUNTRY_PRIOR_ORDERS = 200
CUSTOMER_PRIOR_ORDERS = 10


def build_labelled_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep staged orders with a unique id, a date and a status, and add customer country and the `cancelled` label."""
    duplicate_keys = find_duplicate_keys(orders, "order_id")
    countries = customers.select("customer_id", lower_case("country").alias("country"))
    valid_orders = skew_join(orders, duplicate_keys, "order_id", "left_anti").dropna(
        subset=["status", "order_date"]
    )
    return (
        skew_join(valid_orders, countries, "customer_id", "left")
        .fillna("", ["country"])
        .withColumn("cancelled", col("status") == "cancelled")
        .drop("status")
    )


def train(orders: DataFrame, layer: Layer) -> None:
    """Fit a logistic regression and store its weights with the cancellation counts per country and customer."""
    files, stats_by_key = {}, {}
    base_rate = orders.selectExpr("(count_if(cancelled) + 1) / (count(*) + 2)").first()[
        0
    ]
    for key in ("country", "customer_id"):
        counts = orders.groupBy(key).agg(
            count("*").alias(f"{key}_orders"),
            count_if("cancelled").alias(f"{key}_cancelled"),
        )
        files[key] = layer.write(key, counts, base_rate=base_rate)
        stats_by_key[key] = layer.open(key, files[key])
    # Exclude each order from its customer's counts, or target leakage would make them look like a perfect predictor.
    leave_one_out = {
        "customer_id_orders": expr("greatest(customer_id_orders - 1, 0)"),
        "customer_id_cancelled": expr(
            "greatest(customer_id_cancelled - int(cancelled), 0)"
        ),
    }
    weights = fit_weights(
        _join_cancellation_stats(orders, stats_by_key).withColumns(leave_one_out),
        _build_features(base_rate),
        "cancelled",
    )
    layer.commit({**files, "weights": layer.write("weights", weights)})


def score(orders: DataFrame, layer: Layer) -> DataFrame:
    """Add a `risk` score based on `customer_id`, `country` and `total_amount`, any of which may be null or unseen."""
    model = layer.snapshot()
    risk = probability(
        model.read("weights"),
        _build_features(model.files("country").notes["base_rate"]),
    )
    stats_by_key = {key: model.read(key) for key in ("country", "customer_id")}
    return _join_cancellation_stats(orders, stats_by_key).select(
        *orders.columns, risk.alias("risk")
    )


def _join_cancellation_stats(
    orders: DataFrame, stats_by_key: dict[str, DataFrame]
) -> DataFrame:
    for key, stats in stats_by_key.items():
        orders = skew_join(orders, stats, key, "left").fillna(
            0, [f"{key}_orders", f"{key}_cancelled"]
        )
    return orders


def _build_features(base_rate: float) -> dict[str, Column]:
    def compute_smoothed_rate(
        key: str, prior_rate: Column | float, prior_orders: int
    ) -> Column:
        return (col(f"{key}_cancelled") + prior_rate * prior_orders) / (
            col(f"{key}_orders") + prior_orders
        )

    country_rate = compute_smoothed_rate("country", base_rate, COUNTRY_PRIOR_ORDERS)
    amount = greatest(col("total_amount"), lit(0))
    return {
        "log_amount": log1p(amount),
        "no_amount": amount == 0,
        "country": log(country_rate / base_rate),
        "customer": log(
            compute_smoothed_rate("customer_id", country_rate, CUSTOMER_PRIOR_ORDERS)
            / country_rate
        ),
    }
