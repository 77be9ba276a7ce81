"""Customer RFM (recency, frequency, monetary value) scoring and cohort retention."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    month,
    year,
)

from martwright.functions.dates import month_start
from martwright.functions.money import total_or_zero
from martwright.models.lines import is_revenue_order
from martwright.models.staging import stage_orders
from martwright.operators.ordered import exact_quantiles
from martwright.schemas import TOTAL
from martwright.sources.scratch import materialize


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return revenue-generating source orders with a non-null id, customer and date. Does not deduplicate."""
    return (
        stage_orders(orders)
        .filter(is_revenue_order())
        .dropna(subset=["customer_id", "order_date"])
    )


def build_rfm_profiles(sales: DataFrame) -> DataFrame:
    """Compute recency, order count and revenue per customer, excluding undated sales.

    Recency is the number of days from the customer's latest order to the latest order overall.
    """
    customers = materialize(
        sales.filter("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("total_orders"),
            total_or_zero("line_total").alias("revenue"),
        )
    )
    latest_order_date = lit(customers.agg(F.max("last_order")).first()[0]).cast("date")
    recency = datediff(latest_order_date, "last_order").alias("recency_days")
    return customers.select("customer_id", recency, "total_orders", "revenue")


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score recency, frequency and revenue from 1 to 5, adding a point per 20% of customers who are strictly worse.

    This is equivalent to counting the quintile boundaries a value exceeds, so twelve exact quantiles determine
    all scores without a global ranking.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": col("revenue"),
    }
    quintiles = {f"fifth_{i}": Fraction(i, 5) for i in range(1, 5)}
    values = profiles.select(
        *[metric.cast(TOTAL).alias(score_col) for score_col, metric in metrics.items()]
    )
    quantiles = exact_quantiles(
        values.unpivot([], None, "score", "merit"), ["score"], "merit", quintiles
    )
    cutoffs = {
        row.score: [row[quintile] for quintile in quintiles]
        for row in quantiles.collect()
    }

    def compute_score(score_col: str) -> Column:
        return sum(
            (
                (metrics[score_col] > cutoff).cast("int")
                for cutoff in cutoffs.get(score_col, ())
            ),
            lit(1),
        )

    return profiles.withColumns(
        {score_col: compute_score(score_col) for score_col in metrics}
    )


def retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, counting each customer once per active month."""
    first_month = array_min("months")
    return (
        filter_purchases(orders)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .groupBy("customer_id")
        .agg(collect_list("month").alias("months"))
        .select(first_month.alias("cohort_month"), explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            (_month_number("month") - _month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)
