"""Recommend products a customer has not yet purchased, based on the purchases of similar customers.

Matrix factorisation would score every customer against every product, and item-to-item similarity would generate
all pairs of a customer's products. Instead, customers are clustered by label propagation (Raghavan, Albert and
Kumara, 2007). Every step is linear in the number of purchases, even if an account has bought the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    max_by,
    row_number,
    sequence,
    struct,
)

from martwright.operators.joins import skew_join
from martwright.operators.ordered import with_position
from martwright.session import get_task_count
from martwright.sources.scratch import materialize

# Smoothing term added to each customer's order line count, so low-activity customers have little effect on their group.
PRIOR_LINES = 10

# Weights are fixed-point integers (millionths), so that sums and ties do not depend on row order.
_WEIGHT_SCALE = 1_000_000
_POSITIONS_PER_ROW = 1024


def recommend(sales: DataFrame, top_k: int = 10, iterations: int = 2) -> DataFrame:
    """Return each buyer's `top_k` products among those purchased only by others, with position and score.

    A product's score is its share of all purchases plus the sum of its shares of each group member's purchases.
    """
    interactions = materialize(
        sales.groupBy("customer_id", "product_id").agg(count("*").alias("times"))
    )
    customers = interactions.groupBy("customer_id").agg(
        count("*").alias("owns"), F.sum("times").alias("lines")
    )
    products = interactions.groupBy("product_id").agg(count("*").alias("buyers"))
    customer_count, purchase_count = customers.agg(count("*"), F.sum("owns")).first()

    # `typical` is a TF-IDF weight: high when a customer buys a product often and few other customers buy it.
    purchases = materialize(
        skew_join(
            skew_join(interactions, customers, "customer_id"), products, "product_id"
        ).select(
            *interactions.columns,
            _to_fixed_point(col("times") * log1p(customer_count / col("buyers"))).alias(
                "typical"
            ),
            _to_fixed_point(col("times") / (col("lines") + PRIOR_LINES)).alias("share"),
        )
    )
    customer_groups = materialize(
        cluster_customers(purchases, iterations).join(customers, "customer_id")
    )

    global_scores = products.select(
        "product_id", (col("buyers") / purchase_count).alias("score")
    )
    group_shares = (
        skew_join(purchases, customer_groups, "customer_id")
        .groupBy("group", "product_id")
        .agg(F.sum("share"))
    )
    group_scores = skew_join(
        group_shares.toDF("group", "product_id", "share"), global_scores, "product_id"
    ).select(
        "group",
        "product_id",
        (col("score") + col("share") / _WEIGHT_SCALE).alias("score"),
    )
    candidates = _get_top_candidates(
        customer_groups,
        group_scores.unionByName(global_scores, allowMissingColumns=True),
        top_k,
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(col("position") <= top_k)
    )


def cluster_customers(purchases: DataFrame, iterations: int) -> DataFrame:
    """Assign each customer a `group` by label propagation, starting from the ID of their top TF-IDF product.

    Each iteration assigns every product to the group with the highest weighted vote for it, then assigns every
    customer to the group whose products have the highest total TF-IDF weight for that customer.
    """
    customer_groups = _select_top_group(
        purchases.withColumnRenamed("product_id", "group"), "customer_id", "typical"
    )
    for _ in range(iterations):
        product_groups = _assign_group_by_vote(
            skew_join(purchases, customer_groups, "customer_id"),
            "product_id",
            col("times") * col("share"),
        )
        customer_groups = _assign_group_by_vote(
            skew_join(purchases, product_groups, "product_id"),
            "customer_id",
            col("typical"),
        )
    return customer_groups


def _assign_group_by_vote(df: DataFrame, key_col: str, weight: Column) -> DataFrame:
    return _select_top_group(
        df.groupBy(key_col, "group").agg(F.sum(weight).alias("votes")), key_col, "votes"
    )


def _select_top_group(df: DataFrame, key_col: str, weight_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(
        max_by("group", struct(weight_col, "group")).alias("group")
    )


def _to_fixed_point(value: Column) -> Column:
    return (value * _WEIGHT_SCALE).cast("bigint")


def _get_top_candidates(
    customer_groups: DataFrame, product_scores: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's top candidates from their group's ranking and the global ranking (null `group`).

    Enough rows are taken from each ranking to leave `top_k` products even if all of the customer's purchases are
    among them. Lower-ranked products cannot outscore these, so no possible recommendation is missed.
    """
    ranked_products = with_position(
        product_scores, [desc("score"), "product_id"], by=["group"]
    )
    start = col("start")
    max_position = col("owns") + top_k
    customer_positions = (
        customer_groups.withColumn("group", explode(array("group", lit(None))))
        .withColumn(
            "start", explode(sequence(lit(1), max_position, lit(_POSITIONS_PER_ROW)))
        )
        .repartition(get_task_count(customer_groups.sparkSession))
        .withColumn(
            "position",
            explode(
                sequence(start, least(start + _POSITIONS_PER_ROW - 1, max_position))
            ),
        )
    )
    join_key = struct("group", "position").alias("place")
    # Spark's size estimate ignores the rows added by explode, so without the hint it might broadcast this side.
    customer_positions = customer_positions.select("customer_id", join_key).hint(
        "merge"
    )
    return skew_join(
        customer_positions,
        ranked_products.select(join_key, "product_id", "score"),
        "place",
    )
