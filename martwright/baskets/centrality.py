"""Weighted PageRank on the product co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from martwright.baskets.cooccurrence import Baskets
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize, release_materialized

# Maximum number of product scores to broadcast, and maximum basket size to expand into edges.
MAX_BROADCAST_PRODUCTS = 4_000_000
MAX_PAIRED_BASKET = 12


def copurchase_rank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's neighbour count and PageRank score, weighting edges by the number of shared baskets.

    Small baskets are materialized once as edges, sorted by destination product. Each iteration looks up the source
    scores with a broadcast join and shuffles about one row per product.

    No edges are built for larger baskets, or for any basket if there are too many scores to broadcast. Instead, each
    product adds its weight-normalized score to a basket total and receives that total minus its own contribution.
    In both cases, an iteration is linear in the number of basket items.
    """
    products = materialize(
        baskets.contents()
        .groupBy("product_id")
        .agg(expr("sum(basket_size - 1) AS weight"))
    )
    product_count, isolated_count = products.selectExpr(
        "greatest(count(*), 1)", "count_if(weight = 0)"
    ).first()
    can_broadcast = product_count - isolated_count <= MAX_BROADCAST_PRODUCTS
    use_edges = (
        lit(can_broadcast)
        & (col("blocks") == 1)
        & (col("group_size") <= MAX_PAIRED_BASKET)
    )
    multi_item_baskets = baskets.blocks.filter("group_size > 1")
    edges = materialize(_build_edges(multi_item_baskets.filter(use_edges)))
    pooled = materialize(
        multi_item_baskets.filter(~use_edges).select("order_id", "members")
    )

    # Isolated products all have the same score and redistribute it uniformly, so it can be tracked on the driver.
    isolated_score = 1 / product_count
    scores = products.filter("weight > 0").withColumn("score", lit(isolated_score))
    for _ in range(iterations):
        isolated_score = (
            1 - damping + damping * isolated_count * isolated_score
        ) / product_count
        contribs = scores.select(
            "product_id", (col("score") / col("weight")).alias("given")
        )
        contribs = broadcast(contribs) if can_broadcast else contribs
        messages = (
            skew_join(edges, contribs, "product_id")
            .select("receiver", "given")
            .union(_build_pooled_contributions(pooled, contribs))
        )
        incoming = messages.groupBy(col("receiver").alias("product_id")).agg(
            F.sum("given").alias("received")
        )
        score = isolated_score + damping * col("received")
        updated_scores = products.join(incoming, "product_id").select(
            *products.columns, score.alias("score")
        )
        previous_scores = scores
        scores = materialize(updated_scores)
        release_materialized(previous_scores)
    release_materialized(edges, pooled)

    connected = scores.join(baskets.neighbour_counts(), "product_id").select(
        "product_id", "neighbours", "score"
    )
    return connected.union(
        products.filter("weight = 0").select("product_id", lit(0), lit(isolated_score))
    )


def _build_edges(baskets: DataFrame) -> DataFrame:
    """Build an edge from `product_id` to `receiver` for every ordered pair of distinct products in each basket."""
    pairs = baskets.selectExpr("members", "explode(members) AS receiver").selectExpr(
        "receiver", "explode(members) AS product_id"
    )
    rebalanced = pairs.filter("receiver != product_id").hint("rebalance", "receiver")
    return rebalanced.sortWithinPartitions("receiver", "product_id")


def _build_pooled_contributions(pooled: DataFrame, contribs: DataFrame) -> DataFrame:
    """Emit two rows per basket and product: the basket total and the product's own contribution, negated."""
    item_contribs = skew_join(
        pooled.select("order_id", explode("members").alias("product_id")),
        contribs,
        "product_id",
    )
    basket_totals = item_contribs.groupBy("order_id").agg(
        F.sum("given").alias("pooled")
    )
    gross_contribs = skew_join(pooled, basket_totals, "order_id").select(
        explode("members"), "pooled"
    )
    return gross_contribs.union(item_contribs.select("product_id", -col("given")))
