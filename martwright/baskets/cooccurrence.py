"""Exact product co-occurrence counts that avoid enumerating all pairs in very large baskets.

An ordinary basket is stored as one short array and expanded into pairs directly. Large baskets are split across
rows, and each product's largest baskets are deferred: they are only probed for pairs found elsewhere. A bulk
order containing the whole catalogue therefore costs one lookup per pair, and the results remain exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from martwright.operators.joins import skew_join
from martwright.operators.pairs import (
    BLOCK_SIZE,
    build_member_blocks,
    explode_block_pairs,
)
from martwright.sources.scratch import materialize

PAIR_COLUMNS = ["product_a", "product_b"]


class Baskets:
    """Baskets materialized once from order items. A basket is large if it has more than `block_size` products."""

    def __init__(self, items: DataFrame, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self.blocks = materialize(
            self._as_blocks(items.select("order_id", "product_id").dropna().distinct())
        )
        self.ordinary = self.blocks.filter("blocks = 1").select("order_id", "members")
        self.large_contents = self.blocks.filter("blocks > 1").selectExpr(
            "order_id", "explode(members) AS product_id"
        )
        ordinary_count, large_count = self.blocks.selectExpr(
            "count_if(blocks = 1)", "count(DISTINCT IF(blocks > 1, order_id, NULL))"
        ).first()
        self.count = ordinary_count + large_count
        self.has_large = large_count > 0

    def contents(self) -> DataFrame:
        """Return one row per basket and product, with the basket size."""
        return self.blocks.selectExpr(
            "order_id", "explode(members) AS product_id", "group_size AS basket_size"
        )

    def pair_counts(self, min_baskets: int) -> DataFrame:
        """Return basket counts for pairs `product_a` < `product_b` that co-occur in at least `min_baskets` baskets.

        For each product, the top `min_baskets` - 1 large baskets by size are deferred. Every frequent pair is still
        generated from its smallest shared basket, which cannot have been deferred for either product.
        """
        pairs = self._ordinary_pairs()
        if not self.has_large:
            return (
                pairs.groupBy(*PAIR_COLUMNS)
                .agg(count("*").alias("baskets"))
                .filter(col("baskets") >= min_baskets)
            )
        deferred, remaining = self._set_aside(min_baskets - 1)
        pairs = pairs.union(
            self._tiled_pairs(remaining, remaining).filter("product_a < product_b")
        )
        counts = materialize(
            pairs.groupBy(*PAIR_COLUMNS).agg(count("*").alias("baskets"))
        )
        deferred_matches = _match_deferred_baskets(
            counts, deferred, "product_a", self.large_contents
        )
        deferred_matches = deferred_matches.union(
            _match_deferred_baskets(counts, deferred, "product_b", remaining)
        )
        return (
            counts.union(deferred_matches.withColumn("baskets", lit(1)))
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct products co-purchased with each product, omitting products that have none.

        A product's largest large basket contributes its size minus one, without enumerating its pairs. Neighbours
        from other baskets are added only if they are not also in that basket.
        """
        symmetric_pairs_expr = "stack(2, product_a, product_b, product_b, product_a)"
        pairs = (
            self._ordinary_pairs()
            .distinct()
            .selectExpr(symmetric_pairs_expr)
            .toDF(*PAIR_COLUMNS)
        )
        if not self.has_large:
            return pairs.groupBy(col("product_a").alias("product_id")).agg(
                count("*").alias("neighbours")
            )
        deferred, remaining = self._set_aside(1)
        pairs = materialize(
            pairs.union(self._tiled_pairs(remaining, self.large_contents)).distinct()
        )
        double_counted = _match_deferred_baskets(
            pairs, deferred, "product_a", self.large_contents
        )
        return (
            deferred.selectExpr("product_id", "basket_size - 1 AS neighbours")
            .union(pairs.selectExpr("product_a", "1"))
            .union(double_counted.selectExpr("product_a", "-1"))
            .groupBy("product_id")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    def _as_blocks(self, items: DataFrame) -> DataFrame:
        return build_member_blocks(
            items.select("order_id", "product_id"),
            "order_id",
            "product_id",
            self._block_size,
        )

    def _ordinary_pairs(self) -> DataFrame:
        return self.ordinary.selectExpr(
            "members", "posexplode(members) AS (place, product_a)"
        ).selectExpr(
            "product_a",
            "explode(slice(members, place + 2, size(members))) AS product_b",
        )

    def _set_aside(self, top_n: int) -> tuple[DataFrame, DataFrame]:
        """Split large-basket items into deferred rows (each product's `top_n` largest baskets) and remaining rows."""
        size_window = Window.partitionBy("product_id").orderBy(
            desc("basket_size"), "order_id"
        )
        items = self.contents().filter(col("basket_size") > self._block_size)
        deferred = materialize(
            items.withColumn("rank", row_number().over(size_window)).filter(
                col("rank") <= top_n
            )
        )
        return deferred, self.large_contents.join(
            deferred, ["order_id", "product_id"], "left_anti"
        )

    def _tiled_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        block_pairs = skew_join(
            self._as_blocks(left).selectExpr("order_id", "members AS product_a"),
            self._as_blocks(right).selectExpr("order_id", "members AS product_b"),
            "order_id",
        )
        return (
            explode_block_pairs(block_pairs, *PAIR_COLUMNS)
            .filter("product_a != product_b")
            .select(*PAIR_COLUMNS)
        )


def _match_deferred_baskets(
    pairs: DataFrame, deferred: DataFrame, side: str, items: DataFrame
) -> DataFrame:
    """Return each pair once per basket that is deferred for its `side` product and has the other product in `items`."""
    other_side = PAIR_COLUMNS[1 - PAIR_COLUMNS.index(side)]
    probes = skew_join(
        pairs, deferred.select("order_id", col("product_id").alias(side)), side
    )
    return probes.join(
        items.withColumnRenamed("product_id", other_side),
        ["order_id", other_side],
        "left_semi",
    ).select(*PAIR_COLUMNS)


def association_rules(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return frequent product pairs with their lift and their confidence in both directions."""
    support_counts = baskets.contents().groupBy("product_id").count()
    pairs = baskets.pair_counts(min_baskets)
    for side in "ab":
        pairs = skew_join(
            pairs,
            support_counts.toDF(f"product_{side}", f"holding_{side}"),
            f"product_{side}",
        )
    return pairs.selectExpr(
        *PAIR_COLUMNS,
        "baskets",
        "baskets / holding_a AS confidence_a_to_b",
        "baskets / holding_b AS confidence_b_to_a",
        f"double(baskets) * {baskets.count} / (double(holding_a) * holding_b) AS lift",
    )
