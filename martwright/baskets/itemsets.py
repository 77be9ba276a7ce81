"""Level-wise frequent itemset mining (Apriori)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, element_at

from martwright.baskets.cooccurrence import PAIR_COLUMNS, Baskets
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize, release_materialized


def frequent_sets(baskets: Baskets, min_baskets: int = 20) -> DataFrame:
    """Find all itemsets of two or more products that appear in at least `min_baskets` baskets.

    An itemset can only be frequent if all its subsets are (Agrawal and Srikant, 1994), so each level tracks only
    the occurrences of such candidates. Nothing is explicitly collected or broadcast, whereas Spark's FP-growth
    collects the frequent items on the driver and requires each basket to fit in one row.
    """
    pairs = materialize(baskets.pair_counts(min_baskets))
    result = itemsets = pairs.select(array(*PAIR_COLUMNS).alias("products"), "baskets")
    singletons = baskets.contents().select(
        "order_id", array("product_id").alias("products")
    )
    occurrences = _find_candidate_occurrences(baskets, singletons, itemsets)
    while not (
        candidates := materialize(_generate_candidates(itemsets, pairs))
    ).isEmpty():
        previous = occurrences
        occurrences = materialize(
            _find_candidate_occurrences(baskets, occurrences, candidates)
        )
        release_materialized(previous, candidates)
        counts = occurrences.groupBy("products").agg(count("*").alias("baskets"))
        itemsets = materialize(counts.filter(col("baskets") >= min_baskets))
        result = result.union(itemsets)
    release_materialized(occurrences, candidates)
    return result.selectExpr(
        "array_join(products, ',') AS product_ids",
        "size(products) AS set_size",
        "baskets",
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate the candidates of size k + 1 whose subsets of size k are all in `itemsets`."""
    extended = skew_join(
        itemsets.withColumn("product_a", element_at("products", -1)),
        pairs.select(*PAIR_COLUMNS),
        "product_a",
    )
    extended = extended.selectExpr(
        "array_append(products, product_b) AS grown", "explode(products) AS left_out"
    )
    subsets = extended.selectExpr("grown", "array_remove(grown, left_out) AS products")
    return (
        skew_join(subsets, itemsets, "products", "left_semi")
        .groupBy("grown")
        .count()
        .filter("count = size(grown) - 1")
        .selectExpr("grown AS products")
    )


def _find_candidate_occurrences(
    baskets: Baskets, prefixes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find the baskets containing each candidate, given the occurrences of its prefix (all but the last product).

    Ordinary baskets are small enough to explode; large ones are probed only for the products the candidates need.
    """
    extensions = candidates.selectExpr(
        "slice(products, 1, size(products) - 1) AS products",
        "element_at(products, -1) AS product_id",
    )
    prefixes = skew_join(
        prefixes, extensions.select("products").distinct(), "products", "left_semi"
    )
    basket_extensions = (
        skew_join(prefixes, baskets.ordinary, "order_id")
        .selectExpr("order_id", "products", "explode(members) AS product_id")
        .filter("product_id > element_at(products, -1)")
    )
    matches = skew_join(
        basket_extensions, extensions, ["products", "product_id"], "left_semi"
    )
    if baskets.has_large:
        large_basket_prefixes = skew_join(
            prefixes,
            baskets.large_contents.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        probes = skew_join(large_basket_prefixes, extensions, "products")
        matches = matches.unionByName(
            probes.join(baskets.large_contents, ["order_id", "product_id"], "left_semi")
        )
    return matches.selectExpr(
        "order_id", "array_append(products, product_id) AS products"
    )
