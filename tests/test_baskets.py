"""Basket analyses must match the reference SQL even when a small block size classifies most baskets as large."""

import pytest

from martwright.baskets.centrality import copurchase_rank
from martwright.baskets.cooccurrence import Baskets, association_rules
from martwright.baskets.itemsets import frequent_sets
from martwright.plain_sql import read_plain_sql
from martwright.sources.tables import read_table
from tests.support import assert_same_table, to_multiset, sql_connection

BASKET_ANALYSES = {
    "basket_pairs": association_rules,
    "frequent_product_sets": frequent_sets,
    "product_copurchase_rank": copurchase_rank,
}


@pytest.mark.parametrize("name", BASKET_ANALYSES)
def test_large_baskets_are_counted_exactly(spark, awkward, name):
    baskets = Baskets(read_table(spark, awkward, "raw_order_items"), block_size=5)
    assert baskets.has_large and not baskets.ordinary.isEmpty()
    assert_same_table(
        BASKET_ANALYSES[name](baskets).toArrow(),
        sql_connection(awkward),
        read_plain_sql(name),
    )


def test_full_catalog_order_is_counted_without_materializing_all_pairs(spark):
    bulk_order_df = spark.range(100_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    baskets = Baskets(
        bulk_order_df.union(spark.range(4).selectExpr("1 + id div 2", "id % 2"))
    )
    assert to_multiset(baskets.pair_counts(3)) == to_multiset([(0, 1, 3)])
    assert to_multiset(
        baskets.neighbour_counts().groupBy("neighbours").count()
    ) == to_multiset([(99_999, 100_000)])
