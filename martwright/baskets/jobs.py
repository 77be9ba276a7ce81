"""Market basket analysis jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.baskets.centrality import copurchase_rank
from martwright.baskets.cooccurrence import Baskets, association_rules
from martwright.baskets.itemsets import frequent_sets
from martwright.sources.tables import read_table


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with confidence and lift."""
    return association_rules(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: sets of two or more products that appear in at least twenty baskets."""
    return frequent_sets(_load_baskets(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return copurchase_rank(_load_baskets(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets(read_table(spark, data_dir, "raw_order_items"))
