"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and the edge count never exceeds that of the input.
Neighbors are only aggregated and joined, never collected, so high-degree nodes are not a bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize, release_materialized


def build_star_edges(
    df: DataFrame, node_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Link each node to the smallest node with equal `match_cols`, giving one edge per row instead of all pairs."""
    node_bounds = df.groupBy(*match_cols).agg(
        F.min(node_col).alias("smallest"), F.max(node_col).alias("greatest")
    )
    return skew_join(df, node_bounds.filter("smallest < greatest"), match_cols).select(
        node_col, "smallest"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest id it is connected to.

    The smallest node of each component has no row of its own.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = skew_join(edges, min_neighbors, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    src = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges, min_neighbors, "high")
        .select(src, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
