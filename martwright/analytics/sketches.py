"""Approximate aggregations using fixed-size sketches, for queries whose exact result would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from martwright.functions.dates import month_start

# Labels for the four grouping sets of month and category, indexed by grouping id.
GRAINS = ["month_category", "month", "category", "all"]

# Per-task sketches are first merged into this many groups to limit how many the final task has to merge.
MERGE_GROUPS = 256


def build_buyer_sketches(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per month and category. At 14 bits, each uses 16 kB with 0.8% error."""
    return (
        sales.filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", precision_bits).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at every grain by merging sketches, without rescanning the order lines."""
    return (
        sketches.cube("order_month", "category")
        .agg(
            get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
        )
        .select("grain", "order_month", "category", "line_count", "customers_estimate")
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 5000
) -> DataFrame:
    """Estimate line amount percentiles per category, with a relative rank error of at most 1/`accuracy`."""
    estimates = percentile_approx(
        "line_total", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        sales.filter("line_total IS NOT NULL")
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("found"),
        )
        .select(
            "category", "line_count", explode("found").alias("percentile", "estimate")
        )
        .select("category", "percentile", "line_count", "estimate")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return every key that accounts for at least `min_share` of the rows, and none below half that share.

    A frequent-items sketch with 100 / `min_share` counters has an error below `min_share` / 20, so 75% of
    `min_share` is a safe cutoff. Runs in a single pass and shuffles only the sketches.
    """
    num_counters = round(100 / min_share)
    top_k = round(2 / min_share)
    return (
        df.filter(isnotnull(key))
        .select(
            col(key).alias("id"),
            (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant: a global aggregate yields one row on empty input, and Spark cannot combine zero sketches.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_id, rows_estimate)",
            "total_rows",
        )
        .filter(col("rows_estimate") >= col("total_rows") * min_share * 0.75)
    )
