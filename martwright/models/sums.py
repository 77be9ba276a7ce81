"""Sums and counts for any set of marts, computed in a single pass over the order lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, signum, when

from martwright.functions.money import sum_or_zero, total_or_zero
from martwright.models.lines import is_revenue_order

COUNT_COLUMNS = ("_orders", "_units", "_quantities", "_amounts")
REVENUE_EXPR = "IF(_amounts > 0, _revenue, NULL)"
_MEAN_AMOUNT_EXPR = "try_divide(double(_revenue), _amounts)"


@dataclass(frozen=True)
class MartSpec:
    """A mart's grouping keys, whether it includes only sales, and its columns as expressions over the aggregates."""

    number: int
    keys: tuple[str, ...]
    sales_only: bool
    columns: dict[str, str]

    def own(self, aggregates: DataFrame) -> DataFrame:
        """Select this mart's rows and columns from the output of `compute_mart_aggregates`."""
        return aggregates.filter(col("_mart") == self.number).select(
            *self.keys, *COUNT_COLUMNS, "_revenue", "_lines"
        )

    def rows(self, df: DataFrame) -> DataFrame:
        """Build the mart from order lines or from the output of `compute_mart_aggregates`."""
        aggregates = self.own(
            df if "_mart" in df.columns else compute_mart_aggregates(df, [self])
        )
        return aggregates.select(
            *self.keys,
            *[F.expr(expr).alias(name) for name, expr in self.columns.items()]
        )


BY_CUSTOMER = MartSpec(
    0,
    ("customer_id", "customer_name", "country"),
    True,
    {
        "total_orders": "_orders",
        "total_revenue": REVENUE_EXPR,
        "avg_order_value": _MEAN_AMOUNT_EXPR,
    },
)
BY_CATEGORY = MartSpec(
    1,
    ("category",),
    True,
    {
        "total_orders": "_orders",
        "units_sold": "IF(_quantities > 0, _units, NULL)",
        "total_revenue": REVENUE_EXPR,
    },
)
BY_STATUS = MartSpec(
    2, ("status",), False, {"nb_orders": "_orders", "revenue": REVENUE_EXPR}
)


def compute_mart_aggregates(lines: DataFrame, specs: Sequence[MartSpec]) -> DataFrame:
    """Aggregate to one row per mart and group. An optional `sign` is -1 for an order's old state and 1 for its new.

    The upstream join leaves the lines partitioned by order, so each order is aggregated within its partition and
    only the groups' partial aggregates are shuffled.
    """
    sign = col("sign") if "sign" in lines.columns else lit(1)
    mart_id = col("_mart")
    unfiltered_marts = [spec.number for spec in specs if not spec.sales_only]
    keys = {
        key: when(mart_id == spec.number, col(key))
        for spec in specs
        for key in spec.keys
    }
    per_order = (
        lines.withColumn("_mart", explode(lit([spec.number for spec in specs])))
        .filter(
            is_revenue_order() | mart_id.isin(unfiltered_marts)
            if unfiltered_marts
            else is_revenue_order()
        )
        .withColumns(keys)
        .groupBy("order_id", "_mart", *keys)
        .agg(
            signum(F.min(sign) + F.max(sign)).cast("int").alias("_orders"),
            F.sum(sign * col("quantity").cast("bigint")).alias("_units"),
            F.sum(when(isnotnull("quantity"), sign)).alias("_quantities"),
            F.sum(when(isnotnull("line_total"), sign)).alias("_amounts"),
            F.sum(
                when(sign > 0, col("line_total")).otherwise(-col("line_total"))
            ).alias("_revenue"),
            F.sum(sign).alias("_lines"),
        )
    )
    return merge_partial_aggregates(
        per_order, ["_mart", *keys], (*COUNT_COLUMNS, "_lines")
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    totals = (sum_or_zero(name).alias(name) for name in count_cols)
    return partials.groupBy(*keys).agg(
        *totals, total_or_zero("_revenue").alias("_revenue")
    )
