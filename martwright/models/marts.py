"""The three marts, each built from either the order lines or the output of `compute_mart_aggregates`."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from martwright.functions.money import sum_or_zero, total
from martwright.models.lines import (
    build_category_lookup,
    order_lines,
    with_customer_attributes,
)
from martwright.models.sums import (
    BY_CATEGORY,
    BY_CUSTOMER,
    BY_STATUS,
    REVENUE_EXPR,
    MartSpec,
    compute_mart_aggregates,
)
from martwright.operators.cleaning import find_duplicate_keys
from martwright.schemas import Tables
from martwright.session import map_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Layer, TableFiles

CUSTOMER_MART = "mart_revenue_by_customer"
CATEGORY_MART = "mart_revenue_by_category"
STATUS_MART = "mart_orders_summary"

# The key column and revenue column of each mart.
MART_KEYS = {
    CUSTOMER_MART: "customer_id",
    CATEGORY_MART: "category",
    STATUS_MART: "status",
}
MART_REVENUE = {
    CUSTOMER_MART: "total_revenue",
    CATEGORY_MART: "total_revenue",
    STATUS_MART: "revenue",
}


def revenue_by_customer(lines: DataFrame) -> DataFrame:
    """Aggregate sales by customer. Despite its established name, `avg_order_value` is the average line amount."""
    return BY_CUSTOMER.rows(lines)


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Aggregate sales by category. An order is counted in every category in which it has a line."""
    return BY_CATEGORY.rows(lines)


def orders_summary(lines: DataFrame) -> DataFrame:
    """Aggregate order count and value by status, including cancelled and unknown statuses."""
    return BY_STATUS.rows(lines)


MARTS = {
    CUSTOMER_MART: revenue_by_customer,
    CATEGORY_MART: revenue_by_category,
    STATUS_MART: orders_summary,
}
MART_SPECS = {
    CUSTOMER_MART: BY_CUSTOMER,
    CATEGORY_MART: BY_CATEGORY,
    STATUS_MART: BY_STATUS,
}


def with_refreshed_at(
    mart: DataFrame, refreshed_at: datetime | None = None
) -> DataFrame:
    """Add the build timestamp as a constant `refreshed_at` column."""
    return mart.withColumn("refreshed_at", lit(refreshed_at or datetime.now(UTC)))


def _aggregate_staged(staged: Tables, specs: Sequence[MartSpec]) -> DataFrame:
    """Aggregate the order lines, then join customer attributes to avoid shuffling them with every order.

    Duplicate customer ids fan out the lines in all marts, so if any exist, customers are joined before aggregating.
    """
    tables = {**staged, "products": build_category_lookup(staged["products"])}
    customers = staged["customers"]
    if not find_duplicate_keys(customers, "customer_id").isEmpty():
        return compute_mart_aggregates(order_lines(tables), specs)
    aggregates = compute_mart_aggregates(order_lines(tables, buyers=False), specs)
    return (
        with_customer_attributes(aggregates, customers)
        if BY_CUSTOMER in specs
        else aggregates
    )


class MartBuild:
    """Build one or more marts from the staging views, sharing a build timestamp and a single execution of the join."""

    def __init__(
        self, staged: Tables, layer: Layer, names: Sequence[str] = tuple(MARTS)
    ):
        self._layer, self._names = layer, names
        self.refreshed_at = datetime.now(UTC)
        aggregates = _aggregate_staged(staged, [MART_SPECS[name] for name in names])
        self._sums = materialize(aggregates) if len(names) > 1 else aggregates

    def line_totals(self) -> DataFrame:
        """Return the `row_count` and total `amount` of the joined lines. The build must include the status mart."""
        status_totals = BY_STATUS.own(self._sums)
        return status_totals.agg(
            sum_or_zero("_lines").alias("row_count"),
            total(expr(REVENUE_EXPR)).alias("amount"),
        )

    def write(self, name: str, **notes) -> TableFiles:
        """Write one mart's files, which are not visible to readers until committed."""
        return self._layer.write(
            name, with_refreshed_at(MARTS[name](self._sums), self.refreshed_at), **notes
        )

    def write_all(self) -> dict[str, TableFiles]:
        return map_concurrently(self._layer.spark, self._names, self.write)

    def publish(self) -> dict[str, DataFrame]:
        """Write the marts, replace the existing versions in a single commit, and return the published tables."""
        files_by_mart = self.write_all()
        self._layer.commit(files_by_mart)
        return {
            name: self._layer.open(name, files) for name, files in files_by_mart.items()
        }
