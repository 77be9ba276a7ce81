"""Dashboard KPIs, tables and chart series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last, lit

from martwright.functions.money import euro_label, sum_or_zero, total_or_zero
from martwright.models.marts import CATEGORY_MART, CUSTOMER_MART, MARTS, STATUS_MART
from martwright.operators.ordered import with_position
from martwright.operators.unions import union_with_label
from martwright.session import run_concurrently
from martwright.sources.warehouse import MissingTableError, Warehouse

# Display headings for each dashboard table, keyed by column name.
STATUS_HEADINGS = {"status": "Statut", "nb_orders": "Commandes", "revenue": "CA (€)"}
CATEGORY_HEADINGS = {
    "category": "Catégorie",
    "units_sold": "Unités vendues",
    "total_revenue": "CA (€)",
}
CUSTOMER_HEADINGS = {
    "customer_name": "Client",
    "country": "Pays",
    "total_orders": "Commandes",
    "total_revenue": "CA (€)",
}


@dataclass(frozen=True)
class Panel:
    """Rows ranked by `position` that can be displayed as a table or a bar chart."""

    rows: DataFrame
    headings: Mapping[str, str]
    bar_label: str
    bar_value: str

    def table(self) -> DataFrame:
        """Return the rows sorted by position, with columns renamed to their display headings."""
        return (
            self.rows.orderBy("position")
            .select(*self.headings)
            .toDF(*self.headings.values())
        )

    def series(self) -> DataFrame:
        """Return the bar chart series. Labels can repeat; `position` uniquely identifies each bar."""
        return self.rows.select("position", self.bar_label, self.bar_value).toDF(
            "position", "label", "value"
        )


class Dashboard:
    """Mart reader pinned to the snapshot it opened, so its metrics stay consistent during a refresh."""

    def __init__(self, warehouse: Warehouse, marts: Sequence[str] = tuple(MARTS)):
        self._snapshot = warehouse.analytics.snapshot()
        missing_marts = [name for name in marts if name not in self._snapshot.tables]
        if missing_marts:
            raise MissingTableError(
                f"{warehouse.root} has no {', '.join(missing_marts)}. Run `martwright ingest` and `martwright build` first."
            )
        self.version = self._snapshot.version
        self.files = {name: self._snapshot.files(name) for name in marts}

    def mart(self, name: str) -> DataFrame:
        return self._snapshot.read(name)

    def totals(self) -> DataFrame:
        """Return revenue, order count and active customers. Only the order count includes cancelled orders."""
        customers = self.mart(CUSTOMER_MART).select(
            "total_revenue", lit(1).alias("customer")
        )
        return (
            customers.unionByName(
                self.mart(STATUS_MART).select("nb_orders"), allowMissingColumns=True
            )
            .agg(
                total_or_zero("total_revenue").alias("total_revenue"),
                sum_or_zero("nb_orders").alias("total_orders"),
                count("customer").alias("active_customers"),
            )
            .withColumn("revenue_label", euro_label("total_revenue"))
        )

    def statuses(self) -> Panel:
        """Return order count and revenue per status, ranked by descending order count."""
        df = self.mart(STATUS_MART).select(*STATUS_HEADINGS)
        return Panel(
            with_position(df, _descending_order("nb_orders", "status")),
            STATUS_HEADINGS,
            "status",
            "nb_orders",
        )

    def categories(self) -> Panel:
        """Return units sold and revenue per category, ranked by descending revenue."""
        df = self.mart(CATEGORY_MART).select(*CATEGORY_HEADINGS)
        ranked_df = with_position(df, _descending_order("total_revenue", "category"))
        return Panel(ranked_df, CATEGORY_HEADINGS, "category", "total_revenue")

    def customers(self, top: int | None = None) -> Panel:
        """Rank customers by revenue, keyed by ID rather than name. `top` limits the rows and avoids a full sort."""
        sort_order = _descending_order("total_revenue", "customer_id")
        df = self.mart(CUSTOMER_MART).select("customer_id", *CUSTOMER_HEADINGS)
        if top is not None:
            df = df.orderBy(*sort_order).limit(top)
        return Panel(
            with_position(df, sort_order),
            CUSTOMER_HEADINGS,
            "customer_name",
            "total_revenue",
        )

    def charts(self) -> DataFrame:
        """Union the series of all three panels, labeled by the `chart` column."""
        panel_builders = {
            "orders_by_status": self.statuses,
            "revenue_by_category": self.categories,
            "revenue_by_customer": self.customers,
        }
        panels = run_concurrently(self._snapshot.layer.spark, panel_builders)
        return union_with_label(
            "chart", {chart: panel.series() for chart, panel in panels.items()}
        )


def _descending_order(sort_column: str, tiebreaker: str) -> list[Column]:
    return [desc_nulls_last(sort_column), asc_nulls_last(tiebreaker)]
