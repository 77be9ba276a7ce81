"""Build the eight models from the stored landing layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, substring_index, when

from martwright.functions.money import total
from martwright.models.lines import order_lines
from martwright.models.marts import MART_REVENUE, MARTS, MartBuild
from martwright.models.staging import stage
from martwright.operators.unions import union_with_label
from martwright.plans.ingest import read_landing
from martwright.schemas import TOTAL, Tables
from martwright.sources.warehouse import Warehouse

LINES_VIEW = "int_orders_enriched"

# The column whose sum serves as a dataset's control total.
CONTROL_COLUMNS = {
    "orders": "total_amount",
    "order_items": "unit_price",
    "products": "unit_price",
    "stg_order_items": "line_total",
    LINES_VIEW: "line_total",
    **MART_REVENUE,
}


def build_model_views(staged: Tables) -> dict[str, DataFrame]:
    """Return the five models that are views, keyed by name."""
    return {
        **{f"stg_{entity}": df for entity, df in staged.items()},
        LINES_VIEW: order_lines(staged),
    }


@dataclass(frozen=True)
class BuildResult:
    """The eight models keyed by name, and the order line totals captured while building the marts."""

    models: dict[str, DataFrame]
    line_totals: DataFrame

    def report(self) -> DataFrame:
        """Return each model's layer, materialization and control totals without rerunning the order lines join."""
        is_mart = col("table_name").isin(*MARTS)
        totals = compute_control_totals(
            {name: model for name, model in self.models.items() if name != LINES_VIEW}
        )
        return totals.unionByName(
            self.line_totals.withColumn("table_name", lit(LINES_VIEW))
        ).select(
            col("table_name").alias("model"),
            when(is_mart, "analytics")
            .otherwise(substring_index("table_name", "_", 1))
            .alias("layer"),
            when(is_mart, "table").otherwise("view").alias("materialized"),
            "row_count",
            col("amount").alias("revenue"),
        )


def build(warehouse: Warehouse) -> BuildResult:
    """Rebuild the three marts and register all eight models as temporary views for `spark.sql`."""
    staged = stage(read_landing(warehouse))
    marts = MartBuild(staged, warehouse.analytics)
    models = {**build_model_views(staged), **marts.publish()}
    for name, model in models.items():
        model.createOrReplaceTempView(name)
    return BuildResult(models, marts.line_totals())


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    snapshot = warehouse.analytics.snapshot()
    return {name: snapshot.read(name) for name in MARTS}


def read_stored_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the landing tables, views and marts of a built warehouse, keyed by name."""
    landing_tables = read_landing(warehouse)
    return {
        **landing_tables,
        **build_model_views(stage(landing_tables)),
        **read_marts(warehouse),
    }


def compute_control_totals(datasets: Tables) -> DataFrame:
    """Compute each dataset's `row_count` and `amount` for reconciliation between layers or runs."""

    def compute_totals(name: str) -> DataFrame:
        amount = (
            total(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else lit(None).cast(TOTAL)
        )
        return datasets[name].agg(count("*").alias("row_count"), amount.alias("amount"))

    return union_with_label(
        "table_name", {name: compute_totals(name) for name in datasets}
    )
