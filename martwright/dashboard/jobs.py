"""Dashboard jobs. Each builds the marts it needs from the input data, then queries them from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martwright.dashboard.availability import poll_during_refresh
from martwright.dashboard.panels import Dashboard
from martwright.models.lines import read_staged_by_order
from martwright.models.marts import (
    CATEGORY_MART,
    CUSTOMER_MART,
    MARTS,
    STATUS_MART,
    MartBuild,
)
from martwright.models.staging import stage
from martwright.quality.quarantine import quarantine_sources
from martwright.sources.tables import read_raw
from martwright.sources.warehouse import Warehouse


def _build_dashboard(
    spark: SparkSession, data_dir: str, warehouse: str | None, *marts: str
) -> Dashboard:
    store = Warehouse(spark, warehouse)
    MartBuild(read_staged_by_order(spark, data_dir), store.analytics, marts).publish()
    return Dashboard(store, marts)


def dashboard_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the dashboard KPIs: revenue, order count and active customers."""
    return _build_dashboard(
        spark, data_dir, warehouse, CUSTOMER_MART, STATUS_MART
    ).totals()


def dashboard_status_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return order count and revenue per status, ranked by descending order count."""
    return _build_dashboard(spark, data_dir, warehouse, STATUS_MART).statuses().rows


def dashboard_category_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return units sold and revenue per category, ranked by descending revenue."""
    return _build_dashboard(spark, data_dir, warehouse, CATEGORY_MART).categories().rows


def dashboard_top_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank all customers by revenue."""
    return _build_dashboard(spark, data_dir, warehouse, CUSTOMER_MART).customers().rows


def dashboard_chart_series(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the dashboard's three bar chart series in long format, for use with any charting tool."""
    return _build_dashboard(spark, data_dir, warehouse, *MARTS).charts()


def dashboard_during_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Poll the dashboard while unfiltered marts are rebuilt from valid rows, and return the versions observed."""
    store = Warehouse(spark, warehouse)
    MartBuild(read_staged_by_order(spark, data_dir), store.analytics).publish()

    def rebuild_from_valid_rows() -> None:
        valid_sources, _ = quarantine_sources(read_raw(spark, data_dir), store)
        MartBuild(stage(valid_sources), store.analytics).publish()

    return poll_during_refresh(store, rebuild_from_valid_rows)
