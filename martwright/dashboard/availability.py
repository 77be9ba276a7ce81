"""Availability probe that polls the dashboard during a mart refresh."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from martwright.dashboard.panels import Dashboard
from martwright.functions.money import total_or_zero
from martwright.models.lines import is_revenue_order
from martwright.models.marts import CATEGORY_MART, CUSTOMER_MART, STATUS_MART
from martwright.operators.unions import union_with_label
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Warehouse


def is_consistent(dashboard: Dashboard) -> bool:
    """Return whether the three marts come from the same build, with equal refresh timestamps and total revenue."""
    revenue_exprs = {
        CUSTOMER_MART: col("total_revenue"),
        CATEGORY_MART: col("total_revenue"),
        STATUS_MART: when(is_revenue_order(), col("revenue")),
    }
    marts = {
        name: dashboard.mart(name).select(
            "refreshed_at", revenue_exprs[name].alias("revenue")
        )
        for name in revenue_exprs
    }
    mart_totals = (
        union_with_label("mart", marts)
        .groupBy("mart", "refreshed_at")
        .agg(total_or_zero("revenue"))
        .collect()
    )
    return len({tuple(row)[1:] for row in mart_totals}) <= 1


def poll_during_refresh(
    warehouse: Warehouse, refresh: Callable[[], object], interval_seconds: float = 2
) -> DataFrame:
    """Repeatedly open and read the dashboard while `refresh` runs, and return the distinct observations.

    The final read uses a reader opened before the refresh. Under snapshot isolation, the result has exactly one
    row per mart version and every row is `consistent`.
    """
    observations = set()

    def record_observation(dashboard: Dashboard) -> None:
        observations.add(
            (
                dashboard.version,
                *dashboard.totals().drop("revenue_label").first(),
                is_consistent(dashboard),
            )
        )

    pre_refresh_reader = Dashboard(warehouse)
    with ThreadPoolExecutor(1) as pool:
        refresh_future = pool.submit(
            inheritable_thread_target(warehouse.spark)(refresh)
        )
        while not refresh_future.done():
            record_observation(Dashboard(warehouse))
            wait([refresh_future], interval_seconds)
        refresh_future.result()
    record_observation(Dashboard(warehouse))
    record_observation(pre_refresh_reader)
    return literal_table(
        warehouse.spark,
        sorted(observations),
        "version int, total_revenue decimal(38,2), total_orders bigint, active_customers bigint, consistent boolean",
    )
