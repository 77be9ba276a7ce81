"""Data quality and audit jobs that run on a directory of source tables. Check failures are reported, not raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.models.lines import (
    order_lines,
    read_staged,
    read_staged_by_order,
    read_staged_table,
)
from martwright.models.marts import MartBuild
from martwright.models.staging import stage
from martwright.operators.cleaning import deduplicate_tables
from martwright.operators.differences import compare_rows
from martwright.operators.unions import union_with_label
from martwright.plans.build import build
from martwright.plans.ingest import ingest, read_landing
from martwright.quality import anomalies, audits, drift, reconcile, sequences, suites
from martwright.quality.checks import run_checks
from martwright.quality.failures import FAILURES_TABLE, find_failing_records
from martwright.quality.profile import profile_columns
from martwright.quality.quarantine import quarantine_sources
from martwright.quality.rules import run_rules
from martwright.schemas import DATABASE_ENTITIES, FILE_ENTITIES, ENTITY_ID_COLUMNS
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_raw, read_table
from martwright.sources.warehouse import Warehouse


def checks_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 pre-ingestion checks on the customer and product sources."""
    return run_checks(
        read_raw(spark, data_dir, DATABASE_ENTITIES),
        suites.SOURCE_CHECKS,
        costly_scans=True,
    )


def checks_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 19 landing checks on the four tables, deduplicated but not trimmed."""
    return run_checks(
        deduplicate_tables(read_raw(spark, data_dir)),
        suites.LANDING_CHECKS,
        costly_scans=True,
    )


def checks_marts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the three marts and run their 14 checks."""
    marts = MartBuild(
        read_staged_by_order(spark, data_dir), Warehouse(spark, warehouse).analytics
    ).publish()
    return run_checks(marts, suites.MART_CHECKS)


def checks_after_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every table was ingested and that order and product form a unique key in the item file."""
    raw = read_raw(spark, data_dir)
    return suites.run_standalone_suites(deduplicate_tables(raw), raw["order_items"])


def checks_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst-defined checks in the `quality_rules` table against the raw tables."""
    datasets = {f"raw_{entity}": df for entity, df in read_raw(spark, data_dir).items()}
    return run_rules(read_table(spark, data_dir, "quality_rules"), datasets)


def checks_sources_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source checks on every retained extract to show when each check started or stopped failing."""
    return suites.compute_source_check_history(
        {
            "customers": read_table(spark, data_dir, "customer_extracts"),
            "products": read_table(spark, data_dir, "product_extracts"),
        }
    )


def model_tests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load and build all tables, then run the 36 column tests on landing tables, staging views and marts."""
    datasets = _load_and_build(Warehouse(spark, warehouse), data_dir)
    return suites.as_test_report(run_checks(datasets, suites.MODEL_TESTS))


def model_test_failures(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load and build all tables, then write records that fail column tests to the audit layer for remediation."""
    store = Warehouse(spark, warehouse)
    return store.audit.replace(
        FAILURES_TABLE,
        find_failing_records(_load_and_build(store, data_dir), suites.MODEL_TESTS),
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landing layer and reconcile its row counts with the sources to detect data loss."""
    raw = read_raw(spark, data_dir)
    store = Warehouse(spark, warehouse)
    duplicates_dropped = {
        name: load.rows_read - load.rows_loaded
        for name, load in ingest(raw, store).items()
    }
    return reconcile.compare_counts(raw, read_landing(store), duplicates_dropped)


def reconcile_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that differ from the latest extract, catching mismatches that row counts alone would miss."""
    extract = reconcile.get_latest_extract(
        read_table(spark, data_dir, "customer_extracts")
    )
    customers = read_table(spark, data_dir, "raw_customers")
    return compare_rows(customers, extract, "customer_id").drop("was", "now")


def mart_version_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the marts before and after quarantining invalid rows, and return the row-level differences."""
    store = Warehouse(spark, warehouse)
    MartBuild(read_staged_by_order(spark, data_dir), store.analytics).publish()
    previous_snapshot = store.analytics.snapshot()
    valid_tables, _ = quarantine_sources(read_raw(spark, data_dir), store)
    MartBuild(stage(valid_tables), store.analytics).publish()
    return reconcile.compare_marts(previous_snapshot, store.analytics.snapshot())


def id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID sequence gaps in the order files and change feeds, which may indicate data loss."""
    ids = {
        name: read_table(spark, data_dir, name).select(column)
        for name, column in sequences.SEQUENTIAL_ID_COLUMNS.items()
    }
    return sequences.find_id_gaps(ids)


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write valid and invalid source rows separately, and list each rejected row with its rejection reason."""
    _, rejected = quarantine_sources(
        read_raw(spark, data_dir), Warehouse(spark, warehouse)
    )
    reasons = {
        name: df.select(col(ENTITY_ID_COLUMNS[name]).alias("row_id"), "reason")
        for name, df in rejected.items()
    }
    return union_with_label("table_name", reasons)


def duplicate_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail the staging uniqueness tests and the columns that have conflicting values."""
    keys = {"orders": "order_id", "order_items": "item_id", "customers": "email"}
    staged = {name: read_staged_table(spark, data_dir, name) for name in keys}
    return union_with_label(
        "dataset",
        {
            f"stg_{name}": audits.audit_duplicate_keys(staged[name], keys[name])
            for name in keys
        },
    )


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw status and whether it passes the landing check and the staging test."""
    return audits.audit_status_values(
        read_table(spark, data_dir, "raw_orders").distinct()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer, order and product references and empty orders, which the marts silently drop."""
    return audits.find_orphans(read_staged(spark, data_dir))


def revenue_loss_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between item revenue and mart revenue by cause."""
    return audits.build_revenue_bridge(read_staged(spark, data_dir))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose `total_amount` differs from the sum of their items."""
    orders, items = (read_staged_table(spark, data_dir, name) for name in FILE_ENTITIES)
    return audits.find_total_mismatches(orders, items)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item prices that are negative, zero or far from the product median. No quality gate covers these."""
    return anomalies.detect_price_anomalies(
        materialize(read_staged_table(spark, data_dir, "order_items"))
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts, flagging those below half or above twice the baseline for that weekday."""
    return anomalies.detect_volume_anomalies(read_table(spark, data_dir, "raw_orders"))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month drift in quantity, price, status, country, category and product."""
    return drift.compute_monthly_drift(order_lines(read_staged(spark, data_dir)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: null counts, distinct counts, value ranges and string lengths."""
    raw = read_raw(spark, data_dir)
    return union_with_label(
        "table_name", {name: profile_columns(df) for name, df in raw.items()}
    )


def _load_and_build(store: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    ingest(read_raw(store.spark, data_dir), store)
    return {**read_landing(store), **build(store).models}
