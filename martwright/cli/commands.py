"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import AREAS, discover_all_jobs, discover_jobs
from martwright.dashboard.panels import Dashboard
from martwright.functions.csv_cells import NULL_MARKERS
from martwright.incremental.feeds import MergedTable
from martwright.incremental.history import CustomerHistory
from martwright.incremental.maintenance import CurrentShop
from martwright.plans.build import build, read_marts, read_stored_datasets
from martwright.plans.drops import read_validated_ledger, load_new_files
from martwright.plans.ingest import ingest, read_landing
from martwright.plans.publish import publish_if_valid
from martwright.plans.refresh import refresh
from martwright.plans.resume import resume
from martwright.quality import suites
from martwright.quality.checks import (
    QualityGateError,
    evaluate_gate,
    evaluate_gate_rows,
    run_checks,
)
from martwright.quality.failures import FAILURES_TABLE, find_failing_records
from martwright.quality.quarantine import quarantine_sources
from martwright.quality.reconcile import evaluate_reconciliation_gate, compare_marts
from martwright.quality.rules import run_rules
from martwright.schemas import (
    DATABASE_ENTITIES,
    ENTITY_SCHEMAS,
    FILE_ENTITIES,
    ENTITY_ID_COLUMNS,
    TABLE_SCHEMAS,
    Tables,
)
from martwright.sources import csv_lines
from martwright.sources.database import Database
from martwright.sources.export import export_tables
from martwright.sources.files import Folder
from martwright.sources.locations import SourceLocations, UnknownSourceError
from martwright.sources.synthetic import SyntheticShop
from martwright.sources.tables import read_table
from martwright.sources.warehouse import MissingTableError, Snapshot, Warehouse
from martwright.streaming import loads, matching, monitors
from martwright.streaming.runner import Inbox

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "MARTWRIGHT_JDBC_PASSWORD"

# Maps each stream name to its function and the inbox subfolders it reads.
STREAMS = {
    "ingest_orders": (loads.land_orders, ["raw_orders"]),
    "category_revenue": (loads.update_category_mart, ["raw_order_items"]),
    "orders_summary": (monitors.summarize_statuses, ["order_updates"]),
    "status_windows": (monitors.count_status_windows, ["order_updates"]),
    "quality_hourly": (monitors.monitor_quality, ["order_updates"]),
    "stalled_orders": (monitors.flag_stalled_orders, ["order_updates"]),
    "order_item_match": (
        matching.match_orders_and_items,
        ["order_updates", "order_item_updates"],
    ),
    "warehouse_refresh": (loads.refresh_marts, ["order_updates", "order_item_updates"]),
}


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Reload the four landing tables from the sources."""
    ingest(
        _read_sources(spark, args),
        Warehouse(spark, args.warehouse),
        args.null_text,
        sample_rows=5,
    )


def run_build(spark: SparkSession, args: Namespace) -> None:
    """Build the eight models from the landing layer without re-ingesting."""
    build(Warehouse(spark, args.warehouse)).report().show(truncate=False)


def run_tests(spark: SparkSession, args: Namespace) -> None:
    """Run the 36 column tests on a built warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    datasets = read_stored_datasets(warehouse)
    if args.store_failures:
        warehouse.audit.replace(
            FAILURES_TABLE, find_failing_records(datasets, suites.MODEL_TESTS)
        )
    evaluate_gate(run_checks(datasets, suites.MODEL_TESTS)).enforce("Model tests")


def run_check(spark: SparkSession, args: Namespace) -> None:
    """Run one or more suites of quality checks."""
    results = [
        row
        for suite in args.suites
        for row in _run_quality_suite(spark, args, suite).collect()
    ]
    evaluate_gate_rows(results).enforce(f"Checks of {', '.join(args.suites)}")


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the row counts of the customer and product sources with their landing tables."""
    landing_tables = read_landing(Warehouse(spark, args.warehouse))
    evaluate_reconciliation_gate(
        _read_sources(spark, args, DATABASE_ENTITIES), landing_tables
    ).enforce("Reconciliation")


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all seven stages from sources to validated marts, stopping at the first failed quality gate."""
    sources = _read_sources(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.quarantine:
        sources, _ = quarantine_sources(sources, warehouse)
    report = refresh(sources, warehouse)
    report.record(warehouse)
    report.to_frame(spark).show(truncate=False)
    report.enforce()


def run_resume(spark: SparkSession, args: Namespace) -> None:
    """Ingest and build without quality gates, skipping tables already written under the same run ID."""
    for name in resume(
        _read_sources(spark, args), Warehouse(spark, args.warehouse), args.run_id
    ):
        log.info("Stored %s", name)


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Build the marts from the landing layer and publish them only if their checks pass."""
    warehouse = Warehouse(spark, args.warehouse)
    failures = publish_if_valid(read_landing(warehouse), warehouse).failures
    if failures:
        raise QualityGateError("Checks of the new marts", failures)


def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard KPIs and tables from the stored marts."""
    dashboard = Dashboard(Warehouse(spark, args.warehouse))
    dashboard.totals().show(truncate=False)
    for panel in (
        dashboard.statuses(),
        dashboard.categories(),
        dashboard.customers(top=args.rows),
    ):
        panel.table().show(args.rows, truncate=60)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query. Models are available by name and stored tables as <layer>_<table>."""
    warehouse = Warehouse(spark, args.warehouse)
    views = {
        f"{snapshot.layer.name}_{name}": snapshot.read(name)
        for snapshot, name in _list_stored_tables(warehouse)
    }
    with suppress(MissingTableError):
        views.update(read_stored_datasets(warehouse))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.query), args)


def run_diff(spark: SparkSession, args: Namespace) -> None:
    """Show the mart rows that differ between an earlier version and the current one."""
    marts = Warehouse(spark, args.warehouse).analytics
    current_snapshot = marts.snapshot()
    _write_or_show(
        compare_marts(
            marts.snapshot(args.since or current_snapshot.version - 1), current_snapshot
        ),
        args,
    )


def run_tables(spark: SparkSession, args: Namespace) -> None:
    """Print each stored table's layer, version, name and Parquet folders, or only the unused folders."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.unused:
        for folder in warehouse.unused_folders():
            print(folder)
        return
    for snapshot, name in _list_stored_tables(warehouse):
        print(
            snapshot.layer.name,
            snapshot.version,
            name,
            *snapshot.layer.paths(name, snapshot.files(name)),
            sep="\t",
        )


def run_load_files(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with varying headers into the landing layer and quarantine malformed lines."""
    lines = csv_lines.read_lines(spark, args.path, args.table)
    csv_lines.land_lines(lines, args.table, Warehouse(spark, args.warehouse)).groupBy(
        "problem"
    ).count().show()


def run_load_drops(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new order and item files from a folder into the landing layer and show the file ledger."""
    available_entities = [
        entity for entity in FILE_ENTITIES if Folder(spark, args.folder).exists(entity)
    ]
    if not available_entities:
        raise UnknownSourceError(
            f"{args.folder} has neither of the subfolders {' and '.join(FILE_ENTITIES)}."
        )
    warehouse = Warehouse(spark, args.warehouse)
    line_dfs = (
        csv_lines.read_lines(spark, f"{args.folder}/{entity}", entity)
        for entity in available_entities
    )
    load_new_files(reduce(DataFrame.union, line_dfs), warehouse)
    _write_or_show(read_validated_ledger(warehouse), args)


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed batch into the current orders or items table, which is reset after each ingestion."""
    _open_merged_table(
        Warehouse(spark, args.warehouse), args.table, args.ids_per_bucket
    ).merge(spark.read.parquet(args.updates))


def run_apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply order and item change batches to the current marts and monthly lines, which reset after each ingestion."""
    shop = CurrentShop(
        Warehouse(spark, args.warehouse), ids_per_bucket=args.ids_per_bucket
    )
    shop.update(
        *(spark.read.parquet(path) for path in (args.order_updates, args.item_updates))
    )
    if args.publish:
        shop.publish_marts()


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Merge customer extracts into the SCD Type 2 history table."""
    history = CustomerHistory(Warehouse(spark, args.warehouse))
    extracts = spark.read.parquet(args.extracts)
    if history.exists():
        history.merge(extracts)
    else:
        history.load(extracts)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream over the files added to its inbox since the last run, or keep polling for new files."""
    stream_fn, tables = STREAMS[args.stream]
    warehouse = Warehouse(spark, args.warehouse)
    streams = [
        Inbox(spark, f"{args.inbox}/{name}", TABLE_SCHEMAS[name], args.format).stream()
        for name in tables
    ]
    options = _filter_kwargs(
        stream_fn, warehouse=warehouse, ids_per_bucket=args.ids_per_bucket
    )
    if stream_fn is loads.update_category_mart:
        master_data = {name: warehouse.landing.read(name) for name in DATABASE_ENTITIES}
        options.update(
            orders=_open_merged_table(warehouse, "orders", args.ids_per_bucket),
            master_data=master_data,
        )
    stream_fn(*streams, layer=warehouse.layer(f"stream_{args.stream}"), **options).run(
        args.every
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a layer's tables into fewer, larger files after many small appends."""
    layer = Warehouse(spark, args.warehouse).layer(args.layer)
    for name in layer.snapshot().tables:
        layer.compact(name)


def run_seed(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic shop data as CSV folders and load customers and products into the database, if given."""
    shop = SyntheticShop(
        args.customers,
        args.products,
        args.orders,
        args.order_items,
        args.seed,
        not args.no_anomaly,
    )
    tables = shop.tables(spark) if args.compact else shop.source_tables(spark)
    export_tables(spark, tables, args.target)
    if database := _get_database(spark, args):
        for name in DATABASE_ENTITIES:
            database.replace(name, tables[name], ENTITY_ID_COLUMNS[name])
    if shop.anomalous_item_id:
        log.info("Item %d has the anomalous price", shop.anomalous_item_id)


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job listed by `jobs` on a folder of input tables and print or write the result."""
    job = discover_all_jobs()[args.job]
    options = _filter_kwargs(
        job,
        warehouse=args.warehouse,
        target=args.target,
        database=_get_database(spark, args),
    )
    _write_or_show(job(spark, args.data, **options), args)


def list_jobs() -> None:
    """List the jobs that `run` accepts."""
    for area in AREAS:
        print(area)
        for name, job in discover_jobs(area).items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _filter_kwargs(func: Callable, **kwargs) -> dict:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _open_merged_table(
    warehouse: Warehouse, entity: str, ids_per_bucket: int
) -> MergedTable:
    table = MergedTable(warehouse, entity, ids_per_bucket=ids_per_bucket)
    table.follow_landing()
    return table


def _list_stored_tables(warehouse: Warehouse) -> list[tuple[Snapshot, str]]:
    snapshots = [layer.snapshot() for layer in warehouse.layers()]
    return [
        (snapshot, name) for snapshot in snapshots for name in sorted(snapshot.tables)
    ]


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _run_quality_suite(spark: SparkSession, args: Namespace, suite: str) -> DataFrame:
    if suite in ("landing", "reconciliation", "marts") and not args.warehouse:
        raise MissingTableError(f"The suite '{suite}' needs --warehouse.")
    match suite:
        case "sources":
            return run_checks(
                _read_sources(spark, args, DATABASE_ENTITIES),
                suites.SOURCE_CHECKS,
                costly_scans=True,
            )
        case "raw":
            items = _read_sources(spark, args, ["order_items"])["order_items"]
            return run_checks(
                {"raw_order_items": items}, suites.RAW_CHECKS, costly_scans=True
            )
        case "landing":
            return run_checks(
                read_landing(Warehouse(spark, args.warehouse)), suites.LANDING_CHECKS
            )
        case "reconciliation":
            return run_checks(
                read_landing(Warehouse(spark, args.warehouse)),
                suites.RECONCILIATION_CHECKS,
            )
        case "marts":
            return run_checks(
                read_marts(Warehouse(spark, args.warehouse)), suites.MART_CHECKS
            )
    if not args.data:
        raise UnknownSourceError(
            "The suite 'rules' needs --data, the folder that holds quality_rules."
        )
    datasets = {f"raw_{name}": df for name, df in _read_sources(spark, args).items()}
    return run_rules(read_table(spark, args.data, "quality_rules"), datasets)


def _get_database(spark: SparkSession, args: Namespace) -> Database | None:
    credentials = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    properties.update(setting.split("=", 1) for setting in args.jdbc_property)
    return (
        Database(spark, args.jdbc_url, properties, args.jdbc_connections)
        if args.jdbc_url
        else None
    )


def _read_sources(
    spark: SparkSession,
    args: Namespace,
    entities: Sequence[str] = tuple(ENTITY_SCHEMAS),
) -> Tables:
    csv_paths = {"orders": args.orders_csv, "order_items": args.order_items_csv}
    if args.csv:
        csv_paths = {
            name: csv_paths.get(name) or f"{args.csv}/{name}" for name in ENTITY_SCHEMAS
        }
    null_markers = NULL_MARKERS if args.missing_marks else ()
    locations = SourceLocations(
        args.data, csv_paths, _get_database(spark, args), null_markers
    )
    return {entity: locations.read(spark, entity) for entity in entities}
