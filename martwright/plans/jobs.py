"""Ingestion, build, refresh and publish jobs that run on a directory of source tables."""

from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from martwright.dashboard.panels import Dashboard
from martwright.functions.logic import any_null
from martwright.operators.cleaning import (
    deduplicate_with_counts,
    deduplicate_tables_by_order,
)
from martwright.operators.ordered import with_position
from martwright.operators.unions import union_with_label
from martwright.plans.build import build, compute_control_totals, read_marts
from martwright.plans.drops import read_validated_ledger, load_new_files
from martwright.plans.ingest import ingest, load_deduplicated, load_table, read_landing
from martwright.plans.publish import publish_if_valid
from martwright.plans.refresh import refresh
from martwright.plans.resume import resume
from martwright.quality.quarantine import quarantine_sources
from martwright.schemas import FILE_ENTITIES, Tables
from martwright.sources.export import export_tables
from martwright.sources.scratch import materialize, create_scratch_folder
from martwright.sources.tables import literal_table, read_raw, read_table
from martwright.sources.warehouse import MissingTableError, Warehouse


def _with_csv_sources(spark: SparkSession, tables: Tables) -> Tables:
    """Return the sources with orders and items backed by CSV files, matching the upstream delivery format."""
    file_tables = {name: tables[name] for name in FILE_ENTITIES}
    return {
        **tables,
        **export_tables(
            spark,
            file_tables,
            create_scratch_folder(spark, "delivery"),
            compression="gzip",
        ),
    }


def ingest_sources(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the landing layer from the two order files and two source tables, and return load statistics."""
    sources = _with_csv_sources(spark, read_raw(spark, data_dir))
    summaries = {
        name: load.stored.agg(
            lit(load.rows_read).cast("bigint").alias("rows_read"),
            count("*").alias("rows_loaded"),
            count_if(any_null(load.stored.columns)).alias("rows_with_null"),
        )
        for name, load in ingest(
            sources, Warehouse(spark, warehouse), sample_rows=5
        ).items()
    }
    return union_with_label("table_name", summaries)


def ingest_file_drops(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, num_runs: int = 3
) -> DataFrame:
    """Load order and item files incrementally and return the validated ledger. Each run sees all files so far."""
    store = Warehouse(spark, warehouse)
    csv_lines = read_table(spark, data_dir, "csv_lines")
    files = with_position(csv_lines.select("file_name").distinct(), ["file_name"])
    file_count = files.count()
    cutoff_files = files.filter(
        col("position").isin(
            [file_count * run // num_runs for run in range(1, num_runs)]
        )
    )
    for cutoff in sorted(row.file_name for row in cutoff_files.collect()):
        load_new_files(csv_lines.filter(col("file_name") <= cutoff), store)
    load_new_files(csv_lines, store)
    return read_validated_ledger(store)


def landing_dedupe_items(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the landing order items without exact duplicates, and return each row with its occurrence count."""
    deduplicated_df = materialize(
        deduplicate_with_counts(read_table(spark, data_dir, "raw_order_items"))
    )
    load_deduplicated(
        "order_items", deduplicated_df, "copies", Warehouse(spark, warehouse)
    )
    return deduplicated_df


def landing_null_text(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landing orders with null strings replaced by 'nan', for consumers that expect that placeholder."""
    orders = read_table(spark, data_dir, "raw_orders")
    store = Warehouse(spark, warehouse)
    return load_table(
        "orders", orders, store, null_text="nan", count_replaced_as="cells_replaced"
    ).stored


def build_models(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landing layer, build all eight models and return a control total for each."""
    store = Warehouse(spark, warehouse)
    ingest(read_raw(spark, data_dir), store)
    return build(store).report()


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid source rows, run the seven refresh stages on the rest and record all check results."""
    store = Warehouse(spark, warehouse)
    valid_tables, _ = quarantine_sources(read_raw(spark, data_dir), store)
    report = refresh(_with_csv_sources(spark, valid_tables), store)
    report.record(store)
    return report.to_frame(spark)


def full_refresh_gate_stop(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the seven refresh stages on the raw sources and report which quality gate fails, if any."""
    return (
        refresh(read_raw(spark, data_dir), Warehouse(spark, warehouse))
        .to_frame(spark)
        .drop("revenue")
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a run during ingestion and again during the mart build, then finish it."""
    root = Warehouse(spark, warehouse).root
    run_id = uuid4().hex
    for table_limit in (2, 3, None):
        store = Warehouse(spark, root)
        list(islice(resume(read_raw(spark, data_dir), store, run_id), table_limit))
    return compute_control_totals({**read_landing(store), **read_marts(store)})


def publish_marts_checked(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Try to publish marts built from valid rows, then from all rows, and report which version is served."""
    raw = read_raw(spark, data_dir)
    store = Warehouse(spark, warehouse)
    valid_tables, _ = quarantine_sources(raw, store)
    candidates = [
        publish_if_valid(valid_tables, store),
        publish_if_valid(deduplicate_tables_by_order(raw), store),
    ]
    try:
        served_files = Dashboard(store).files
    except MissingTableError:
        served_files = None
    return literal_table(
        spark,
        [
            (
                version,
                mart,
                candidate.row_counts[mart],
                len(result.failures),
                not candidate.failures,
                candidate.files == served_files,
            )
            for version, candidate in enumerate(candidates, 1)
            for mart, result in candidate.verdicts.items()
        ],
        "version int, mart string, row_count bigint, checks_failed int, published boolean, served boolean",
    )
