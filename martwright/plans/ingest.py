"""Ingestion: clean each source and fully reload its landing table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from martwright.functions.money import sum_or_zero
from martwright.operators.cleaning import (
    deduplicate_with_counts,
    fill_null_text,
    normalize_headers,
)
from martwright.schemas import ENTITY_SCHEMAS, ENTITY_ID_COLUMNS, Tables
from martwright.session import tune_shuffle_partitions, map_concurrently
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a table fails validation after being written."""


@dataclass(frozen=True)
class LoadResult:
    """The source row count, the loaded row count and the resulting landing table."""

    rows_read: int
    rows_loaded: int
    stored: DataFrame


def load_table(
    name: str,
    source: DataFrame,
    warehouse: Warehouse,
    null_text: str | None = None,
    count_replaced_as: str | None = None,
    **notes,
) -> LoadResult:
    """Normalize the source's column names, deduplicate its rows and overwrite its landing table.

    Null strings are preserved unless `null_text` provides a replacement. In that case, `count_replaced_as` adds a
    column with the number of values replaced in each row.
    """
    deduplicated = deduplicate_with_counts(normalize_headers(source), "_copies")
    if null_text is not None:
        deduplicated = fill_null_text(deduplicated, null_text, count_replaced_as)
    return load_deduplicated(name, deduplicated, "_copies", warehouse, **notes)


def load_deduplicated(
    name: str, df: DataFrame, count_col: str, warehouse: Warehouse, **notes
) -> LoadResult:
    """Overwrite a landing table with deduplicated rows, where `count_col` holds each row's count in the source.

    Read and written counts are observed in the write tasks, so the source is scanned once and retried tasks are not
    double-counted. The table is committed only if its stored row count matches the number written.
    """
    metrics = Observation()
    if ENTITY_ID_COLUMNS.get(name) in df.columns:
        # Sorted ids compress much better.
        df = df.sortWithinPartitions(ENTITY_ID_COLUMNS[name])
    observed = df.observe(
        metrics, sum_or_zero(count_col).alias("read"), count("*").alias("written")
    )
    files = warehouse.landing.write(name, observed.drop(count_col), **notes)
    stored = warehouse.landing.open(name, files)
    result = LoadResult(
        metrics.get["read"], validate_load(name, stored, metrics.get["written"]), stored
    )
    warehouse.landing.commit({name: files})
    tune_shuffle_partitions(warehouse.spark, result.rows_loaded)
    log.info("Loaded %s: %d of %d rows", name, result.rows_loaded, result.rows_read)
    return result


def validate_load(name: str, stored: DataFrame, rows_written: int) -> int:
    """Return the stored row count, read from file footers only. Raise `LoadError` if it differs from `rows_written`."""
    rows_stored = stored.count()
    if rows_stored != rows_written:
        raise LoadError(
            f"{name}: wrote {rows_written} rows but read back {rows_stored}"
        )
    return rows_stored


def ingest(
    sources: Tables,
    warehouse: Warehouse,
    null_text: str | None = None,
    sample_rows: int = 0,
) -> dict[str, LoadResult]:
    """Reload all landing tables concurrently and log up to `sample_rows` of the loaded orders."""
    results = map_concurrently(
        warehouse.spark,
        sources,
        lambda name: load_table(name, sources[name], warehouse, null_text),
    )
    if sample_rows:
        for row in results["orders"].stored.take(sample_rows):
            log.info("Landed order: %s", row.asDict())
    return results


def read_landing(warehouse: Warehouse) -> Tables:
    snapshot = warehouse.landing.snapshot()
    return {entity: snapshot.read(entity) for entity in ENTITY_SCHEMAS}
