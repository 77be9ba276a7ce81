"""Incrementally load order and item files into the landing layer, with a ledger that accounts for every line."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, when

from martwright.functions.money import sum_or_zero
from martwright.operators.joins import skew_join
from martwright.plans.ingest import validate_load
from martwright.schemas import ENTITY_SCHEMAS, FILE_ENTITIES, ENTITY_ID_COLUMNS, TEXT
from martwright.session import map_concurrently
from martwright.sources.bucketed import BucketedTable
from martwright.sources.csv_lines import parse_lines
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Layer, Warehouse

# The quarantine is also in the landing layer, so a file's rows, rejected lines and ledger entry commit atomically.
LEDGER = "file_ledger"
QUARANTINE = "quarantined_lines"
LANDING_TABLES = {entity: f"delivered_{entity}" for entity in FILE_ENTITIES}


def load_new_files(lines: DataFrame, warehouse: Warehouse) -> None:
    """Take the files under `orders/` and `order_items/` that the ledger lacks; `lines` is as `csv_lines` expects.

    A readable row lands unless an equal one already has, and is credited to the first file by name that holds it.
    A run is one commit, so one that was stopped has left no trace and is simply run again.
    """
    layer = warehouse.landing
    if layer.exists(LEDGER):
        lines = skew_join(
            lines, layer.read(LEDGER).select("file_name"), "file_name", "left_anti"
        )
    with scratch_scope():
        prepared_loads = map_concurrently(
            layer.spark, FILE_ENTITIES, partial(_prepare_file_load, lines, layer)
        )
        new_rows, rejected_lines, ledger_entries = zip(
            *prepared_loads.values(), strict=True
        )
        writes = {
            QUARANTINE: partial(
                layer.appended,
                QUARANTINE,
                DataFrame.union(*rejected_lines).hint("rebalance"),
            ),
            LEDGER: partial(
                layer.appended,
                LEDGER,
                ledger := materialize(DataFrame.union(*ledger_entries)),
            ),
        }
        for entity, df in zip(FILE_ENTITIES, new_rows, strict=True):
            writes[LANDING_TABLES[entity]] = partial(
                _landing_table(layer, entity).appended, df
            )
        if not (layer.exists(LEDGER) and ledger.isEmpty()):
            layer.apply(writes)


def read_validated_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ledger after reconciling its totals with the landing and quarantine row counts."""
    snapshot = warehouse.landing.snapshot()
    ledger = snapshot.read(LEDGER)
    loaded_counts = {
        name: when(col("file_name").startswith(f"{entity}/"), col("rows_loaded"))
        for entity, name in LANDING_TABLES.items()
    }
    totals = ledger.agg(
        *(
            sum_or_zero(n).alias(name)
            for name, n in {**loaded_counts, QUARANTINE: "rejected_lines"}.items()
        )
    )
    for name, expected_count in totals.first().asDict().items():
        validate_load(name, snapshot.read(name), expected_count)
    return ledger


def _landing_table(layer: Layer, entity: str) -> BucketedTable:
    return BucketedTable(layer, LANDING_TABLES[entity], ENTITY_ID_COLUMNS[entity])


def _prepare_file_load(
    lines: DataFrame, layer: Layer, entity: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the new rows, rejected lines and ledger entries for one entity's files."""
    schema = ENTITY_SCHEMAS[entity]
    parsed = materialize(parse_lines(lines, entity))
    valid_rows = parsed.filter("problem IS NULL").select("file_name", *schema.names)
    new_rows = materialize(
        _landing_table(layer, entity)
        .with_stored_rows(valid_rows, keys=valid_rows)
        .groupBy(schema.names)
        .agg(when(~bool_or("is_stored"), F.min("file_name")).alias("file_name"))
        .filter("file_name IS NOT NULL")
    )
    numeric_null_count = sum(
        isnull(field.name).cast("int") for field in schema if field.dataType != TEXT
    )
    ledger_entries = (
        lines.filter(col("file_name").startswith(f"{entity}/"))
        .select("file_name")
        .unionByName(
            parsed.select("file_name", "line_no", "problem"), allowMissingColumns=True
        )
        .unionByName(
            new_rows.select("file_name", numeric_null_count.alias("nulls")),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            count("line_no").alias("data_lines"),
            count("problem").alias("rejected_lines"),
            (count("line_no") - count("problem") - count("nulls")).alias("copies"),
            count("nulls").alias("rows_loaded"),
            sum_or_zero("nulls").alias("null_numbers"),
        )
    )
    rejected_lines = parsed.filter("problem IS NOT NULL").select(
        "file_name", "line_no", "line_text", "problem"
    )
    return new_rows.drop("file_name"), rejected_lines, ledger_entries
