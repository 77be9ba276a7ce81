"""Reconcile sources with their landing tables, and diff table versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, when

from martwright.models.marts import MART_KEYS, MART_REVENUE
from martwright.operators.differences import compare_rows
from martwright.operators.unions import union_with_label
from martwright.quality.checks import GateResult, evaluate_gate
from martwright.schemas import DATABASE_ENTITIES, Tables
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Snapshot


def compare_counts(
    sources: Tables, landing_tables: Tables, duplicates_dropped: Mapping[str, int]
) -> DataFrame:
    """Compare independently computed source and landing row counts for each table.

    Duplicates dropped during ingestion appear as a mismatch; `rows_deduplicated` shows how many rows they account for.
    Only database tables are `gating`: they have no duplicates, so a mismatch there means data loss.
    """
    counts = _count_table_rows(sources, landing_tables, list(sources))
    dropped = literal_table(
        counts.sparkSession,
        duplicates_dropped.items(),
        "table_name string, rows_deduplicated bigint",
    )
    return counts.join(dropped, "table_name").withColumns(
        {
            "status": expr("IF(source_rows = landing_rows, 'OK', 'MISMATCH')"),
            "gating": col("table_name").isin(*DATABASE_ENTITIES),
        }
    )


def evaluate_reconciliation_gate(sources: Tables, landing_tables: Tables) -> GateResult:
    """Check that source and landing row counts match for each gating table. Check names include both counts."""
    label = format_string(
        "%s lost no rows: source=%d, landing=%d",
        "table_name",
        "source_rows",
        "landing_rows",
    )
    count_diff = col("source_rows") - col("landing_rows")
    outcome = when(count_diff == 0, "pass").otherwise("fail")
    counts = _count_table_rows(sources, landing_tables, DATABASE_ENTITIES)
    return evaluate_gate(
        counts.select(
            label.alias("check_name"),
            count_diff.alias("value"),
            outcome.alias("outcome"),
        )
    )


def _count_table_rows(
    sources: Tables, landing_tables: Tables, names: Sequence[str]
) -> DataFrame:
    def count_rows(tables: Tables, column: str) -> DataFrame:
        return union_with_label(
            "table_name",
            {name: tables[name].selectExpr(f"count(*) AS {column}") for name in names},
        )

    return count_rows(sources, "source_rows").join(
        count_rows(landing_tables, "landing_rows"), "table_name"
    )


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows of the latest extract. Its date is collected first so the filter can be pushed down."""
    latest_date = extracts.agg(F.max("extracted_on")).first()[0]
    return extracts.filter(col("extracted_on") == lit(latest_date)).drop("extracted_on")


def compare_marts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each customer, category and status whose row differs between two builds, with its revenue in both."""

    def diff_mart(mart: str) -> DataFrame:
        current_df, previous_df = (
            snapshot.read(mart).drop("refreshed_at") for snapshot in (after, before)
        )
        return compare_rows(current_df, previous_df, MART_KEYS[mart]).selectExpr(
            f"CAST({MART_KEYS[mart]} AS string) AS key_value",
            "difference",
            "changed_columns",
            f"was.{MART_REVENUE[mart]} AS revenue_before",
            f"now.{MART_REVENUE[mart]} AS revenue_after",
        )

    return union_with_label("mart", {mart: diff_mart(mart) for mart in MART_KEYS})
