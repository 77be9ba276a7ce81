"""Propagate source account deletions to stored tables while preserving all sales records.

An account is considered deleted if it appears in the stored extracts but not in the customer table. Its extract
rows are removed, and `customer_id` is set to null in its orders and order updates.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit, when

from martwright.functions.money import total
from martwright.operators.joins import skew_join
from martwright.operators.unions import union_with_label
from martwright.schemas import Tables
from martwright.session import map_concurrently
from martwright.sources.files import NewFolder
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Layer, Warehouse

EXTRACTS_TABLE = "customer_extracts"
TABLES = (EXTRACTS_TABLE, "orders", "order_updates")


class IncompleteErasureError(RuntimeError):
    """Raised when the current tables are clean but files of earlier versions remain that this run does not own."""


class AccountTables(Layer):
    """Layer for the three tables that reference accounts. Each instance deletes only the folders it created."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/accounts")
        self._own_folders: dict[str, NewFolder] = {}

    def load(self, sources: Tables) -> None:
        """Deduplicate and write the three tables."""
        self.apply(
            {
                name: partial(self.write, name, sources[name].distinct())
                for name in TABLES
            }
        )

    def erase(self, customers: DataFrame) -> DataFrame:
        """Erase accounts missing from `customers` and return before and after metrics for each table.

        All three tables are updated in one atomic commit, so an interrupted run retains the extract rows needed
        to identify deleted accounts on retry. Nothing is written if there are no accounts to erase.
        """
        snapshot = self.snapshot()
        with scratch_scope():
            stored_ids = snapshot.read(EXTRACTS_TABLE).select("customer_id").distinct()
            deleted_ids = materialize(
                stored_ids.join(customers, "customer_id", "left_anti").withColumn(
                    "erased", lit(True)
                )
            )
            flagged_tables = {
                name: skew_join(snapshot.read(name), deleted_ids, "customer_id", "left")
                for name in TABLES
            }
            match_counts = map_concurrently(
                self.spark,
                TABLES,
                lambda name: _count_erasure_matches(snapshot.read(name), deleted_ids),
            )
            writes = {
                name: partial(
                    self.write,
                    name,
                    _apply_erasure(name, flagged_tables[name]).select(
                        snapshot.read(name).columns
                    ),
                )
                for name in TABLES
                if match_counts[name]["rows_erased"]
            }
            if writes:
                self.apply(writes)
        self._purge()
        return union_with_label(
            "table_name",
            {
                name: _build_erasure_report(self.read(name), match_counts[name])
                for name in TABLES
            },
        )

    def _new_folder(self, name: str) -> NewFolder:
        folder = super()._new_folder(name)
        self._own_folders[folder.path] = folder
        return folder

    def _purge(self) -> None:
        """Delete this instance's superseded versions and failed writes. Raise if other unused folders remain."""
        unused_paths = [path for name in TABLES for path in self.unused_folders(name)]
        unowned_paths = [path for path in unused_paths if path not in self._own_folders]
        for path in self._own_folders.keys() & unused_paths:
            self._own_folders.pop(path).discard()
        if unowned_paths:
            message = "Earlier runs wrote these folders, which may still name erased accounts. Delete them, then rerun:"
            raise IncompleteErasureError("\n".join([message, *unowned_paths]))


def _apply_erasure(table_name: str, flagged_df: DataFrame) -> DataFrame:
    if table_name == EXTRACTS_TABLE:
        return flagged_df.filter("erased IS NULL")
    return flagged_df.withColumn(
        "customer_id", when(isnull("erased"), col("customer_id"))
    )


def _count_erasure_matches(df: DataFrame, deleted_ids: DataFrame) -> dict[str, int]:
    account_counts = (
        df.groupBy("customer_id").count().join(deleted_ids, "customer_id", "left")
    )
    agg_exprs = (
        "sum(count) AS rows_before",
        "sum(IF(erased, count, 0)) AS rows_erased",
        "count(erased) AS accounts_erased",
    )
    return account_counts.selectExpr(*agg_exprs).fillna(0).first().asDict()


def _build_erasure_report(df: DataFrame, match_counts: dict[str, int]) -> DataFrame:
    return df.agg(
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in match_counts.items()
        ),
        F.count("*").alias("rows_after"),
        count_distinct("customer_id").alias("accounts_after"),
        count_if(isnull("customer_id")).alias("anonymous_rows"),
        total("total_amount" if "total_amount" in df.columns else lit(None)).alias(
            "amount_after"
        ),
    )
