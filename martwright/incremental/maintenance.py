"""Incremental maintenance of the marts and monthly order lines from the order and item change feeds.

Everything derived from the order lines is additive over orders. Each batch therefore builds the before and after
lines of only the affected orders, and each derived table retracts the old lines and adds the new ones. The result
always equals a full rebuild, even if batches are replayed or arrive out of order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, substring, when

from martwright.functions.logic import any_of
from martwright.functions.money import total_or_zero
from martwright.incremental.feeds import UpdateLog
from martwright.models.lines import order_lines
from martwright.models.marts import CUSTOMER_MART, MART_SPECS, MARTS, with_refreshed_at
from martwright.models.staging import stage
from martwright.models.sums import (
    COUNT_COLUMNS,
    merge_partial_aggregates,
    compute_mart_aggregates,
)
from martwright.operators.id_sets import anti_join_ids
from martwright.schemas import DATABASE_ENTITIES, ENTITY_SCHEMAS, FILE_ENTITIES
from martwright.sources.bucketed import IDS_PER_BUCKET, BucketedTable
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Layer, Snapshot, TableFiles, Warehouse, Writes

LINES_TABLE = "order_lines"


class CurrentShop:
    """The current orders, items and `derived` tables, stored in one layer and committed atomically.

    Items are stored twice, bucketed by item id and by order id, so that a batch can look up both an item's previous
    order and an order's other items without reading unaffected buckets. Batches append to both copies instead of
    rewriting them: the first logs item updates, and the second logs items added to or `withdrawn` from an order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        derived: Sequence[str] = (*MARTS, LINES_TABLE),
        layer: Layer | None = None,
        ids_per_bucket: int = IDS_PER_BUCKET,
    ):
        self.layer = layer or warehouse.layer("current_marts")
        self._warehouse = warehouse
        self._merged = {
            name: UpdateLog(self.layer, name, ids_per_bucket) for name in FILE_ENTITIES
        }
        self._by_order = BucketedTable(
            self.layer, "items_by_order", "order_id", ids_per_bucket
        )
        self._derived = {
            name: (
                _MonthlyLines(self.layer)
                if name == LINES_TABLE
                else _IncrementalMart(self.layer, name, ids_per_bucket)
            )
            for name in derived
        }

    def follow_landing(self) -> None:
        """Rebuild all tables from the landing layer, unless they are already based on its current tables."""
        landing = self._warehouse.landing.snapshot()
        base = self._base()
        is_base_current = all(
            landing.files(name) == base.tables.get(name) for name in ENTITY_SCHEMAS
        )
        if is_base_current and self._by_order.note("derived") == list(self._derived):
            return
        sources = {
            name: landing.read(name).select(schema.names)
            for name, schema in ENTITY_SCHEMAS.items()
        }
        with scratch_scope():
            has_marts = any(name in MART_SPECS for name in self._derived)
            lines = order_lines(stage(sources), by_order=has_marts).withColumn(
                "sign", lit(1)
            )
            inputs = self._inputs(
                materialize(lines)
                if has_marts and LINES_TABLE in self._derived
                else lines
            )
            writes = {
                **{
                    name: partial(table.loaded, sources[name])
                    for name, table in self._merged.items()
                },
                self._by_order.name: partial(
                    self._by_order.created,
                    _filter_joinable_items(sources["order_items"]),
                ),
                **{
                    name: partial(table.created, inputs[name])
                    for name, table in self._derived.items()
                },
            }
            self.layer.apply(
                writes, landing_version=landing.version, derived=list(self._derived)
            )

    def update(self, order_updates: DataFrame, item_updates: DataFrame) -> None:
        """Apply one batch from each feed, first rebuilding from the landing tables if there was a new ingestion."""
        self.follow_landing()
        with scratch_scope():
            self.layer.apply(self.changes(order_updates, item_updates))

    def changes(self, order_updates: DataFrame, item_updates: DataFrame) -> Writes:
        """Return the deferred writes that apply one batch from each feed."""
        orders = self._merged["orders"]
        items = self._merged["order_items"]
        item_deltas = materialize(
            _compute_net_changes(
                _build_signed_deltas(
                    *map(
                        _filter_joinable_items,
                        items.before_and_after(item_updates, item_updates),
                    )
                )
            )
        )
        affected_order_ids = materialize(
            order_updates.select("order_id")
            .dropna()
            .union(item_deltas.select("order_id"))
            .distinct()
        )
        removed_items, added_items = (
            item_deltas.filter(col("sign") == sign).drop("sign") for sign in (-1, 1)
        )
        items_before = materialize(
            _filter_active_items(self._by_order.rows_of(affected_order_ids))
        )
        items_after = items_before.exceptAll(
            removed_items.select(items_before.columns)
        ).unionByName(added_items)

        master_data = {name: self._base().read(name) for name in DATABASE_ENTITIES}
        versions = zip(
            orders.before_and_after(affected_order_ids, order_updates),
            (items_before, items_after),
            strict=True,
        )
        lines = _build_signed_deltas(
            *(
                order_lines(
                    stage({**master_data, "orders": orders_df, "order_items": items_df})
                )
                for orders_df, items_df in versions
            )
        )
        inputs = self._inputs(
            materialize(lines) if LINES_TABLE in self._derived else lines
        )
        entries = _entries(added_items).unionByName(
            _entries(removed_items, withdrawn=True)
        )
        return {
            "orders": partial(orders.merged, order_updates),
            "order_items": partial(items.merged, item_updates),
            self._by_order.name: partial(
                self._by_order.appended,
                entries,
                lambda uncompacted: _entries(_filter_active_items(uncompacted)),
                cheap_scans=True,
            ),
            **{
                name: partial(table.updated, inputs[name])
                for name, table in self._derived.items()
            },
        }

    def read(self, name: str) -> DataFrame:
        """Read a derived table by name."""
        return self.layer.open(
            name, self._derived[name].visible(self.layer.snapshot().files(name))
        )

    def publish_marts(self) -> None:
        """Publish the current version of the three marts to the dashboard without copying their files."""
        snapshot = self.layer.snapshot()
        marts = {
            name: self.layer.lent(self._derived[name].visible(snapshot.files(name)))
            for name in MARTS
        }
        if any(
            self._warehouse.analytics.snapshot().tables.get(name) != files
            for name, files in marts.items()
        ):
            self._warehouse.analytics.commit(marts)

    def _inputs(self, lines: DataFrame) -> dict[str, DataFrame]:
        """Return each derived table's input: the signed lines, or a mart's aggregates from one shared pass."""
        specs = {
            name: spec for name, spec in MART_SPECS.items() if name in self._derived
        }
        aggregates = (
            materialize(compute_mart_aggregates(lines, list(specs.values())))
            if specs
            else None
        )
        return {
            LINES_TABLE: lines,
            **{
                name: spec.own(aggregates).drop("_lines")
                for name, spec in specs.items()
            },
        }

    def _base(self) -> Snapshot:
        """Return the landing snapshot that the tables were loaded from."""
        return self._warehouse.landing.snapshot(
            self._by_order.note("landing_version") or 0
        )


def _filter_joinable_items(items: DataFrame) -> DataFrame:
    """Keep items with a non-null `item_id` and `order_id`, which an order line requires."""
    return items.select(ENTITY_SCHEMAS["order_items"].names).dropna(
        subset=["item_id", "order_id"]
    )


def _entries(items: DataFrame, withdrawn: bool = False) -> DataFrame:
    return items.withColumn("withdrawn", lit(withdrawn))


def _filter_active_items(entries: DataFrame) -> DataFrame:
    """Return the items that have not been withdrawn. Rows from the initial load have no `withdrawn` flag."""
    if "withdrawn" not in entries.columns:
        return entries
    added, removed = (
        entries.filter(f"withdrawn IS {state}").drop("withdrawn")
        for state in ("NOT TRUE", "TRUE")
    )
    return added.exceptAll(removed)


def _build_signed_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )


def _compute_net_changes(deltas: DataFrame) -> DataFrame:
    """Sum `sign` per distinct row and drop rows whose additions and retractions cancel out."""
    return (
        deltas.groupBy(deltas.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


class _IncrementalMart:
    """A mart stored with its underlying sums and counts, used to detect when a sum becomes null or a group empty."""

    def __init__(self, layer: Layer, name: str, ids_per_bucket: int):
        self._layer = layer
        self._name = name
        self._shape = MART_SPECS[name]
        self._buckets = (
            BucketedTable(layer, name, "customer_id", ids_per_bucket)
            if name == CUSTOMER_MART
            else None
        )

    def created(self, aggregates: DataFrame) -> TableFiles:
        mart = self._mart_rows(aggregates)
        return (
            self._buckets.created(mart)
            if self._buckets
            else self._layer.write(self._name, mart)
        )

    def updated(self, aggregates: DataFrame) -> TableFiles:
        """Apply aggregated line deltas. The customer mart reads and rewrites only buckets with changed metrics."""
        deltas = aggregates.filter(
            any_of(col(name) != 0 for name in (*COUNT_COLUMNS, "_revenue"))
        )
        if not self._buckets:
            return self._layer.write(
                self._name, self._added(self._layer.read(self._name), deltas)
            )
        affected_buckets = self._buckets.buckets_of(deltas)
        updated_rows = self._added(self._buckets.rows_of(deltas), deltas)
        return self._buckets.rewritten(
            affected_buckets,
            lambda target: anti_join_ids(target, deltas, "customer_id").unionByName(
                updated_rows
            ),
        )

    def visible(self, files: TableFiles) -> TableFiles:
        return files.showing([*self._shape.keys, *self._shape.columns, "refreshed_at"])

    def _added(self, target: DataFrame, deltas: DataFrame) -> DataFrame:
        return self._mart_rows(
            merge_partial_aggregates(
                target.select(deltas.columns).union(deltas), self._shape.keys
            )
        )

    def _mart_rows(self, aggregates: DataFrame) -> DataFrame:
        columns = {
            name: expr(expression) for name, expression in self._shape.columns.items()
        }
        return with_refreshed_at(aggregates.filter("_orders > 0").withColumns(columns))


class _MonthlyLines:
    """Order lines partitioned by `order_month`: 'YYYY-MM', or 'unknown' for lines without a date."""

    def __init__(self, layer: Layer):
        self._layer = layer

    def created(self, lines: DataFrame) -> TableFiles:
        """Write the lines partitioned by month. Skip the rebalance shuffle, as rows are wide and partitions few."""
        monthly_lines = _with_month(lines).drop("sign")
        return self._layer.write(
            LINES_TABLE,
            monthly_lines,
            "order_month",
            sort_by=["order_id", "item_id"],
            rebalance=False,
        )

    def updated(self, lines: DataFrame) -> TableFiles:
        """Rewrite only the month partitions with changed lines. Partitions that become empty are dropped."""
        snapshot = self._layer.snapshot()
        lines = _with_month(lines)
        changed_months = _find_changed_months(lines)
        unaffected_lines = anti_join_ids(
            snapshot.read(LINES_TABLE, changed_months), lines, "order_id"
        )
        updated_lines = lines.filter(
            (col("sign") > 0) & col("order_month").isin(changed_months)
        ).drop("sign")
        return (
            snapshot.files(LINES_TABLE)
            .without(changed_months)
            .plus(self.created(unaffected_lines.unionByName(updated_lines)))
        )

    def visible(self, files: TableFiles) -> TableFiles:
        return files


def _find_changed_months(lines: DataFrame) -> list[str]:
    """Return the months with net line changes. A checksum detects most; the rest are compared row by row."""
    checksum = F.sum(
        col("sign") * F.hash(*lines.drop("sign").columns).cast("decimal(10,0)")
    )
    mismatched_months = [
        month
        for month, difference in lines.groupBy("order_month").agg(checksum).collect()
        if difference
    ]
    remaining_changes = _compute_net_changes(
        lines.filter(~col("order_month").isin(mismatched_months))
    )
    return mismatched_months + [
        row.order_month
        for row in remaining_changes.select("order_month").distinct().collect()
    ]


def _with_month(lines: DataFrame) -> DataFrame:
    month = substring(col("order_date").cast("string"), 1, 7)
    return lines.withColumn("order_month", coalesce(month, lit("unknown")))


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly line counts and revenue between two versions of the order lines table."""
    is_after = col("sign") > 0
    amount = col("line_total")
    return (
        _build_signed_deltas(before, after)
        .groupBy("order_month")
        .agg(
            count_if(~is_after).alias("lines_before"),
            count_if(is_after).alias("lines_after"),
            total_or_zero(when(~is_after, amount)).alias("revenue_before"),
            total_or_zero(when(is_after, amount)).alias("revenue_after"),
        )
    )
