"""Merge a change data capture (CDC) feed into a table.

Each update contains a full row plus `update_id`, `changed_at`, `exported_at` and optionally `is_deleted`. The
target table tracks which update produced each row and keeps deleted ids as tombstones. Merges are therefore
idempotent and order-independent: late, duplicate or out-of-order batches produce the same table.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from martwright.operators.joins import skew_join
from martwright.schemas import ENTITY_SCHEMAS, TIMESTAMP, ENTITY_ID_COLUMNS
from martwright.sources.bucketed import IDS_PER_BUCKET, BucketedTable
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Layer, TableFiles, Warehouse


@dataclass(frozen=True)
class ExportSpans:
    """Consecutive, equal-length intervals of `exported_at`, defined by the boundaries between them."""

    borders: tuple[datetime, ...] = ()

    @classmethod
    def covering(
        cls, feeds: Iterable[DataFrame], num_intervals: int = 3
    ) -> "ExportSpans":
        export_times = reduce(
            DataFrame.union, [feed.select("exported_at") for feed in feeds]
        )
        earliest, latest = export_times.agg(
            F.min("exported_at"), F.max("exported_at")
        ).first()
        if earliest == latest:
            return cls()
        interval = (latest - earliest) / num_intervals
        return cls(
            tuple(earliest + interval * step for step in range(1, num_intervals))
        )

    def split(self, feed: DataFrame) -> list[DataFrame]:
        """Split the feed into one batch per interval. Each row belongs to exactly one batch."""
        exported_at = col("exported_at")
        boundaries = [lit(str(boundary)).cast(TIMESTAMP) for boundary in self.borders]
        lower_bounds = [
            lit(True),
            *[exported_at >= boundary for boundary in boundaries],
        ]
        upper_bounds = [*[exported_at < boundary for boundary in boundaries], lit(True)]
        return [
            feed.filter(lower & upper)
            for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
        ]


class MergedTable:
    """A copy-on-write table of orders or order items that reflects the latest merged updates."""

    def __init__(
        self,
        warehouse: Warehouse,
        entity: str,
        layer: Layer | None = None,
        ids_per_bucket: int = IDS_PER_BUCKET,
    ):
        layer = layer or warehouse.layer(f"current_{entity}")
        self._landing = warehouse.landing
        self._table = BucketedTable(
            layer, entity, ENTITY_ID_COLUMNS[entity], ids_per_bucket
        )

    def follow_landing(self) -> None:
        """Reload from the landing table, unless this table is already based on its current version."""
        name = self._table.name
        landing = self._landing.snapshot()
        base = self._landing.snapshot(self._table.note("landing_version") or 0)
        if landing.files(name) != base.tables.get(name):
            files = self.loaded(landing.read(name).select(ENTITY_SCHEMAS[name].names))
            self._table.commit(files.noting(landing_version=landing.version))

    def load(self, full_export: DataFrame) -> None:
        """Overwrite the table with a deduplicated full export."""
        self._table.commit(self.loaded(full_export.distinct(), full_export))

    def loaded(self, df: DataFrame, ids: DataFrame | None = None) -> TableFiles:
        """Write an uncommitted table version containing only the given rows, which must be distinct."""
        return self._table.created(as_merge_target(df, self._table.key), ids)

    def merge(self, updates: DataFrame) -> None:
        self._table.commit(self.merged(updates))

    def merged(self, updates: DataFrame) -> TableFiles:
        """Merge one batch and return the uncommitted version. Only affected buckets are read and rewritten."""
        table = self._table
        affected_buckets = table.buckets_of(updates.filter(isnotnull(table.key)))
        return table.rewritten(
            affected_buckets, lambda target: merge_updates(target, updates, table.key)
        )

    def version(self) -> int:
        return self._table.layer.snapshot().version

    def written_since(self, version: int) -> DataFrame:
        """Return the rows inserted or updated since `version`, along with the other rows in their buckets."""
        return get_active_rows(self._table.written_since(version))

    def read(self) -> DataFrame:
        return get_active_rows(self._table.read())

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for the given keys without a full table scan."""
        return get_active_rows(self._table.rows_of(keys))


class UpdateLog:
    """A merge-on-read table of orders or order items, used only for lookups by id.

    A batch appends files instead of rewriting them, so its cost is proportional to its size. Updates to an id are
    merged at lookup time, and a bucket is compacted after several appends.
    """

    def __init__(self, layer: Layer, entity: str, ids_per_bucket: int = IDS_PER_BUCKET):
        self._table = BucketedTable(
            layer, entity, ENTITY_ID_COLUMNS[entity], ids_per_bucket
        )

    def loaded(self, df: DataFrame) -> TableFiles:
        """Write an uncommitted table version containing only the given rows, which must be distinct."""
        return self._table.created(as_merge_target(df, self._table.key))

    def merged(self, updates: DataFrame) -> TableFiles:
        """Append one batch and return the uncommitted version."""
        aligned_updates = _align_to_target_schema(
            self._table.read([]), updates, self._table.key
        )
        return self._table.appended(aligned_updates, self._settled, cheap_scans=True)

    def before_and_after(
        self, keys: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows for `keys` before and after applying `updates`. Every updated id must be in `keys`."""
        target = materialize(self._table.rows_of(keys))
        return get_active_rows(self._settled(target)), get_active_rows(
            merge_updates(target, updates, self._table.key)
        )

    def _settled(self, target: DataFrame) -> DataFrame:
        return merge_updates(target, target.limit(0), self._table.key)


def as_merge_target(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and add CDC metadata columns that mark the rest as never updated."""
    metadata_defaults = {
        "changed_at": lit(None).cast(TIMESTAMP),
        "update_id": lit(None).cast("bigint"),
        "is_deleted": lit(False),
    }
    return df.filter(isnotnull(key)).withColumns(metadata_defaults)


def merge_updates(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert the latest update for each key, replacing all existing rows for that key.

    Updates are ordered by `changed_at` (null is earliest), then by `update_id`. The latest is selected with an
    aggregation, so even a heavily skewed key is reduced before the shuffle.
    """
    updates = _align_to_target_schema(target, updates, key).union(
        target.filter("update_id IS NOT NULL")
    )
    value_columns = [
        name for name in target.columns if name not in (key, "changed_at", "update_id")
    ]
    latest = (
        updates.groupBy(key)
        .agg(F.max(struct("changed_at", "update_id", *value_columns)).alias("latest"))
        .select(key, "latest.*")
    )
    unchanged = skew_join(
        target.filter("update_id IS NULL"),
        updates.select(key).distinct(),
        key,
        "left_anti",
    )
    return unchanged.unionByName(latest).select(*target.columns)


def _align_to_target_schema(
    target: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Drop updates with a null key and select the target's columns, defaulting `is_deleted` to false."""
    is_deleted = (
        coalesce("is_deleted", lit(False))
        if "is_deleted" in updates.columns
        else lit(False)
    )
    return (
        updates.filter(isnotnull(key))
        .withColumn("is_deleted", is_deleted)
        .select(*target.columns)
    )


def get_active_rows(target: DataFrame) -> DataFrame:
    """Filter out tombstones and drop all CDC metadata columns except `update_id`."""
    return target.filter("NOT is_deleted").drop("changed_at", "is_deleted")
