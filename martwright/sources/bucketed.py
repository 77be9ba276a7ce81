"""Tables range-partitioned by id, so that an update reads and rewrites only the affected buckets."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from martwright.functions.logic import any_of
from martwright.operators.differences import compare_row_frequencies
from martwright.operators.id_sets import semi_join_ids, estimate_bitmap_words
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Layer, TableFiles

BUCKET = "bucket"
IDS_PER_BUCKET = 1 << 22
# A bucket that reaches this many writes is compacted by the next write.
MAX_WRITES_PER_BUCKET = 8

# A new table's buckets are widened while their count exceeds the maximum, or more than a few are nearly empty.
_MAX_FIRST_BUCKETS = 4096
_FEW_BUCKETS = 64
_NEARLY_EMPTY_ROWS = 100_000
_MAX_PUSHED_RANGES = 32
# Shuffle rows by bucket only if the output files would otherwise average fewer rows than this.
_MIN_ROWS_PER_FILE = 10_000


class BucketedTable:
    """A table range-partitioned into buckets of consecutive ids.

    Ids increase over time and most changes affect recent rows, so a batch touches few buckets, whereas hash
    partitioning would touch them all. Each bucket's id range is fixed, so its size is independent of table history.

    Write methods return the table's next version so the caller can commit it together with other tables.
    `ids_per_bucket` applies only to a new table; later versions keep the original bucket width.
    """

    def __init__(
        self, layer: Layer, name: str, key: str, ids_per_bucket: int = IDS_PER_BUCKET
    ):
        self.layer, self.name, self.key = layer, name, key
        self._ids_per_bucket = ids_per_bucket

    def exists(self) -> bool:
        return self.layer.exists(self.name)

    def note(self, name: str):
        """Return a metadata value committed with the table, or None if there is none."""
        return self._stored().notes.get(name) if self.exists() else None

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        return self.layer.read(self.name, buckets).drop(BUCKET)

    def written_since(self, version: int) -> DataFrame:
        """Read all files added after the given layer version. The result includes every row changed since then."""
        previous = self.layer.snapshot(version).tables.get(self.name)
        current = self._stored()
        new_folders = sorted(
            set(current.folders) - set(previous.folders if previous else ())
        )
        return self.layer.open(self.name, replace(current, folders=new_folders)).drop(
            BUCKET
        )

    def buckets_of(self, rows: DataFrame) -> list[int]:
        return [
            row[0]
            for row in rows.select(self._bucket(self._width())).distinct().collect()
        ]

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the stored rows matching `keys`, which may include null.

        The scan is pruned to the keys' buckets, and within those to row groups and pages in the keys' min/max range.
        """
        key = col(self.key)
        aggregates = (
            F.min(key),
            F.max(key),
            bool_or(key.isNull()),
            estimate_bitmap_words(self.key),
        )
        key_ranges = (
            keys.groupBy(self._bucket(self._width())).agg(*aggregates).collect()
        )
        stored_df = self.read([bucket for bucket, *_ in key_ranges])
        if len(key_ranges) <= _MAX_PUSHED_RANGES:
            predicates = (
                key.between(low, high) | (key.isNull() & has_null)
                for _, low, high, has_null, _ in key_ranges
            )
            stored_df = stored_df.filter(any_of(predicates))
        return semi_join_ids(
            stored_df,
            keys,
            self.key,
            sum(bitmap_words for *_, bitmap_words in key_ranges),
        )

    def with_stored_rows(self, incoming_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Union `incoming_df` with the stored rows matching `keys`, flagging the latter with `is_stored`."""
        rows = incoming_df.withColumn("is_stored", lit(False))
        if not self.exists():
            return rows
        return rows.unionByName(
            self.rows_of(keys).withColumn("is_stored", lit(True)),
            allowMissingColumns=True,
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct `rows` that are not already in the table."""
        grouped = self.with_stored_rows(rows, keys=rows).groupBy(*rows.columns)
        return (
            grouped.agg(bool_or("is_stored").alias("_seen"))
            .filter("NOT _seen")
            .drop("_seen")
        )

    def created(self, rows: DataFrame, ids: DataFrame | None = None) -> TableFiles:
        """Write a version with only `rows`. Sparse ids get wider buckets; pass `ids` to size them more cheaply."""
        width = self._ids_per_bucket
        while True:
            bucket_count, row_count, needs_rebalance = self._layout(ids or rows, width)
            if bucket_count <= min(
                max(row_count // _NEARLY_EMPTY_ROWS, _FEW_BUCKETS), _MAX_FIRST_BUCKETS
            ):
                return self._write(
                    rows, width, rebalance=needs_rebalance or ids is not None
                )
            width *= 16

    def appended(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        cheap_scans: bool = False,
    ) -> TableFiles:
        """Write a version with `rows` appended as new files. `compact` may reduce rows in buckets due for compaction.

        With `cheap_scans` (e.g. for materialized input), `rows` is scanned again to check if the write needs a shuffle.
        """
        if not self.exists():
            return self.created(rows)
        needs_rebalance = not cheap_scans or self._layout(rows, self._width()).scattered
        return self.rewritten(
            [], lambda df: rows.unionByName(compact(df)), needs_rebalance
        )

    def rewritten(
        self,
        buckets: list[int],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> TableFiles:
        """Write a version with `transform` applied to the given buckets and to any that are due for compaction."""
        current = self._stored()
        to_compact = [
            int(bucket)
            for bucket, writes in current.writes_per_partition().items()
            if writes >= MAX_WRITES_PER_BUCKET
        ]
        new_files = self._write(
            transform(self.read(buckets + to_compact)),
            self._width(),
            rebalance or bool(to_compact),
        )
        return current.without(buckets + to_compact).plus(new_files)

    def changed(self, removed: DataFrame, added: DataFrame) -> TableFiles:
        """Write a version that deletes `removed` and inserts `added`. Only buckets with deletes need a rewrite."""
        if not self.exists() or not (buckets := self.buckets_of(removed)):
            return self.appended(added)
        return self.rewritten(
            buckets,
            lambda rows: rows.exceptAll(removed.select(rows.columns)).unionByName(
                added
            ),
        )

    def with_keys_replaced(self, keys: DataFrame, rows: DataFrame) -> TableFiles:
        """Replace the rows for `keys` with `rows`, which must be distinct. Unchanged rows do not trigger a rewrite."""
        if not self.exists():
            return self.created(rows, keys)
        diff_df = materialize(
            compare_row_frequencies(self.rows_of(keys), rows).filter(
                "left_copies != right_copies"
            )
        )
        return self.changed(
            *(
                diff_df.filter(f"{side}_copies > 0").select(rows.columns)
                for side in ("left", "right")
            )
        )

    def commit(self, version: TableFiles) -> None:
        self.layer.commit({self.name: version})

    def _stored(self) -> TableFiles:
        return self.layer.snapshot().files(self.name)

    def _width(self) -> int:
        return self._stored().notes["ids_per_bucket"]

    def _bucket(self, width: int) -> Column:
        return expr(f"coalesce(`{self.key}`, 0) div {width}")

    def _layout(self, rows: DataFrame, width: int) -> Row:
        """Return the approximate bucket count, the row count and whether an unshuffled write would make small files."""
        assignments = rows.select(
            self._bucket(width).alias(BUCKET), spark_partition_id().alias("task")
        )
        file_count = approx_count_distinct(xxhash64(BUCKET, "task"))
        return assignments.agg(
            approx_count_distinct(BUCKET).alias("buckets"),
            count("*").alias("rows"),
            (count("*") < file_count * _MIN_ROWS_PER_FILE).alias("scattered"),
        ).first()

    def _write(self, rows: DataFrame, width: int, rebalance: bool) -> TableFiles:
        bucketed_df = rows.withColumn(BUCKET, self._bucket(width))
        return self.layer.write(
            self.name, bucketed_df, BUCKET, [self.key], rebalance, ids_per_bucket=width
        )
