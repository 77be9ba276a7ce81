"""Shared streaming components: the file source, deduplication and exactly-once writes to the warehouse.

Duplicates and late rows can arrive at any time, so state can never be evicted. That is too large for a state store,
which every run loads onto the executors. Instead, each micro-batch looks up its own IDs in warehouse tables.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.session import get_task_count
from martwright.sources.bucketed import BucketedTable
from martwright.sources.csv_files import append_csv, read_options
from martwright.sources.parquet import compressed_writer
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Layer, TableFiles, Writes

log = logging.getLogger(__name__)

BATCH_BYTES_PER_TASK = 64 * 2**20


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming Parquet or CSV files that share a schema."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def deliver(self, df: DataFrame) -> None:
        if self.file_format == "csv":
            append_csv(df, self.path)
        else:
            compressed_writer(df).parquet(self.path, "append")

    def stream(self) -> DataFrame:
        """Read the files as a stream, processing any backlog in micro-batches sized to the cluster."""
        options = read_options() if self.file_format == "csv" else {}
        batch_bytes = BATCH_BYTES_PER_TASK * get_task_count(self.spark)
        reader = self.spark.readStream.options(
            **options, maxBytesPerTrigger=batch_bytes
        )
        return reader.schema(self.schema).load(self.path, self.file_format)


@dataclass(frozen=True)
class Stream:
    """A streaming job that applies each micro-batch of `rows` to the tables of a `layer` it owns exclusively.

    The writes returned by `apply_batch` run concurrently and are committed together with the batch ID, so a batch
    that Spark replays after a crash is not applied twice. `after_batch` still runs again for a replayed batch.
    """

    rows: DataFrame
    layer: Layer
    apply_batch: Callable[[DataFrame], Writes]
    before_start: Callable[[], None] = lambda: None
    after_batch: Callable[[], None] = lambda: None

    def run(self, every: str | None = None) -> None:
        """Process all new data and stop, or keep running if `every` sets a trigger interval such as '1 minute'."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query as `run` does, but return it without blocking for the caller to manage."""
        with scratch_scope():
            self.before_start()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.foreachBatch(self._commit_once).trigger(
            **trigger
        )
        return writer.start(checkpointLocation=f"{self.layer.path}/_progress")

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if any(
            files.notes.get("batch_id", -1) >= batch_id
            for files in self.layer.snapshot().tables.values()
        ):
            log.info("Batch %d of %s is already applied", batch_id, self.layer.path)
        else:
            with scratch_scope():
                # Materialize the batch to parse it only once and bind it to a session that optimizes skewed joins.
                self.layer.apply(
                    self.apply_batch(materialize(batch_df, self.layer.spark)),
                    batch_id=batch_id,
                )
        self.after_batch()


class SeenUpdates:
    """Tracks every update ID a stream has processed, to detect duplicates however late they arrive."""

    def __init__(self, layer: Layer, ids_per_bucket: int):
        self._table = BucketedTable(layer, "seen_updates", "update_id", ids_per_bucket)

    def first_arrivals(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop updates already seen in earlier batches."""
        updates_df = batch_df.distinct()
        if self._table.exists():
            updates_df = updates_df.join(
                self._table.rows_of(batch_df), "update_id", "left_anti"
            )
        return materialize(updates_df)

    def remembering(self, updates_df: DataFrame) -> Writes:
        return {
            self._table.name: lambda: self._table.appended(
                updates_df.select("update_id")
            )
        }


def merge_batch_totals(
    layer: Layer,
    table: str,
    totals_df: DataFrame,
    keys: list[str],
    partition_by: str | None = None,
) -> TableFiles:
    """Write the next version of a running totals table with `totals_df` added, rewriting only affected partitions."""
    current_files = layer.snapshot().tables.get(table)
    if current_files is None:
        return layer.write(table, totals_df, partition_by)
    sum_exprs = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in totals_df.dtypes
        if column not in keys
    ]
    if partition_by is None:
        return layer.write(
            table,
            layer.open(table, current_files)
            .unionByName(totals_df)
            .groupBy(*keys)
            .agg(*sum_exprs),
        )
    partitions = [row[0] for row in totals_df.select(partition_by).distinct().collect()]
    merged_df = (
        layer.open(table, current_files.only(partitions))
        .unionByName(totals_df)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return current_files.without(partitions).plus(
        layer.write(table, merged_df, partition_by)
    )
