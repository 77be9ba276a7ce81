"""Helpers for running vectorized code on executors in bounded batches and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.operators.joins import skew_join
from martwright.session import set_if_unset, temporary_defaults
from martwright.sources.files import TemporaryFolder
from martwright.sources.scratch import checkpoint_root, materialize, scratch_scope

# Bytes of text processed per slice. The derived arrays are about 20x larger and should fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Maximum number of keys (up to 32 bytes each) to broadcast when filtering a large table. Above this, it is shuffled.
_MAX_BROADCAST_KEYS = 500_000

# A materialized step's shuffle files are never read again, but by default Spark keeps them until garbage collection.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# By default a task sends Python up to 64 MB per batch, and both the JVM and Python retain those buffers afterwards.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()

Columns = Sequence[pa.Array | np.ndarray | list]


def text_bytes(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Sanitize a text column for character operations: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory to survive executor loss, and delete the shuffle files."""
    with temporary_defaults(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


def materialize_and_clean_up(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and release all of its intermediate results."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, job())


def join_to_keys(table: DataFrame, materialized_keys: DataFrame, on: str) -> DataFrame:
    """Join a table of large rows to a key table, broadcasting the keys to avoid a shuffle if their count is small."""
    can_broadcast = materialized_keys.count() <= _MAX_BROADCAST_KEYS
    return skew_join(
        table, broadcast(materialized_keys) if can_broadcast else materialized_keys, on
    )


def with_computed_columns(
    rows: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `inputs` are serialized to Python.

    The first input must be binary and defaults to the text. `func` receives about `slice_bytes` of it at a time as a
    list, followed by the remaining inputs as Arrow arrays, and returns the new columns for those rows.
    """
    _prepare_workers(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_input, *other_inputs = batch.flatten()
            for row_slice in slice_by_bytes(first_input, slice_bytes):
                columns = func(
                    first_input[row_slice].to_pylist(),
                    *(array[row_slice] for array in other_inputs),
                )
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # Mark as non-deterministic so Spark does not evaluate the UDF again for a filter on its result.
    batch_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    input_struct = struct(
        *(
            column.alias(f"input_{i}")
            for i, column in enumerate(inputs or [text_bytes()])
        )
    )
    result_col = temp_column_name()
    output_columns = {name: col(result_col)[name] for name in return_type.names}
    return (
        rows.withColumn(result_col, batch_udf(input_struct))
        .withColumns(output_columns)
        .drop(result_col)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition, producing any number of rows."""
    _prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_cogrouped_shards(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames by `shard` and apply `func` to each pair of groups, producing any number of rows."""
    _prepare_workers(left.sparkSession)
    use_large_types = (
        left.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_shard(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.Table.from_arrays(
            list(func(left_table, right_table)), schema=arrow_schema
        )

    return (
        left.groupBy("shard")
        .cogroup(right.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def sum_count_vectors(
    docs: DataFrame, count: Callable[[list[bytes]], np.ndarray], size: int
) -> np.ndarray:
    """Sum count vectors of length `size` over all texts, first within each partition and then by counter index."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch[0]):
                sums += count(batch[0][row_slice].to_pylist())
        nonzero_indices = np.flatnonzero(sums)
        yield nonzero_indices, sums[nonzero_indices]

    partial_sums = map_batches(
        docs.select(text_bytes().alias("text")), sum_partition, "counter long, n long"
    )
    sparse_totals = partial_sums.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sparse_totals["counter"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals


def slice_by_bytes(
    values: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split a binary array into slices of about `target_bytes`. Individual values are never split."""
    return slice_by_sizes(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1,
        target_bytes,
    )


def slice_by_sizes(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices whose sizes sum to about `target_size`."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row from flat field arrays, which must be sorted by parent row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to executors that cannot import it, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package:
        return
    can_import = udf(lambda name: find_spec(name) is not None, "boolean")
    if not spark.range(0, 1, 1, 1).select(can_import(lit(package_dir.name))).first()[0]:
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = TemporaryFolder(spark, checkpoint_root(spark), "martwright-code")
        zip_name = f"code{temp_column_name()}.zip"
        folder.create_bytes(zip_name, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{zip_name}")
    _contexts_with_package.add(sc)


def _prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset and ship the package. The setting persists because Spark reads it lazily."""
    set_if_unset(spark, _BATCH_SETTINGS)
    ship_package(spark)


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=fields)
