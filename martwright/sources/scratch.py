"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local_mode
from martwright.sources.files import TemporaryFolder
from martwright.sources.parquet import compressed_writer

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder and return its path. It is deleted when the enclosing `scratch_scope` or the app exits."""
    return _new_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in long-running loops."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back with `spark`, which defaults to the DataFrame's session.

    This truncates the lineage like a checkpoint. Downstream steps can also prune columns and plan joins using
    the table's actual size instead of an estimate.
    """
    spark = spark or rows.sparkSession
    folder = _new_folder(spark, "step")
    compressed_writer(rows).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch tables behind DataFrames returned by `materialize`.

    Call this only when nothing will read them again. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.discard()


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, checkpoint_root(spark), f"martwright-{label}")
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder
