"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Source rows compress to a few bytes each, so Spark's default thresholds would put tens of millions in one task.
SKEW_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

ROWS_PER_PARTITION = 500_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TUNED_PARTITIONS_KEY = "martwright.fittedPartitionNum"

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes; Spark's default cache size of 100 would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application is single-tenant, so its streaming sessions can share those compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide a hot key from skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Use a shuffled hash join, which avoids sorting the large side, when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "martwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Open a session. Master, memory and `spark.checkpoint.dir` come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, sharing its memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, used as the parallelism for stages whose input size does not reflect cost."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def enable_skew_splitting(spark: SparkSession) -> None:
    """Configure AQE to split skewed partitions in joins and writes, even at the cost of an extra shuffle.

    Spark reads these settings at execution time, so they must remain set after the call that builds the DataFrame.
    Sessions from `build_session` already have them.
    """
    set_if_unset(spark, SKEW_SETTINGS)


def tune_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Scale the initial shuffle partition count with `row_count` to keep the rows per task bounded.

    AQE coalesces small partitions but does not split uniformly large ones. The count is only ever increased, and a
    user-configured value is never overridden. Like the skew settings, it remains set after the call.
    """
    required = -(-row_count // ROWS_PER_PARTITION)
    current = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if current in (
        None,
        spark.conf.get(_TUNED_PARTITIONS_KEY, None),
    ) and required > int(current or get_task_count(spark)):
        for key in (_TUNED_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
            spark.conf.set(key, str(required))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small jobs do not queue behind large ones."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run `action` concurrently for each name and return the results by name."""
    return run_concurrently(spark, {name: partial(action, name) for name in names})
