"""Identify the records that fail column tests, so they do not have to be looked up manually."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from martwright.functions.logic import any_null
from martwright.models.marts import MART_KEYS
from martwright.quality.checks import Check
from martwright.quality.suites import TEST_NAMES
from martwright.schemas import ENTITY_ID_COLUMNS

FAILURES_TABLE = "test_failures"

# The key column that identifies a record in each dataset.
_RECORD_KEYS = {
    **ENTITY_ID_COLUMNS,
    **{f"stg_{entity}": id_col for entity, id_col in ENTITY_ID_COLUMNS.items()},
    **MART_KEYS,
}


def find_failing_records(
    datasets: Mapping[str, DataFrame], tests: Sequence[Check]
) -> DataFrame:
    """Return one row per test and failing `record`, with the number of affected rows.

    For not-null tests, `record` is the row's key; for other tests it is the duplicate or invalid value.
    All not-null tests on a dataset share a single scan.
    """
    failure_dfs, required_cols = [], defaultdict(list)
    for measure in (test.measure for test in tests):
        df, column = datasets[measure.dataset], measure.columns[0]
        labels = (measure.dataset, lit(column), measure.metric)
        if measure.metric == "missing_count":
            required_cols[measure.dataset].append(column)
        elif measure.metric == "duplicate_count":
            failure_dfs.append(
                _count_records(df.filter(isnotnull(column)), column, *labels).filter(
                    "row_count > 1"
                )
            )
        else:
            failure_dfs.append(
                _count_records(df.filter(measure.is_invalid()), column, *labels)
            )
    for dataset, columns in required_cols.items():
        null_cols = array_compact(
            array([when(isnull(column), column) for column in columns])
        )
        df = (
            datasets[dataset]
            .filter(any_null(columns))
            .withColumn("_absent", explode(null_cols))
        )
        failure_dfs.append(
            _count_records(
                df, _RECORD_KEYS[dataset], dataset, col("_absent"), "missing_count"
            )
        )
    return reduce(DataFrame.union, failure_dfs)


def _count_records(
    df: DataFrame, record_col: str, dataset: str, column_name: Column, metric: str
) -> DataFrame:
    counts = df.groupBy(column_name.alias("column_name"), record_col).agg(
        count("*").alias("row_count")
    )
    return counts.select(
        lit(dataset).alias("dataset"),
        "column_name",
        lit(TEST_NAMES[metric]).alias("test"),
        col(record_col).cast("string").alias("record"),
        "row_count",
    )
