"""Declarative checks evaluated in a single Spark query, and quality gates that stop a job on failure."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from martwright.functions.logic import all_not_null, any_null, first_matching_label
from martwright.sources.tables import literal_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Measure:
    """A scalar metric computed over a dataset.

    row_count: total rows. missing_count: rows with a null in `columns`. min: minimum value. invalid_count: rows
    with a value outside `valid_values`. invalid_value_count: distinct invalid values. duplicate_count: fully
    non-null combinations of `columns` that occur more than once.
    """

    dataset: str
    metric: str
    columns: tuple[str, ...] = ()
    valid_values: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The grouping key for metrics that count distinct values; empty for row-level metrics."""
        return (
            self.columns
            if self.metric in ("duplicate_count", "invalid_value_count")
            else ()
        )

    def is_invalid(self) -> Column:
        """Return a predicate for values outside `valid_values`. Nulls count as missing, not invalid."""
        value = col(self.columns[0])
        return value.isNotNull() & ~value.isin(list(self.valid_values))


@dataclass(frozen=True)
class Check:
    """A threshold condition on a measure. Violations with severity 'warn' do not fail the quality gate."""

    name: str
    measure: Measure
    comparison: str = "="
    threshold: float = 0
    severity: str = "fail"


class QualityGateError(RuntimeError):
    """Raised when one or more blocking checks fail."""

    def __init__(self, gate: str, failures: Sequence[str]):
        super().__init__(
            "\n  ".join([f"{gate}: {len(failures)} did not pass", *failures])
        )
        self.gate, self.failures = gate, list(failures)


def compute_measures(
    datasets: Mapping[str, DataFrame],
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    costly_scans: bool = False,
) -> DataFrame:
    """Return one row per measure and `by` group, with `measure_no` (its index in `measures`) and `value`.

    A dataset's row-level measures share one scan that shuffles only partial aggregates. Each distinct grouping key
    adds one aggregation over just the key columns, which Spark reuses between a table and a view of it.

    Set `costly_scans` for inputs such as databases, CSV files or views that shuffle. Row-level measures are then
    computed in the same pass as the dataset's first grouping key, trading a wider shuffle for one less scan.
    """
    first_keys = (
        {m.dataset: m.key for m in reversed(measures) if m.key} if costly_scans else {}
    )
    batches: dict[tuple, dict[int, Measure]] = defaultdict(dict)
    for i, measure in enumerate(measures):
        batches[measure.dataset, measure.key or first_keys.get(measure.dataset, ())][
            i
        ] = measure
    results = [
        _compute_in_single_pass(datasets[dataset], key, batch, by)
        for (dataset, key), batch in batches.items()
    ]
    return reduce(DataFrame.union, results)


def _compute_in_single_pass(
    df: DataFrame,
    key: Sequence[str],
    measures: Mapping[int, Measure],
    by: Sequence[str],
) -> DataFrame:
    """Compute partial aggregates per `key` value, then merge them into each measure's final value."""
    # Filter null keys at the scan, unless a row-level measure needs them or an entire `by` group could be lost.
    if not by and all(measure.key for measure in measures.values()):
        df = df.filter(all_not_null(key))
    agg_df = df.groupBy(*by, *key).agg(
        *[_partial_aggregate(measure).alias(f"m{i}") for i, measure in measures.items()]
    )
    if key:
        agg_df = agg_df.groupBy(*by).agg(
            *[_final_aggregate(measure, f"m{i}") for i, measure in measures.items()]
        )
    stack_args = ", ".join(f"{i}, double(m{i})" for i in measures)
    return agg_df.selectExpr(
        *by, f"stack({len(measures)}, {stack_args}) AS (measure_no, value)"
    )


def _partial_aggregate(measure: Measure) -> Column:
    """Return the measure's per-group aggregate. If the measure has a `key`, the rows must be grouped by it."""
    match measure.metric:
        case "row_count":
            return count("*")
        case "missing_count":
            return count_if(any_null(measure.columns))
        case "min":
            return F.min(measure.columns[0])
        case "invalid_count":
            return count_if(measure.is_invalid())
        case "invalid_value_count":
            return measure.is_invalid().cast("int")
        case "duplicate_count":
            return (expr("count(*) > 1") & all_not_null(measure.columns)).cast("int")
    raise ValueError(f"Unknown metric {measure.metric!r}")


def _final_aggregate(measure: Measure, column: str) -> Column:
    return expr(
        f"min({column}) AS {column}"
        if measure.metric == "min"
        else f"coalesce(sum({column}), 0) AS {column}"
    )


def outcome() -> Column:
    """Derive 'pass', 'warn', 'fail' or 'error' from the `value`, `comparison`, `threshold` and `severity` columns."""
    passed = expr(
        "CASE comparison WHEN '=' THEN value = threshold WHEN '>' THEN value > threshold "
        "WHEN '>=' THEN value >= threshold END"
    )
    return first_matching_label(
        {"error": passed.isNull(), "pass": passed, "warn": col("severity") == "warn"},
        "fail",
    )


def run_checks(
    datasets: Mapping[str, DataFrame],
    checks: Sequence[Check],
    by: Sequence[str] = (),
    costly_scans: bool = False,
) -> DataFrame:
    """Return one row per check and optional `by` group, with its value and outcome. See `compute_measures`."""
    values_df = compute_measures(
        datasets, [check.measure for check in checks], by, costly_scans
    )
    definitions_df = literal_table(
        values_df.sparkSession,
        [
            (i, c.measure.dataset, c.measure.metric, ",".join(c.measure.columns) or "*")
            + (c.name, c.comparison, c.threshold, c.severity)
            for i, c in enumerate(checks)
        ],
        "measure_no int, dataset string, metric string, column_name string, "
        "check_name string, comparison string, threshold double, severity string",
    )
    return values_df.join(definitions_df, "measure_no").select(
        "dataset",
        *by,
        "metric",
        "column_name",
        "check_name",
        "value",
        outcome().alias("outcome"),
    )


class CheckResult(NamedTuple):
    check_name: str
    value: float | None
    outcome: str

    def __str__(self) -> str:
        return f"{self.check_name} ({'no value' if self.value is None else f'measured {self.value:.15g}'})"


@dataclass(frozen=True)
class GateResult:
    """Check results for a quality gate."""

    results: tuple[CheckResult, ...] = ()

    @property
    def failures(self) -> list[str]:
        """A description of each check that failed or could not be evaluated."""
        return [
            str(result)
            for result in self.results
            if result.outcome in ("fail", "error")
        ]

    def enforce(self, gate: str) -> None:
        if self.failures:
            raise QualityGateError(gate, self.failures)


def evaluate_gate(results_df: DataFrame) -> GateResult:
    """Collect, log and summarize check results (one row per check, with `check_name`, `value` and `outcome`)."""
    return evaluate_gate_rows(results_df.collect())


def evaluate_gate_rows(rows: Sequence[Row]) -> GateResult:
    results = sorted(
        (CheckResult(row.check_name, row.value, row.outcome) for row in rows), key=str
    )
    for result in results:
        log.log(
            logging.INFO if result.outcome == "pass" else logging.WARNING,
            "%-5s %s",
            result.outcome,
            result,
        )
    return GateResult(tuple(results))
