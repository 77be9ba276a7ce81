"""Table-driven quality rules maintained by analysts. An invalid rule yields 'error' without blocking the others."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from martwright.quality.checks import Measure, outcome, compute_measures
from martwright.sources.tables import literal_table

# Column types supported by each single-column metric.
_COLUMN_TYPES = {
    "missing_count": DataType,
    "invalid_count": StringType,
    "min": (IntegralType, DecimalType),
}


def run_rules(rules: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the rules and return one row per rule with its value and outcome.

    Only distinct measure definitions are collected to the driver to build the query. Rules that differ only in name,
    threshold or severity share a measure.
    """
    rules = rules.selectExpr(
        "*", "to_json(struct(dataset, metric, column_names, valid_values)) AS request"
    )
    requests = (
        rules.select("request", "dataset", "metric", "column_names", "valid_values")
        .distinct()
        .collect()
    )
    measures = {
        row.request: measure
        for row in requests
        if (measure := _parse_measure(row, datasets))
    }
    spark = rules.sparkSession
    if measures:
        measure_ids = literal_table(
            spark, enumerate(measures), "measure_no int, request string"
        )
        values = compute_measures(datasets, list(measures.values())).join(
            measure_ids, "measure_no"
        )
    else:
        values = literal_table(spark, [], "request string, value double")
    return rules.join(values, "request", "left").select(
        "rule_id", "check_name", "value", outcome().alias("outcome")
    )


def _parse_measure(rule: Row, datasets: Mapping[str, DataFrame]) -> Measure | None:
    """Parse a rule into a `Measure`, or return None if its dataset, metric and columns are not a valid combination."""
    if rule.dataset not in datasets:
        return None
    if rule.metric == "row_count":
        return Measure(rule.dataset, rule.metric)
    column_types = {
        field.name: field.dataType for field in datasets[rule.dataset].schema
    }
    columns = rule.column_names or []
    if not columns or any(name not in column_types for name in columns):
        return None
    if rule.metric == "duplicate_count":
        return Measure(rule.dataset, rule.metric, tuple(sorted(set(columns))))
    if len(columns) > 1 or not isinstance(
        column_types[columns[0]], _COLUMN_TYPES.get(rule.metric, ())
    ):
        return None
    if rule.metric == "invalid_count" and rule.valid_values is None:
        return None
    valid_values = tuple(
        value for value in rule.valid_values or () if value is not None
    )
    return Measure(rule.dataset, rule.metric, tuple(columns), valid_values)
