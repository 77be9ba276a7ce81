"""Data quality check suites and column tests for each layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, when

from martwright.models.marts import CATEGORY_MART, CUSTOMER_MART, STATUS_MART
from martwright.quality.checks import Check, Measure, run_checks
from martwright.schemas import ORDER_STATUSES, ENTITY_ID_COLUMNS, Tables


def not_empty(dataset: str) -> Check:
    return Check(f"{dataset} has rows", Measure(dataset, "row_count"), ">")


def not_null(dataset: str, *columns: str) -> list[Check]:
    return [
        Check(
            f"{dataset}.{name} is never null",
            Measure(dataset, "missing_count", (name,)),
        )
        for name in columns
    ]


def unique(dataset: str, *columns: str) -> Check:
    return Check(
        f"{dataset}.{'+'.join(columns)} is unique",
        Measure(dataset, "duplicate_count", columns),
    )


def key(dataset: str, column: str) -> list[Check]:
    return [*not_null(dataset, column), unique(dataset, column)]


def keyed_table_checks(dataset: str, column: str) -> list[Check]:
    return [not_empty(dataset), *key(dataset, column)]


def positive(dataset: str, *columns: str) -> list[Check]:
    return [
        Check(f"{dataset}.{name} is positive", Measure(dataset, "min", (name,)), ">")
        for name in columns
    ]


def not_negative(dataset: str, column: str) -> Check:
    return Check(
        f"{dataset}.{column} is not negative", Measure(dataset, "min", (column,)), ">="
    )


def accepted_values(
    dataset: str, column: str, values: Sequence[str], metric: str = "invalid_count"
) -> Check:
    return Check(
        f"{dataset}.{column} is an accepted value",
        Measure(dataset, metric, (column,), tuple(values)),
    )


SOURCE_CHECKS = (
    *keyed_table_checks("customers", "customer_id"),
    *key("customers", "email"),
    *not_null("customers", "first_name", "country"),
    *keyed_table_checks("products", "product_id"),
    *not_null("products", "name"),
    *positive("products", "unit_price"),
    not_negative("products", "stock"),
)

LANDING_CHECKS = (
    *[
        check
        for entity, id_column in ENTITY_ID_COLUMNS.items()
        for check in keyed_table_checks(entity, id_column)
    ],
    *not_null("orders", "customer_id", "status", "total_amount"),
    accepted_values("orders", "status", ORDER_STATUSES),
    *not_null("order_items", "order_id", "quantity"),
    *not_null("customers", "email"),
)

MART_CHECKS = (
    *keyed_table_checks(CUSTOMER_MART, "customer_id"),
    *not_null(CUSTOMER_MART, "customer_name"),
    *positive(CUSTOMER_MART, "total_revenue"),
    *keyed_table_checks(CATEGORY_MART, "category"),
    *positive(CATEGORY_MART, "total_revenue", "units_sold"),
    *keyed_table_checks(STATUS_MART, "status"),
    *positive(STATUS_MART, "nb_orders"),
)

# Standalone suites, not run by a refresh: a post-ingestion smoke test and checks on the raw order items file.
RECONCILIATION_CHECKS = tuple(not_empty(entity) for entity in ENTITY_ID_COLUMNS)
RAW_CHECKS = (
    not_empty("raw_order_items"),
    *not_null("raw_order_items", "order_id"),
    unique("raw_order_items", "order_id", "product_id"),
)

MODEL_TESTS = (
    *[
        test
        for entity, id_column in ENTITY_ID_COLUMNS.items()
        for test in key(entity, id_column)
    ],
    *[
        test
        for entity, id_column in ENTITY_ID_COLUMNS.items()
        for test in key(f"stg_{entity}", id_column)
    ],
    *not_null("stg_orders", "customer_id", "status", "total_amount"),
    accepted_values("stg_orders", "status", ORDER_STATUSES, "invalid_value_count"),
    *not_null("stg_order_items", "order_id", "product_id", "quantity"),
    *key("stg_customers", "email"),
    *not_null("stg_products", "product_name"),
    *key(CUSTOMER_MART, "customer_id"),
    *not_null(CUSTOMER_MART, "customer_name", "total_revenue"),
    *key(CATEGORY_MART, "category"),
    *not_null(CATEGORY_MART, "total_revenue"),
    *key(STATUS_MART, "status"),
    *not_null(STATUS_MART, "nb_orders"),
)

# Maps each metric to its column test name.
TEST_NAMES = {
    "missing_count": "not_null",
    "duplicate_count": "unique",
    "invalid_value_count": "accepted_values",
}


def as_test_report(results: DataFrame) -> DataFrame:
    """Format `MODEL_TESTS` results as a column test report with test names and failure counts."""
    return results.replace(TEST_NAMES, subset="metric").selectExpr(
        "dataset",
        "column_name",
        "metric AS test",
        "CAST(value AS bigint) AS failures",
        "outcome",
    )


def run_standalone_suites(
    landing_tables: Tables, raw_order_items: DataFrame
) -> DataFrame:
    """Run the reconciliation and raw suites, labeling each result with its `suite`."""
    results = run_checks(
        {**landing_tables, "raw_order_items": raw_order_items},
        RECONCILIATION_CHECKS + RAW_CHECKS,
    )
    suite = when(col("dataset") == "raw_order_items", "raw").otherwise("reconciliation")
    return results.select(suite.alias("suite"), "*")


def compute_source_check_history(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Run the source checks on all extracts at once and add each check's outcome from the previous extract."""
    check_window = Window.partitionBy("dataset", "metric", "column_name").orderBy(
        "extracted_on"
    )
    results = run_checks(extracts, SOURCE_CHECKS, by=["extracted_on"]).drop(
        "check_name"
    )
    return results.withColumn("previous_outcome", lag("outcome").over(check_window))
