import operator
from collections import Counter

import pytest
from martwright.quality import jobs, suites
from martwright.quality.checks import (
    Check,
    Measure,
    QualityGateError,
    evaluate_gate,
    run_checks,
)
from martwright.quality.failures import find_failing_records
from martwright.quality.quarantine import quarantine_sources
from martwright.quality.reconcile import evaluate_reconciliation_gate
from martwright.quality.rules import run_rules
from martwright.quality.sequences import find_id_gaps
from martwright.schemas import ENTITY_SCHEMAS
from martwright.sources.tables import literal_table, read_raw
from tests.support import to_multiset, shop, sql_rows, table

COMPARISONS = {"=": operator.eq, ">": operator.gt, ">=": operator.ge}


@pytest.fixture(scope="module")
def datasets(spark):
    rows = [
        (1, "a", 0),
        (1, "b", 2),
        (1, "b", 3),
        (2, "a", None),
        (None, None, 5),
        (None, None, 5),
    ]
    things_df = literal_table(spark, rows, "id int, kind string, size int")
    return {"things": things_df, "nothing": things_df.limit(0)}


@pytest.mark.parametrize("costly_scans", [False, True])
def test_each_metric_reports_expected_value_and_outcome(datasets, costly_scans):
    expected = {
        suites.not_empty("things"): (6, "pass"),
        suites.not_empty("nothing"): (0, "fail"),
        suites.not_null("things", "id")[0]: (2, "fail"),
        suites.not_null("nothing", "id")[0]: (0, "pass"),
        suites.unique("things", "kind"): (2, "fail"),
        suites.unique("things", "id", "kind"): (1, "fail"),
        suites.unique("things", "id", "size"): (0, "pass"),
        Check("rows outside", Measure("things", "invalid_count", ("kind",), ("a",))): (
            2,
            "fail",
        ),
        Check(
            "values outside",
            Measure("things", "invalid_value_count", ("kind",), ("a",)),
        ): (1, "fail"),
        suites.accepted_values("things", "kind", ["a", "b"]): (0, "pass"),
        suites.positive("things", "size")[0]: (0, "fail"),
        suites.not_negative("things", "size"): (0, "pass"),
        suites.positive("nothing", "size")[0]: (None, "error"),
    }
    rows = run_checks(datasets, list(expected), costly_scans=costly_scans).collect()
    results = {row.check_name: (row.value, row.outcome) for row in rows}
    assert results == {check.name: result for check, result in expected.items()}


def test_quality_gate_allows_warnings_and_reports_failures_and_errors(datasets):
    warning_check = Check(
        "only a warning", Measure("nothing", "row_count"), ">", severity="warn"
    )
    evaluate_gate(run_checks(datasets, [warning_check])).enforce("gate")
    checks = [
        warning_check,
        suites.unique("things", "id"),
        *suites.positive("nothing", "size"),
    ]
    with pytest.raises(QualityGateError) as exc_info:
        evaluate_gate(run_checks(datasets, checks)).enforce("gate")
    assert exc_info.value.failures == [
        "nothing.size is positive (no value)",
        "things.id is unique (measured 1)",
    ]


def test_reconciliation_fails_on_missing_rows_only_for_database_tables(spark):
    sources = shop(spark)
    assert not evaluate_reconciliation_gate(
        sources, {**sources, "orders": sources["orders"].limit(1)}
    ).failures
    with pytest.raises(
        QualityGateError,
        match="(?s)customers.*source=4, landing=1.*products.*source=5, landing=1",
    ):
        evaluate_reconciliation_gate(
            sources, {name: df.limit(1) for name, df in sources.items()}
        ).enforce("Reconciliation")


def test_valid_and_rejected_rows_add_up_to_deduplicated_source(
    spark, awkward, warehouse
):
    raw_tables = read_raw(spark, awkward)
    valid_tables, rejected_tables = quarantine_sources(raw_tables, warehouse)
    for name, df in raw_tables.items():
        assert to_multiset(valid_tables[name]) + to_multiset(
            rejected_tables[name].drop("reason")
        ) == to_multiset(list(to_multiset(df)))


def test_invalid_rule_reports_error_without_blocking_other_rules(spark, small):
    expected_by_rule = {
        ("raw_orders", "row_count", ("nonsense",), ">=", 5, None, None): (5, "pass"),
        (
            "raw_orders",
            "duplicate_count",
            ("customer_id", "status"),
            "=",
            0,
            None,
            "warn",
        ): (1, "warn"),
        (
            "raw_orders",
            "invalid_count",
            ("status",),
            "=",
            0,
            ("delivered", None),
            None,
        ): (3, "fail"),
        ("raw_orders", "invalid_count", ("status",), "=", 0, (), "WARN"): (5, "fail"),
        ("raw_orders", "min", ("total_amount",), "<", 100, None, "warn"): (75, "error"),
        ("raw_orders", "min", ("order_id",), ">", None, None, "warn"): (1, "error"),
        ("raw_orders", "invalid_count", ("status",), "=", 0, None, "warn"): (
            None,
            "error",
        ),
        ("raw_orders", "invalid_count", ("order_id",), "=", 0, ("1",), "warn"): (
            None,
            "error",
        ),
        ("raw_orders", "min", ("status",), ">", 0, None, "warn"): (None, "error"),
        ("raw_orders", "missing_count", ("Status",), "=", 0, None, "warn"): (
            None,
            "error",
        ),
        ("raw_orders", "missing_count", ("status", "order_id"), "=", 0, None, "warn"): (
            None,
            "error",
        ),
        ("raw_orders", "duplicate_count", (None,), "=", 0, None, "warn"): (
            None,
            "error",
        ),
        ("raw_orders", "freshness", ("order_date",), "=", 0, None, "warn"): (
            None,
            "error",
        ),
        (None, None, None, None, None, None, None): (None, "error"),
    }
    rules_df = table(
        spark,
        "quality_rules",
        [(rule_id, "label", *rule) for rule_id, rule in enumerate(expected_by_rule)],
    )
    tables = {"raw_orders": read_raw(spark, small)["orders"]}
    assert [
        (row.value, row.outcome)
        for row in sorted(run_rules(rules_df, tables).collect())
    ] == list(expected_by_rule.values())
    assert {row.outcome for row in run_rules(rules_df, {}).collect()} == {"error"}


def test_sample_rule_results_match_brute_force(spark, sample):
    def compute_metric(dataset, metric, columns, valid_values):
        schema = ENTITY_SCHEMAS.get(dataset.removeprefix("raw_"))
        if schema is None or not set(columns or ()) <= set(schema.names):
            return None
        rows = sql_rows(sample, f"SELECT {', '.join(columns or ['1'])} FROM {dataset}")
        non_null_rows = [row for row in rows if None not in row]
        match metric:
            case "row_count":
                return len(rows)
            case "missing_count":
                return len(rows) - len(non_null_rows)
            case "duplicate_count":
                return sum(count > 1 for count in Counter(non_null_rows).values())
            case "invalid_count":
                return sum(value not in valid_values for (value,) in non_null_rows)
            case "min" if not isinstance(non_null_rows[0][0], str):
                return float(min(non_null_rows)[0])
        return None

    expected = []
    for rule in sql_rows(sample, "SELECT * FROM quality_rules"):
        (
            rule_id,
            name,
            dataset,
            metric,
            columns,
            comparison,
            threshold,
            valid_values,
            severity,
        ) = rule
        value = compute_metric(dataset, metric, columns, valid_values)
        if value is None or threshold is None:
            outcome = "error"
        else:
            outcome = (
                "pass"
                if COMPARISONS[comparison](value, threshold)
                else severity or "fail"
            )
        expected.append((rule_id, name, value, outcome))
    assert to_multiset(jobs.checks_from_rules(spark, sample)) == to_multiset(expected)


def test_failing_records_are_identified_by_key_or_value(spark):
    orders_df = shop(
        spark, orders=[(5, None, None, "lost", None), (6, 101, None, "lost", "1")]
    )["orders"]
    checks = [
        check for check in suites.MODEL_TESTS if check.measure.dataset == "stg_orders"
    ]
    assert to_multiset(
        find_failing_records({"stg_orders": orders_df}, checks).drop("dataset")
    ) == to_multiset(
        [
            ("order_id", "unique", "5", 2),
            ("customer_id", "not_null", "5", 1),
            ("total_amount", "not_null", "5", 1),
            ("status", "accepted_values", "lost", 2),
        ]
    )


def test_finds_id_gaps_within_and_across_blocks(spark):
    ids = [
        -1,
        *range(0, 128),
        *range(192, 256),
        257,
        257,
        260,
        319,
        320,
        None,
        2**63 - 1,
    ]
    gaps_df = find_id_gaps(
        {
            "feed": literal_table(spark, zip(ids), "id long"),
            "whole": spark.range(5, 500),
        }
    )
    assert to_multiset(gaps_df) == to_multiset(
        [
            ("feed", gap_start, gap_end, gap_end - gap_start + 1)
            for gap_start, gap_end in [
                (128, 191),
                (256, 256),
                (258, 259),
                (261, 318),
                (321, 2**63 - 2),
            ]
        ]
    )
