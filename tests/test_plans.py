from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from martwright.dashboard.panels import Dashboard
from martwright.models.marts import MARTS
from martwright.operators.cleaning import HeaderError
from martwright.plans.drops import QUARANTINE, read_validated_ledger, load_new_files
from martwright.plans.ingest import LoadError, ingest, load_table, validate_load
from martwright.plans.publish import publish_if_valid
from martwright.plans.refresh import CHECK_RESULTS, STAGES, refresh
from martwright.plans.resume import resume
from martwright.quality.checks import QualityGateError
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Layer
from tests.deliveries import SMALL_SHOP
from tests.support import to_multiset, shop, table

REFUND = {"order_items": [(8, 2, 203, 5, "-99.99")]}


def get_published_revenue(warehouse) -> Decimal:
    return Dashboard(warehouse).totals().first().total_revenue


def test_clean_data_passes_all_quality_gates_and_records_every_check(spark, warehouse):
    report = refresh(shop(spark, orders=SMALL_SHOP["raw_orders"][:2]), warehouse)
    report.enforce()
    report.record(warehouse)
    stages = report.to_frame(spark).collect()
    assert [row.checks_run for row in stages] == [13, 0, 19, 2, 0, 36, 14]
    assert [row.rows_written for row in stages] == [None, 21, None, None, 9, None, None]
    assert stages[4].revenue == get_published_revenue(warehouse) == Decimal("890.49")
    assert to_multiset(warehouse.audit.read(CHECK_RESULTS).select("outcome")) == {
        ("pass",): 84
    }
    assert (
        spark.sql(
            "SELECT * FROM int_orders_enriched JOIN stg_orders USING (order_id)"
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    ("dirt", "gate", "failure", "written_layers"),
    [
        (
            {"products": [(206, "Gift", "Divers", "0", 1)]},
            "checks_sources",
            "products.unit_price is positive",
            [],
        ),
        (
            {"orders": [(6, 101, None, " pending", "1")]},
            "checks_landing",
            "orders.status is an accepted",
            ["landing"],
        ),
        (
            {"order_items": [(8, 1, None, 1, "1")]},
            "model_tests",
            "product_id is never null",
            ["analytics", "landing"],
        ),
        (
            REFUND,
            "checks_marts",
            "customer.total_revenue is positive",
            ["analytics", "landing"],
        ),
    ],
)
def test_refresh_stops_at_first_failed_quality_gate(
    spark, warehouse, dirt, gate, failure, written_layers
):
    report = refresh(shop(spark, **dirt), warehouse)
    num_passed = STAGES.index(gate)
    outcomes = [row.outcome for row in report.to_frame(spark).collect()]
    assert outcomes == ["pass"] * num_passed + ["fail"] + ["skipped"] * (
        len(STAGES) - num_passed - 1
    )
    assert [layer.name for layer in warehouse.layers()] == written_layers
    with pytest.raises(QualityGateError, match=f"(?s){gate}.*{failure}"):
        report.enforce()


def test_reingestion_overwrites_previous_load(spark, warehouse, caplog):
    ingest(shop(spark, orders=[(6, 101, None, "pending", "1")]), warehouse)
    with caplog.at_level("INFO", "martwright"):
        ingest(shop(spark), warehouse, sample_rows=3)
    assert to_multiset(warehouse.landing.read("orders")) == to_multiset(
        shop(spark)["orders"]
    )
    assert caplog.text.count("Landed order:") == 3


def test_null_strings_are_preserved_unless_null_text_is_set(spark, warehouse):
    source_df = literal_table(
        spark, [(None, None), (None, "nan")], "` ID` int, Status string"
    )
    assert to_multiset(
        load_table("orders", source_df, warehouse).stored
    ) == to_multiset([(None, None), (None, "nan")])
    stored_df = load_table("orders", source_df, warehouse, null_text="nan").stored
    assert (stored_df.columns, to_multiset(stored_df)) == (
        ["id", "status"],
        {(None, "nan"): 2},
    )


def test_load_rejects_column_name_collision_and_row_count_mismatch(spark, warehouse):
    with pytest.raises(HeaderError):
        load_table(
            "orders", spark.range(1).selectExpr("id AS `A `", "id AS a"), warehouse
        )
    with pytest.raises(LoadError, match="wrote 4 rows but read back 3"):
        validate_load("orders", spark.range(3), 4)


def test_resume_after_write_failure_skips_committed_tables(spark, warehouse):
    sources = shop(spark)
    failing_df = (
        sources["order_items"]
        .repartition(2)
        .withColumn("quantity", expr("int(1 div (item_id - 7))"))
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        list(resume({**sources, "order_items": failing_df}, warehouse, "monday"))
    assert list(warehouse.landing.snapshot().tables) == ["orders"]
    assert list(resume(sources, warehouse, "monday")) == [
        "order_items",
        "customers",
        "products",
        *MARTS,
    ]
    assert get_published_revenue(warehouse) == Decimal("890.49")
    assert list(resume(sources, warehouse, "monday")) == []
    assert next(resume(sources, warehouse, "tuesday")) == "orders"


def test_readers_see_consistent_marts_after_interrupted_build(spark, warehouse):
    def get_published_builds() -> set:
        dashboard = Dashboard(warehouse)
        return {
            (
                dashboard.files[name].notes["run_id"],
                dashboard.mart(name).first().refreshed_at,
            )
            for name in MARTS
        }

    list(resume(shop(spark), warehouse, "monday"))
    initial_builds = get_published_builds()
    assert next(
        name for name in resume(shop(spark), warehouse, "tuesday") if name in MARTS
    )
    assert get_published_builds() == initial_builds
    assert len(list(resume(shop(spark), warehouse, "tuesday"))) == 2
    assert [run_id for run_id, _ in get_published_builds()] == ["tuesday"]


def test_marts_that_fail_validation_are_not_published(spark, warehouse):
    assert not publish_if_valid(shop(spark), warehouse).failures
    assert len(publish_if_valid(shop(spark, **REFUND), warehouse).failures) == 2
    assert get_published_revenue(warehouse) == Decimal("890.49")
    assert not publish_if_valid(
        shop(spark, order_items=[(8, 2, 203, 1, "9.51")]), warehouse
    ).failures
    assert get_published_revenue(warehouse) == 900


def test_files_are_loaded_exactly_once_across_failures_and_reruns(
    spark, warehouse, monkeypatch
):
    # These files are synthetic test data.
    header = "order_id,customer_id,order_date,status,total_amount"
    files = {
        "a": [header, "1,NULL,,,", "1,,,,"],
        "b": [header, "1,,,,", "2,2,,,2", "3"],
        "c": [""],
    }
    rows = [
        (f"orders/{name}", line_number, line)
        for name, file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    ]
    lines = table(spark, "csv_lines", rows)
    load_new_files(lines.filter("file_name = 'orders/a'"), warehouse)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Layer, "commit", lambda *_: 1 / 0)
        load_new_files(lines, warehouse)
    for _ in range(2):
        load_new_files(lines, warehouse)
    assert warehouse.landing.snapshot().version == 2
    expected_ledger = [
        ("orders/a", 2, 0, 1, 1, 2),
        ("orders/b", 3, 1, 1, 1, 0),
        ("orders/c", 0, 0, 0, 0, 0),
    ]
    assert to_multiset(read_validated_ledger(warehouse)) == to_multiset(expected_ledger)
    assert to_multiset(warehouse.landing.read(QUARANTINE)) == to_multiset(
        [("orders/b", 4, "3", "shape")]
    )

    warehouse.landing.replace("delivered_orders", shop(spark)["orders"])
    with pytest.raises(LoadError, match="delivered_orders"):
        read_validated_ledger(warehouse)
