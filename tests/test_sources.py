"""Tests for CSV ingestion, exports and the data generator. All file contents are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from martwright.functions.csv_cells import NULL_MARKERS
from martwright.operators.cleaning import HeaderError
from martwright.schemas import ENTITY_SCHEMAS
from martwright.sources import csv_lines, synthetic
from martwright.sources.csv_files import read_csv, replace_csv
from martwright.sources.export import audit_export
from martwright.sources.synthetic import SyntheticShop
from martwright.sources.tables import literal_table, read_raw
from tests.support import to_multiset

ORDERS_SCHEMA = ENTITY_SCHEMAS["orders"]
ORDERS_CSV_HEADER = "order_id,customer_id,order_date,status,total_amount"


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text: str) -> str:
        (tmp_path / "orders.csv").write_bytes(text.encode())
        return str(tmp_path / "orders.csv")

    return write_csv


@pytest.fixture
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    return session


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_columns_are_matched_by_normalised_name(spark, csv_file, ending):
    lines = [
        "\ufeff Status ,ORDER_ID,store,customer_id,order_date,total_amount",
        " pending,1,7,,2024-01-15,9.50",
        "",
    ]
    df = read_csv(spark, csv_file(ending.join(lines)), ORDERS_SCHEMA)
    assert df.columns == [*ORDERS_SCHEMA.names, "store"]
    assert to_multiset(df) == to_multiset(
        [(1, None, "2024-01-15", " pending", Decimal("9.50"), "7")]
    )


@pytest.mark.parametrize(
    ("header", "message"),
    [(f"{ORDERS_CSV_HEADER},Status ", "collide"), ("order_id,status", "lacks")],
)
def test_invalid_header_raises_before_reading_rows(spark, csv_file, header, message):
    with pytest.raises(HeaderError, match=message):
        read_csv(spark, csv_file(header), ORDERS_SCHEMA)


def test_null_markers_always_apply_to_numbers_and_are_opt_in_for_strings(
    spark, csv_file
):
    path = csv_file(f"{ORDERS_CSV_HEADER}\n1,NA,NULL,nan,None\n")
    assert to_multiset(
        read_csv(spark, path, ORDERS_SCHEMA, NULL_MARKERS)
    ) == to_multiset([(1, None, None, None, None)])
    assert to_multiset(read_csv(spark, path, ORDERS_SCHEMA)) == to_multiset(
        [(1, None, "NULL", "nan", None)]
    )


def test_integer_column_accepts_integral_floats_and_rejects_fractions(spark, csv_file):
    assert (
        read_csv(spark, csv_file(f"{ORDERS_CSV_HEADER}\n1,7.0,,,\n"), ORDERS_SCHEMA)
        .first()
        .customer_id
        == 7
    )
    with pytest.raises(PySparkException, match="7.7"):
        read_csv(
            spark, csv_file(f"{ORDERS_CSV_HEADER}\n1,7.7,,,\n"), ORDERS_SCHEMA
        ).collect()


@pytest.mark.parametrize(
    ("status", "is_split"), [("a, b", True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    small_blocks, csv_file, status, is_split
):
    path = csv_file(
        "\n".join(
            [
                ORDERS_CSV_HEADER,
                *[f'{order_id},1,,"{status}",' for order_id in range(500)],
            ]
        )
    )
    df = read_csv(small_blocks, path, ORDERS_SCHEMA)
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == is_split
    assert to_multiset(df.select("order_id", "status")) == to_multiset(
        [(order_id, status) for order_id in range(500)]
    )


@pytest.mark.parametrize(
    ("line", "outcome"),
    [
        ("", []),
        ("   ", "malformed"),
        ("\t", "malformed"),
        ('0,1,,5" nail,', ['5" nail']),
        ('0,1,a"b,"two\nlines",', ["two\nlines"]),
        ('0,1,,"never closed,', "malformed"),
        ('0,1,,"two\n \nlines",', ["two\n \nlines"]),
    ],
)
@pytest.mark.parametrize("plain_lines", [1, 500])
def test_edge_case_lines_parse_consistently_across_file_sizes(
    small_blocks, csv_file, line, outcome, plain_lines
):
    path = csv_file(
        "\n".join(
            [
                ORDERS_CSV_HEADER,
                *["1,1,,pending,"] * plain_lines,
                line,
                "2,1,,pending,",
                "",
            ]
        )
    )
    if outcome == "malformed":
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_csv(small_blocks, path, ORDERS_SCHEMA).collect()
    else:
        statuses = [
            row.status for row in read_csv(small_blocks, path, ORDERS_SCHEMA).collect()
        ]
        assert sorted(statuses) == sorted(outcome + ["pending"] * (plain_lines + 1))


def test_multiline_file_does_not_prevent_splitting_other_files(small_blocks, tmp_path):
    (tmp_path / "plain [1] 5%.csv").write_text(
        "\n".join([ORDERS_CSV_HEADER, *["1,1,,pending,"] * 500])
    )
    (tmp_path / "odd {2}.csv").write_text(f'{ORDERS_CSV_HEADER}\n2,1,,"two\nlines",')
    df = read_csv(small_blocks, str(tmp_path), ORDERS_SCHEMA)
    assert to_multiset(df.select("status")) == {("pending",): 500, ("two\nlines",): 1}
    assert df.selectExpr("status", "spark_partition_id()").distinct().count() > 3


def test_line_numbers_are_sequential_across_file_splits(small_blocks, csv_file):
    lines = [
        ORDERS_CSV_HEADER,
        "",
        *[f"{order_id},1,,pending," for order_id in range(500)],
    ]
    lines_df = csv_lines.read_lines(small_blocks, csv_file("\n".join(lines)), "orders")
    assert to_multiset(lines_df) == to_multiset(
        [
            ("orders/orders.csv", line_number, line)
            for line_number, line in enumerate(lines, 1)
        ]
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, csv_file, warehouse):
    path = csv_file(
        "\n".join([ORDERS_CSV_HEADER, "1,2,,pending,3", "1,2", "1,two,,pending,3"])
    )
    csv_lines.land_lines(
        csv_lines.read_lines(spark, path, "orders"), "orders", warehouse
    )
    assert to_multiset(
        warehouse.landing.read("csv_orders").select(*ORDERS_SCHEMA.names)
    ) == to_multiset([(1, 2, None, "pending", 3)])
    rejected_df = warehouse.quarantine.read("csv_orders").drop("file_name")
    assert to_multiset(rejected_df) == to_multiset(
        [(3, "1,2", "shape"), (4, "1,two,,pending,3", "value")]
    )


def test_csv_export_overwrites_previous_export_and_round_trips(
    spark, awkward, small, tmp_path
):
    customers_df = read_raw(spark, awkward)["customers"]
    replace_csv(read_raw(spark, small)["customers"], str(tmp_path / "new"), "customers")
    path = replace_csv(customers_df, str(tmp_path / "new"), "customers")
    assert to_multiset(read_csv(spark, path, customers_df.schema)) == to_multiset(
        customers_df
    )


def test_export_audit_detects_changed_and_missing_rows(spark):
    source_df = literal_table(
        spark, [(1, ""), (2, "b"), (2, "b")], "id int, text string"
    )
    corrupted_df = literal_table(spark, [(1, None), (2, "b")], "id int, text string")
    assert tuple(audit_export(source_df, corrupted_df).first()) == (2, 1, 1, 3)


def test_synthetic_shop_has_expected_value_ranges_and_one_anomaly(spark):
    shop = SyntheticShop(seed=5)
    customers, products, orders, items = (
        df.toArrow().to_pydict() for df in shop.tables(spark).values()
    )
    assert customers["customer_id"] == list(range(1, 51))
    assert set(customers["country"]) == set(synthetic.COUNTRIES)
    assert set(customers["segment"]) == set(synthetic.SEGMENTS)
    assert customers["signup_date"][:2] == [date(2023, 1, 1), date(2023, 1, 2)]
    assert (
        products["name"][-1] == "Product_30"
        and 5 <= min(products["cost"]) < max(products["cost"]) <= 200
    )
    assert (len(orders["order_id"]), set(orders["store_id"])) == (
        200,
        set(range(1, 10)),
    )
    assert set(orders["status"]) == set(synthetic.STATUSES)
    assert set(items["order_id"]) <= set(orders["order_id"]) and set(
        items["quantity"]
    ) == {1, 2, 3, 4}
    prices = dict(zip(items["item_id"], items["unit_price"], strict=True))
    assert prices.pop(shop.anomalous_item_id) == Decimal("-99.99")
    assert (
        len(prices) == 499 and 10 <= min(prices.values()) < max(prices.values()) <= 300
    )


def test_synthetic_shop_is_deterministic_per_seed_regardless_of_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    items = to_multiset(SyntheticShop(seed=1).tables(spark)["order_items"])
    assert items == to_multiset(
        SyntheticShop(seed=1).tables(other_session)["order_items"]
    )
    assert items != to_multiset(SyntheticShop(seed=2).tables(spark)["order_items"])
