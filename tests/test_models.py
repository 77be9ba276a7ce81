"""Tests for the staging and mart models, using a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from martwright.models.marts import CATEGORY_MART, CUSTOMER_MART, STATUS_MART, MartBuild
from martwright.models.staging import stage, stage_order_items
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Warehouse
from tests.support import to_multiset, shop, table


@pytest.fixture(scope="module")
def marts(spark):
    return MartBuild(stage(shop(spark)), Warehouse(spark).analytics).publish()


def test_customer_mart_excludes_cancelled_orders_and_averages_line_totals(marts):
    assert to_multiset(marts[CUSTOMER_MART].drop("refreshed_at")) == to_multiset(
        [
            (103, "Claire Leroy", "France", 1, Decimal("430.50"), 215.25),
            (101, "Alice Martin", "France", 2, Decimal("370.00"), 370 / 3),
            (102, "Bob Dupont", "Belgique", 1, Decimal("89.99"), 89.99),
        ]
    )


def test_category_mart_uses_price_paid(marts):
    assert to_multiset(marts[CATEGORY_MART].drop("refreshed_at")) == to_multiset(
        [
            ("Vêtements", 3, 8, Decimal("800.50")),
            ("Accessoires", 1, 1, Decimal("89.99")),
        ]
    )


def test_status_mart_includes_cancelled_orders(marts):
    assert to_multiset(marts[STATUS_MART].drop("refreshed_at")) == to_multiset(
        [
            ("delivered", 2, 370),
            ("shipped", 1, Decimal("89.99")),
            ("cancelled", 1, 75),
            ("pending", 1, 430.5),
        ]
    )


def test_all_rows_in_build_share_refresh_timestamp(marts):
    assert (
        len({row.refreshed_at for mart in marts.values() for row in mart.collect()})
        == 1
    )


def test_staging_rounds_floats_in_integer_columns_and_drops_unknown_columns(spark):
    raw_df = literal_table(
        spark,
        [
            (1.0, 2.0, None, 2.7, 1.5, "x"),
            (2.0, 2.0, 3.0, 2.5, 1.5, "y"),
            (None, 2.0, 3.0, 1.0, 1.5, "z"),
        ],
        "item_id double, order_id double, product_id double, quantity double, unit_price double, note string",
    )
    assert to_multiset(stage_order_items(raw_df)) == to_multiset(
        [(1, 2, None, 3, 1.5, 4.5), (2, 2, 3, 2, 1.5, 3)]
    )


def test_line_total_overflow_raises(spark):
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        stage_order_items(
            table(spark, "raw_order_items", [(1, 1, 1, 2**31 - 1, "99999999.99")])
        ).collect()
