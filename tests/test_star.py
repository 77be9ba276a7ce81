"""Tests for the star schema. The customer's country history is synthetic."""

import pytest

from martwright.models.staging import stage
from martwright.models.star import build_star, read_point_in_time_sales
from martwright.plans.ingest import LoadError
from tests.support import to_multiset, shop, table

REGION_BY_DATE = {
    "2025-01-01": "Northland",
    "2025-04-01": "Northland",
    "2025-07-01": "Southland",
}


@pytest.fixture
def extracts(spark):
    rows = [
        (900, "Ada", "Lind", None, country, None, extract_date)
        for extract_date, country in REGION_BY_DATE.items()
    ]
    return {
        "customers": table(spark, "customer_extracts", rows),
        "products": table(spark, "product_extracts", []),
    }


def test_sales_use_customer_country_as_of_order_date(spark, warehouse, extracts):
    order_dates = ["2024-06-01", "2025-06-30", "2025-07-01", None]
    extra_rows = {
        "customers": [(900, "Ada", "Lind", None, "Westland", None)],
        "orders": [
            (100 + i, 900, order_date, "shipped", "1")
            for i, order_date in enumerate(order_dates)
        ],
        "order_items": [
            (100 + i, 100 + i, 201, 1, "1") for i in range(len(order_dates))
        ],
    }
    build_star(stage(shop(spark, **extra_rows)), extracts, warehouse.layer("star"))
    sales_df = read_point_in_time_sales(warehouse.layer("star")).filter(
        "customer_id = 900"
    )
    assert to_multiset(
        sales_df.select("order_id", "customer_version", "country", "product_version")
    ) == to_multiset(
        [
            (100, 1, "Northland", 0),
            (101, 1, "Northland", 0),
            (102, 2, "Southland", 0),
            (103, 0, "Westland", 0),
        ]
    )


def test_star_schema_with_duplicate_dimension_key_is_not_committed(
    spark, warehouse, extracts
):
    with pytest.raises(LoadError, match="dim_product"):
        build_star(
            stage(shop(spark, products=[(201, "Twin", "Home", "1", 1)])),
            extracts,
            warehouse.layer("star"),
        )
    assert not warehouse.layer("star").snapshot().tables
