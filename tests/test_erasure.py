"""Tests for erasing the data of deleted accounts. All personal data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.identity.erasure import AccountTables, IncompleteErasureError
from tests.support import to_multiset, table

DAY = "2025-01-01"


@pytest.fixture
def tables(spark, warehouse):
    extracts = [
        (n, name, "Lind", "lind@shop.example", None, None, DAY)
        for n, name in enumerate(["Ada", "Bo"])
    ]
    account_tables = AccountTables(warehouse)
    account_tables.load(
        {
            "customer_extracts": table(spark, "customer_extracts", extracts),
            "orders": table(
                spark,
                "raw_orders",
                [(7, customer, DAY, "shipped", "5") for customer in (0, 1, 9, None)],
            ),
            "order_updates": table(
                spark, "order_updates", [(1, 7, 1, DAY, "delivered", "5", None, DAY)]
            ),
        }
    )
    return account_tables


@pytest.fixture
def customers(spark):
    return table(
        spark, "raw_customers", [(0, "Ada", "Lind", "lind@shop.example", None, None)]
    )


def read_all_stored_customer_ids(warehouse) -> set:
    files = Path(warehouse.root).rglob("*.parquet")
    return {
        customer_id
        for file in files
        for customer_id in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    }


def test_interrupted_erasure_completes_on_retry_and_purges_old_files(
    tables, customers, warehouse, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(tables, "commit", lambda _: 1 / 0)
        tables.erase(customers)
    assert to_multiset(tables.erase(customers)) == to_multiset(
        [
            ("customer_extracts", 2, 1, 1, 1, 1, 0, None),
            ("orders", 4, 1, 1, 4, 2, 2, 20),
            ("order_updates", 1, 1, 1, 1, 0, 1, 5),
        ]
    )
    assert read_all_stored_customer_ids(warehouse) == {0, 9, None}

    version = tables.snapshot().version
    assert to_multiset(tables.erase(customers).select("rows_erased")) == {(0,): 3}
    assert tables.snapshot().version == version


def test_files_from_previous_run_are_reported_but_not_deleted(
    tables, customers, warehouse
):
    previous_paths = tables.paths("orders", tables.snapshot().files("orders"))
    for _ in range(2):
        with pytest.raises(IncompleteErasureError, match=previous_paths[0]):
            AccountTables(warehouse).erase(customers)
    assert tables.read("orders").filter("customer_id = 1").isEmpty()
    assert 1 in read_all_stored_customer_ids(warehouse)
