"""Tests for identity resolution. All names and email addresses are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest

from martwright.identity import emails, jobs
from martwright.plain_sql import read_plain_sql
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse
from tests.support import to_multiset, sql_rows, write_delivery

ACCOUNTS = [
    (1, "Émile", "Roux", "emile.roux7@shop.example", None, "2024-01-01"),
    (2, "roux", " EMILE", "Emile.Rouxx7@shop.example", "Valdorie", "2023-01-01"),
    (3, "Emile", "Roux", "e.roux@post.example", "Norvanie", "2025-01-01"),
    (4, "Émile", "Roux", "emile.roux8@shop.example", "Valdorie", "2025-01-01"),
    (5, "Anna", "Berg", "family@shop.example", "Valdorie", "2025-01-01"),
    (6, "Ana", "Berg", "family@shop.example", "VALDORIE", "2025-01-01"),
    (7, "Otto", "Berg", "family@shop.example", "Valdorie", "2025-01-01"),
    (8, None, "", None, None, None),
    (9, None, "", "", None, None),
]
EXTRACTS = [
    (1, "Émile", "Roux", "e.roux@post.example", "Brumark", "2024-01-01", "2025-01-01"),
    (10, "Otto", "Berg", "family@shop.example", "Brumark", "2022-01-01", "2025-01-01"),
]


@pytest.fixture(scope="module")
def identity(spark, tmp_path_factory):
    warehouse = Warehouse(spark)
    data_dir = write_delivery(
        tmp_path_factory.mktemp("accounts"),
        raw_customers=ACCOUNTS,
        customer_extracts=EXTRACTS,
    )
    jobs.customer_golden_records(spark, data_dir, warehouse.root)
    return warehouse.layer("identity")


def test_merges_typos_and_previous_emails_but_not_namesakes_or_relatives(identity):
    person_by_account = dict(identity.read("person_of_account").collect())
    assert person_by_account == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        9: 9,
        10: 7,
    }


def test_golden_record_uses_latest_non_empty_value_from_oldest_account(identity):
    records = {row.person_id: row[1:] for row in identity.read("persons").collect()}
    assert records[1] == (
        "Émile",
        "Roux",
        "emile.roux7@shop.example",
        "Valdorie",
        datetime(2023, 1, 1),
        3,
        3,
    )
    assert records[7] == (
        "Otto",
        "Berg",
        "family@shop.example",
        "Valdorie",
        datetime(2022, 1, 1),
        2,
        1,
    )
    assert records[9] == (None, None, None, None, None, 1, 1)


def test_order_shared_by_linked_accounts_is_counted_once(spark, tmp_path):
    data_dir = write_delivery(
        tmp_path,
        raw_customers=[
            (1, "Ada", "Lind", "ada@shop.example", "Valdorie", None),
            (2, "Ada", "Lind", "ADA@shop.example", "Valdorie", None),
            (3, "Bo", "Ek", "bo@shop.example", "Valdorie", None),
        ],
        raw_products=[(1, "Cup", "Home", "5", 1)],
        raw_orders=[
            (9, 1, None, "shipped", None),
            (9, 2, None, "shipped", None),
            (10, 2, None, "pending", None),
            (11, 3, None, "shipped", None),
            (12, 3, None, "cancelled", None),
        ],
        raw_order_items=[
            (1, 9, 1, 1, "5"),
            (2, 10, 1, 2, "3"),
            (3, 11, 1, 1, "7"),
            (4, 12, 1, 1, "100"),
        ],
    )
    assert to_multiset(jobs.mart_revenue_by_person(spark, data_dir)) == to_multiset(
        [(1, "Ada Lind", "Valdorie", 2, 2, 16), (3, "Bo Ek", "Valdorie", 1, 1, 7)]
    )


def test_near_duplicate_email_pairs_are_emitted_once_across_blocks(spark, awkward):
    pairs = emails.find_near_duplicate_emails(
        read_table(spark, awkward, "raw_customers"), block_size=1
    )
    assert to_multiset(pairs) == to_multiset(
        sql_rows(awkward, read_plain_sql("customer_near_duplicates"))
    )
