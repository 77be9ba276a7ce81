from pathlib import Path

from martwright.incremental.feeds import ExportSpans, MergedTable
from martwright.incremental.history import CustomerHistory
from martwright.incremental.maintenance import LINES_TABLE, CurrentShop
from martwright.models.lines import order_lines
from martwright.models.marts import CUSTOMER_MART, MARTS
from martwright.models.staging import stage
from martwright.plain_sql import read_plain_sql
from martwright.plans.ingest import ingest
from martwright.sources.tables import read_table
from tests.support import to_multiset, shop, sql_rows, table

UPDATE_TIMESTAMP = "2026-01-05 10:00"


def changes(spark, orders=(), items=()) -> list:
    feeds = {"order_updates": orders, "order_item_updates": items}
    numbered = {
        name: [
            (no, *row, UPDATE_TIMESTAMP, UPDATE_TIMESTAMP)
            for no, row in enumerate(rows)
        ]
        for name, rows in feeds.items()
    }
    return [table(spark, name, rows) for name, rows in numbered.items()]


def make_current_shop(landed, warehouse, *derived: str, **options) -> CurrentShop:
    ingest(landed, warehouse)
    current = CurrentShop(warehouse, derived, **options)
    current.follow_landing()
    return current


def test_batches_may_come_in_reverse_and_twice(spark, awkward, warehouse):
    items = MergedTable(warehouse, "order_items")
    feed = read_table(spark, awkward, "order_item_updates")
    items.load(read_table(spark, awkward, "raw_order_items"))
    first, second, third = ExportSpans.covering([feed]).split(feed)
    for batch in (third, first, second, first):
        items.merge(batch)
    assert to_multiset(items.read()) == to_multiset(
        sql_rows(awkward, read_plain_sql("order_items_merge"))
    )


def test_only_a_newer_update_revives_a_deleted_item(spark, warehouse):
    items = MergedTable(warehouse, "order_items")
    items.load(shop(spark)["order_items"])

    def quantities_after(update_id: int, day: str, is_deleted: bool) -> list[int]:
        items.merge(
            table(
                spark,
                "order_item_updates",
                [(update_id, 1, 1, 201, 9, "1", is_deleted, day, UPDATE_TIMESTAMP)],
            )
        )
        return [row.quantity for row in items.read().filter("item_id = 1").collect()]

    assert quantities_after(1, "2026-01-03", is_deleted=True) == []
    assert quantities_after(2, "2026-01-02", is_deleted=False) == []
    assert quantities_after(3, "2026-01-04", is_deleted=False) == [9]


def test_the_mart_changes_only_for_the_customers_an_order_moves_between(
    spark, warehouse
):
    moved = changes(spark, orders=[(2, 104, "2024-01-16", "delivered", "89.99")])
    current = make_current_shop(shop(spark), warehouse, CUSTOMER_MART)
    before = {row.customer_id: row for row in current.read(CUSTOMER_MART).collect()}
    current.update(*moved)
    after = {row.customer_id: row for row in current.read(CUSTOMER_MART).collect()}
    assert sorted(after) == [101, 103, 104]
    assert (after[101], after[103], after[104].total_revenue) == (
        before[101],
        before[103],
        before[102].total_revenue,
    )
    current.update(*moved)
    assert to_multiset(current.read(CUSTOMER_MART)) == to_multiset(list(after.values()))


def test_a_small_batch_never_opens_the_buckets_that_it_does_not_touch(spark, warehouse):
    orders = [(1000, 104, "2024-02-01", "pending", "1")]
    items = [(2000, 1000, 201, 1, "1"), (2001, 1000, 202, 1, "2")]
    current = make_current_shop(
        shop(spark, orders=orders, order_items=items),
        warehouse,
        CUSTOMER_MART,
        ids_per_bucket=100,
    )
    untouched = list(Path(warehouse.root).glob("*/*order*/*/bucket=0/*.parquet"))
    assert len(untouched) == 3
    # These files are ruined on purpose, so that reading any of them would fail the update.
    for file in *untouched, *Path(warehouse.root).glob("landing/order*/*/*.parquet"):
        file.write_bytes(b"unreadable")
    current.update(*changes(spark, items=[(2000, 1000, 201, 5, "1", False)]))
    assert (
        current.read(CUSTOMER_MART).filter("customer_id = 104").first().total_revenue
        == 7
    )


def test_changes_after_a_new_ingestion_apply_to_the_new_tables(spark, warehouse):
    current = make_current_shop(shop(spark), warehouse, *MARTS)
    orders = MergedTable(warehouse, "orders")
    orders.follow_landing()
    order = (6, 104, "2024-02-01", "pending", "1")
    item = (8, 6, 201, None, None)
    ingest(shop(spark, orders=[order]), warehouse)
    current.update(*changes(spark, items=[(*item, None)]))
    rebuilt = order_lines(stage(shop(spark, orders=[order], order_items=[item])))
    for name, mart in MARTS.items():
        assert to_multiset(current.read(name).drop("refreshed_at")) == to_multiset(
            mart(rebuilt)
        )
    orders.follow_landing()
    assert orders.read().count() == 6


def test_only_changed_months_are_rewritten_and_an_emptied_one_goes(spark, warehouse):
    landed = shop(
        spark,
        orders=[
            (6, 101, "2024-02-01", "pending", "1"),
            (7, 101, "2024-03-01", "pending", "1"),
        ],
        order_items=[(8, 6, 201, 1, "1"), (9, 7, 201, 1, "1"), (10, 7, 202, 1, "1")],
    )
    late = changes(
        spark,
        [(6, 101, "02/01/2024", "pending", "1")],
        [(10, None, None, None, None, True)],
    )
    current = make_current_shop(landed, warehouse, LINES_TABLE)
    files_before = set(current.read(LINES_TABLE).inputFiles())
    current.update(*late)
    lines = current.read(LINES_TABLE)
    assert to_multiset(lines.select("order_month")) == {
        ("2024-01",): 7,
        ("2024-03",): 1,
        ("unknown",): 1,
    }
    assert files_before & set(lines.inputFiles()) == {
        name for name in files_before if "=2024-01" in name
    }
    current.update(*late)
    assert set(current.read(LINES_TABLE).inputFiles()) == set(lines.inputFiles())


def test_extracts_merged_one_by_one_give_the_history_of_one_load(
    spark, awkward, warehouse
):
    extracts = read_table(spark, awkward, "customer_extracts")
    history = CustomerHistory(warehouse)
    expected = to_multiset(sql_rows(awkward, read_plain_sql("customer_history")))
    history.load(extracts)
    assert to_multiset(history.read()) == expected
    history.load(extracts.limit(0))
    for _ in range(2):
        history.merge(extracts)
        assert to_multiset(history.read()) == expected
