"""What the streams do between batches and after a crash. Their final results are compared with SQL elsewhere."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright.dashboard.panels import Dashboard
from martwright.incremental.feeds import ExportSpans, MergedTable
from martwright.models.marts import CATEGORY_MART
from martwright.plain_sql import read_plain_sql
from martwright.plans.ingest import ingest
from martwright.schemas import ENTITY_SCHEMAS, TABLE_SCHEMAS
from martwright.sources.synthetic import SyntheticShop
from martwright.sources.tables import read_table, table_path
from martwright.streaming import jobs, loads, matching, monitors
from martwright.streaming.runner import Inbox
from tests.deliveries import SMALL_SHOP
from tests.support import to_multiset, shop, sql_rows, table

ORDERS = SMALL_SHOP["raw_orders"]
ITEMS = SMALL_SHOP["raw_order_items"]


@pytest.fixture
def layer(warehouse):
    return warehouse.layer("stream")


@pytest.fixture
def deliver(spark, tmp_path):
    """Put rows into a table's inbox, and return that inbox as a stream."""

    def put(name: str, rows: list[tuple]):
        inbox = Inbox(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
        inbox.deliver(table(spark, name, rows).coalesce(1))
        return inbox.stream()

    return put


def update(update_id: int, order_id: int, status: str, day: int) -> tuple:
    moment = f"2026-01-{day:02} 12:00"
    return update_id, order_id, 101, "2026-01-01", status, "10.00", moment, moment


def crash(*_):
    raise OSError("machine lost")


def test_a_crash_before_or_after_a_commit_loses_and_doubles_nothing(
    deliver, layer, monkeypatch
):
    stream = loads.land_orders(deliver("raw_orders", ORDERS[:3]), layer)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        replace(
            stream,
            apply_batch=lambda batch: {
                **stream.apply_batch(batch),
                "last_table": crash,
            },
        ).run()
    assert not layer.exists(loads.ACCEPTED_ORDERS)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patched.setattr(
            layer, "commit", lambda tables, commit=layer.commit: crash(commit(tables))
        )
        stream.run()
    assert layer.read(loads.ACCEPTED_ORDERS).count() == 3

    loads.land_orders(deliver("raw_orders", ORDERS[2:]), layer).run()
    assert sorted(
        row.order_id for row in layer.read(loads.ACCEPTED_ORDERS).collect()
    ) == [1, 2, 3, 4, 5]


def test_a_running_stream_picks_up_new_files(deliver, layer):
    query = loads.land_orders(deliver("raw_orders", ORDERS[:2]), layer).start(
        every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        deliver("raw_orders", [ORDERS[0], ORDERS[2], (9, None, None, "pending", "1")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        layer.read(loads.ACCEPTED_ORDERS).count(),
        layer.read(loads.REJECTED_ORDERS).count(),
    ) == (3, 1)


def test_an_order_whose_items_come_in_two_batches_counts_once(
    spark, warehouse, deliver, layer
):
    orders = MergedTable(warehouse, "orders")
    orders.load(shop(spark)["orders"])

    def mart_after(items: list[tuple]):
        loads.update_category_mart(
            deliver("raw_order_items", items), orders, shop(spark), layer
        ).run()
        return to_multiset(layer.read(CATEGORY_MART))

    assert mart_after(ITEMS[:1]) == to_multiset([("Vêtements", 1, 2, 150)])
    assert mart_after(ITEMS[:2]) == to_multiset([("Vêtements", 1, 3, 250)])


def test_an_order_leaves_its_former_status_but_not_for_an_older_one(deliver, layer):
    def summary_after(*updates: tuple):
        monitors.summarize_statuses(deliver("order_updates", updates), layer).run()
        return to_multiset(layer.read(monitors.SUMMARY))

    first = summary_after(update(1, 1, "pending", 1), update(2, 2, "shipped", 5))
    assert first == to_multiset([("pending", 1, 10), ("shipped", 1, 10)])
    assert summary_after(
        update(3, 1, "shipped", 2), update(4, 2, "pending", 4)
    ) == to_multiset([("shipped", 2, 20)])


def test_a_silent_order_is_flagged_and_a_late_update_withdraws_the_flag(deliver, layer):
    def flags_after(*updates: tuple):
        monitors.flag_stalled_orders(deliver("order_updates", updates), layer).run()
        return (
            layer.read(monitors.STALLED)
            .select("order_id", "pending_since", "moved_at")
            .collect()
        )

    assert flags_after(update(1, 1, "pending", 1), update(2, 2, "shipped", 4)) == []
    assert flags_after(update(3, 2, "delivered", 5)) == [
        (1, datetime(2026, 1, 1, 12), None)
    ]
    assert flags_after(update(4, 1, "shipped", 4)) == []


def test_an_order_is_shown_unmatched_until_its_items_arrive(deliver, layer):
    def matches_after(orders: list[tuple], items: list[tuple]):
        feeds = deliver("order_updates", orders), deliver("order_item_updates", items)
        matching.match_orders_and_items(*feeds, layer).run()
        return to_multiset(
            layer.read(matching.PENDING_MATCHES_TABLE).select(
                "order_id", "matched_updates", "balanced"
            )
        )

    def item(update_id: int, time: str) -> tuple:
        return (
            update_id,
            update_id,
            1,
            201,
            1,
            "5.00",
            None,
            f"2026-01-01 {time}",
            "2026-01-01 14:00",
        )

    assert matches_after([update(1, 1, "pending", 1)], []) == to_multiset(
        [(1, 0, False)]
    )
    assert matches_after(
        [], [item(1, "11:00"), item(2, "13:00"), item(3, "13:00:01")]
    ) == to_multiset([(1, 2, True)])


@pytest.mark.parametrize(
    ("job", "consume", "read"),
    [
        ("stream_quality_hourly", monitors.monitor_quality, monitors.hourly_quality),
        (
            "stream_status_windows",
            monitors.count_status_windows,
            lambda layer: layer.read(monitors.WINDOWS),
        ),
        (
            "stream_stalled_orders",
            monitors.flag_stalled_orders,
            lambda layer: layer.read(monitors.STALLED),
        ),
    ],
)
def test_deliveries_may_come_in_reverse_and_leave_no_state(
    spark, awkward, layer, tmp_path, job, consume, read
):
    feed = read_table(spark, awkward, "order_updates")
    inbox = Inbox(spark, str(tmp_path / "inbox"), feed.schema)
    copies = feed.exceptAll(feed.distinct())
    for part in [
        *reversed(ExportSpans.covering([feed]).split(feed.distinct())),
        copies,
    ]:
        inbox.deliver(part)
        consume(inbox.stream(), layer).run()
    assert to_multiset(read(layer).drop("month", "bucket")) == to_multiset(
        sql_rows(awkward, read_plain_sql(job))
    )
    assert not Path(layer.path, "_progress", "state").exists()


@pytest.mark.parametrize("turns", [(0, 1), (1, 0)])
def test_either_feed_may_come_wholly_after_the_other(
    spark, awkward, layer, tmp_path, turns
):
    inboxes = [
        Inbox(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
        for name in jobs.CHANGE_FEEDS
    ]
    for inbox in inboxes:
        Path(inbox.path).mkdir()
    for turn in turns:
        inboxes[turn].deliver(read_table(spark, awkward, jobs.CHANGE_FEEDS[turn]))
        matching.match_orders_and_items(
            *(inbox.stream() for inbox in inboxes), layer
        ).run()
    expected = sql_rows(awkward, read_plain_sql("stream_order_item_match"))
    assert to_multiset(
        layer.read(matching.PENDING_MATCHES_TABLE).drop("bucket")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "job", [jobs.stream_ingest_orders, jobs.stream_category_revenue]
)
def test_a_replay_loses_nothing_when_the_splits_change_between_deliveries(
    spark, tmp_path, monkeypatch, job
):
    session = spark.newSession()
    folder = str(tmp_path)
    for entity, rows in SyntheticShop(20, 20, 300, 600).source_tables(spark).items():
        rows.select(ENTITY_SCHEMAS[entity].names).repartition(12).write.parquet(
            table_path(folder, f"raw_{entity}")
        )
    parallelisms = iter([4, 12, 2])

    def deliver_and_resize(inbox, rows, deliver=Inbox.deliver):
        deliver(inbox, rows)
        session.conf.set("spark.sql.leafNodeDefaultParallelism", next(parallelisms))

    monkeypatch.setattr(Inbox, "deliver", deliver_and_resize)
    assert to_multiset(job(session, folder)) == to_multiset(
        sql_rows(folder, read_plain_sql(job.__name__))
    )


def test_an_item_that_comes_before_its_order_is_counted_once_the_order_is_merged(
    spark, warehouse, deliver, layer
):
    orders = MergedTable(warehouse, "orders")
    orders.load(shop(spark)["orders"])
    stream = loads.update_category_mart(
        deliver("raw_order_items", [(8, 6, 201, 2, "5")]), orders, shop(spark), layer
    )
    stream.run()
    assert layer.read(CATEGORY_MART).isEmpty()
    for update_id in (1, 2):
        orders.merge(
            table(spark, "order_updates", [update(update_id, 6, "pending", update_id)])
        )
        stream.run()
        assert to_multiset(layer.read(CATEGORY_MART)) == to_multiset(
            [("Vêtements", 1, 2, 10)]
        )


def test_the_files_that_a_batch_reads_and_rewrites_do_not_grow_with_the_history(
    deliver, layer, monkeypatch
):
    opened, costs = set(), []

    def noting_open(name, files, open_files=layer.open):
        opened.update(files.folders)
        return open_files(name, files)

    def folders() -> set[str]:
        return {
            folder
            for files in layer.snapshot().tables.values()
            for folder in files.folders
        }

    monkeypatch.setattr(layer, "open", noting_open)
    for batch in range(20):
        before, ids = folders(), range(10 * batch, 10 * batch + 12)
        updates = [
            update(100 * batch + n, order_id, "pending", batch + 1)
            for n, order_id in enumerate(ids)
        ]
        monitors.summarize_statuses(
            deliver("order_updates", updates), layer, ids_per_bucket=40
        ).run()
        costs.append((len(opened), len(before - folders())))
        opened.clear()
    assert costs[4:8] == costs[8:12] == costs[12:16] == costs[16:]
    assert layer.read(monitors.SUMMARY).first().nb_orders == 202


def test_the_dashboard_follows_both_feeds_even_after_a_crash_before_publishing(
    spark, warehouse, deliver, layer
):
    def stream_of(orders: list[tuple], items: list[tuple]):
        feeds = deliver("order_updates", orders), deliver("order_item_updates", items)
        return loads.refresh_marts(*feeds, warehouse, layer)

    def served() -> tuple:
        return Dashboard(warehouse).totals().first()[:2]

    ingest(shop(spark), warehouse)
    stream_of([], [(1, 8, 6, 201, 1, "9.51", None, None, "2026-01-01 12:00")]).run()
    assert served() == (Decimal("890.49"), 5)

    stream = stream_of([update(1, 6, "pending", 1)], [])
    with pytest.raises(StreamingQueryException, match="machine lost"):
        replace(stream, after_batch=crash).run()
    stream.run()
    assert served() == (900, 6)

    stream_of([update(2, 6, "cancelled", 2)], []).run()
    assert served() == (Decimal("890.49"), 6)
