"""How much the jobs shuffle and write. All rows are made up for the tests."""

import re
from concurrent.futures import wait
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from martwright.baskets import centrality
from martwright.baskets.cooccurrence import Baskets
from martwright.incremental.feeds import MergedTable
from martwright.incremental.maintenance import LINES_TABLE
from martwright.models.lines import order_lines
from martwright.models.marts import CUSTOMER_MART, MARTS, MartBuild
from martwright.models.staging import stage
from martwright.models.star import FACT_TABLE, build_star
from martwright.operators import id_sets
from martwright.operators.cleaning import (
    deduplicate_and_flag_conflicts,
    deduplicate_tables,
    deduplicate_tables_by_order,
)
from martwright.quality.quarantine import quarantine_sources
from martwright.sources import bucketed
from martwright.sources.warehouse import Warehouse
from martwright.streaming.loads import update_category_mart
from tests.deliveries import SMALL_SHOP
from tests.support import to_multiset, rows_per_operator, shop, table, write_delivery
from tests.test_incremental import changes, make_current_shop

BULK_ORDER_ITEMS = [(1000 + number, 1, 201, 1, "1") for number in range(300)]


@pytest.fixture(autouse=True)
def no_other_jobs(running_jobs):
    """These tests replace writers and limits, which the jobs that run for other tests must not meet."""
    wait(running_jobs.values())


@pytest.fixture
def cluster(spark):
    """A session that finds no table small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def writes(monkeypatch):
    """Each Parquet write of the test: its path, its columns, and how many rows each of its shuffles moves."""
    noted = []

    def noting(writer, path, *options, write=DataFrameWriter.parquet):
        write(writer, path, *options)
        rows = writer._df.select("*")
        noted.append(
            SimpleNamespace(
                path=path,
                columns=rows.columns,
                shuffled=rows_per_operator(rows, "Exchange"),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    return noted


@pytest.fixture
def busy(tmp_path):
    """A delivery in which one customer has placed 100 orders of three items each."""
    orders = [(number, 101, "2024-02-01", "pending", "3") for number in range(100)]
    items = [(number, number // 3, 201, 1, "1") for number in range(300)]
    return write_delivery(
        tmp_path / "busy",
        **{**SMALL_SHOP, "raw_orders": orders, "raw_order_items": items},
    )


def get_shuffle_row_counts(name: str, writes: list) -> list[int]:
    own = [write for write in writes if f"/{name}/write=" in write.path]
    assert own
    return [rows for write in own for rows in write.shuffled]


def test_a_batch_rewrites_none_of_the_stored_orders_and_items(spark, warehouse):
    def folders() -> set[tuple]:
        tables = current.layer.snapshot().tables
        return {
            (name, folder)
            for name in tables
            if name not in MARTS
            for folder in tables[name].folders
        }

    current = make_current_shop(shop(spark), warehouse, CUSTOMER_MART)
    before = folders()
    current.update(
        *changes(
            spark,
            [(2, 104, "2024-01-16", "delivered", "1")],
            [(1, 2, 201, 9, "1", False)],
        )
    )
    assert before < folders()


def test_buckets_that_are_merged_keep_what_their_batches_did(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bucketed, "MAX_WRITES_PER_BUCKET", 2)
    current = make_current_shop(
        shop(spark, order_items=[(8, 1, 201, 1, "5")]), warehouse, *MARTS
    )
    for update_id, order_id in enumerate((2, 1, 3)):
        orders, items = changes(spark, items=[(8, order_id, 201, 1, "5", False)])
        current.update(
            orders, items.withColumn("update_id", items.update_id + update_id)
        )
    rebuilt = order_lines(stage(shop(spark, order_items=[(8, 3, 201, 1, "5")])))
    for name, mart in MARTS.items():
        assert to_multiset(current.read(name).drop("refreshed_at")) == to_multiset(
            mart(rebuilt)
        )
    assert current.layer.snapshot().files("items_by_order").writes_per_partition() == {
        "0": 2
    }


@pytest.mark.parametrize("most_words", [0, 100])
def test_a_bitmap_picks_exactly_its_ids(cluster, monkeypatch, most_words):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_WORDS", most_words)
    wanted = [None, -(2**63), -65, -1, 63, 63, 64, 2**63 - 1]
    others = [-64, -2, 0, 1, 62, 127, 2**63 - 2]
    ids, rest = (
        cluster.createDataFrame([(one,) for one in part], "id long")
        for part in (wanted, others)
    )
    assert to_multiset(
        id_sets.semi_join_ids(ids.union(rest), ids, "id")
    ) == to_multiset(ids)
    assert to_multiset(
        id_sets.anti_join_ids(ids.union(rest), ids, "id")
    ) == to_multiset(rest)


def test_full_buckets_are_stored_compactly_and_looked_up_without_a_shuffle(
    cluster, writes
):
    numbers = bucketed.BucketedTable(Warehouse(cluster).landing, "numbers", "id")
    numbers.commit(numbers.created(cluster.range(50_000, numPartitions=2)))
    assert get_shuffle_row_counts("numbers", writes) == []
    assert (
        max(
            rows_per_operator(
                numbers.rows_of(cluster.range(0, 50_000, 5000)), "Exchange"
            )
        )
        == 10
    )
    for file in numbers.read().inputFiles():
        assert (
            pq.read_metadata(file).row_group(0).column(0).total_compressed_size < 5000
        )


def test_a_month_is_stored_and_rewritten_without_shuffling_its_lines(
    spark, warehouse, writes
):
    current = make_current_shop(
        shop(spark, order_items=BULK_ORDER_ITEMS), warehouse, LINES_TABLE
    )
    current.update(*changes(spark, [(2, 102, "2024-01-16", "cancelled", "1")]))
    lines = current.read(LINES_TABLE)
    assert lines.count() == 307
    assert {row.status for row in lines.filter("order_id = 2").collect()} == {
        "cancelled"
    }
    assert sum(get_shuffle_row_counts(LINES_TABLE, writes)) < len(BULK_ORDER_ITEMS)


def test_screening_and_storing_a_source_shuffles_it_once(cluster, writes):
    quarantine_sources(
        {"order_items": shop(cluster, order_items=BULK_ORDER_ITEMS)["order_items"]},
        Warehouse(cluster),
    )
    assert get_shuffle_row_counts("order_items", writes) == [307]


def test_crowded_ids_are_marked_like_others_and_their_copies_are_not_shuffled(spark):
    crowds = spark.range(300_000).selectExpr(
        "nullif(id % 3, 0) AS id", "IF(id % 3 = 1, 0, id % 2) AS value"
    )
    rows = crowds.union(spark.sql("VALUES (3, 0), (3, 0), (4, 0), (4, NULL)"))
    marked = deduplicate_and_flag_conflicts(rows, "id", "shared")
    alone = [(None, 0), (None, 1), (1, 0), (3, 0)]
    shared = [(2, 0), (2, 1), (4, 0), (4, None)]
    assert to_multiset(marked) == to_multiset(
        [(*row, row in shared) for row in alone + shared]
    )
    assert max(rows_per_operator(marked, "Exchange")) < 100


def test_items_without_an_order_are_found_without_shuffling_the_others(cluster, writes):
    tables = shop(cluster, order_items=[*BULK_ORDER_ITEMS, (8, 99, 201, 1, "1")])
    store = Warehouse(cluster)
    orders = MergedTable(store, "orders")
    layer = store.layer("stream")
    orders.load(tables["orders"])
    layer.apply(
        update_category_mart(tables["order_items"], orders, tables, layer).apply_batch(
            tables["order_items"]
        )
    )
    assert to_multiset(layer.read("waiting_items").select("item_id")) == to_multiset(
        [(8,)]
    )
    assert sum(get_shuffle_row_counts("waiting_items", writes)) < len(BULK_ORDER_ITEMS)


def test_untouched_customers_are_shuffled_only_to_be_written(spark, warehouse, writes):
    more = {
        "customers": [
            (number, "Ada", "Lind", None, "Westland", None)
            for number in range(1000, 1300)
        ],
        "orders": [
            (number, number, "2024-02-01", "pending", "1")
            for number in range(1000, 1300)
        ],
        "order_items": [(number, number, 201, 1, "1") for number in range(1000, 1300)],
    }
    current = make_current_shop(shop(spark, **more), warehouse, CUSTOMER_MART)
    writes.clear()
    current.update(*changes(spark, [(1000, 1000, "2024-02-01", "cancelled", "1")]))
    assert current.read(CUSTOMER_MART).filter("customer_id >= 1000").count() == 299
    assert (
        sum(rows >= 299 for rows in get_shuffle_row_counts(CUSTOMER_MART, writes)) == 1
    )


@pytest.mark.parametrize(
    ("catalogue_bytes", "customer_ids"),
    [(10_000, [105]), (0, [105]), (10_000, [101, 105, 105])],
)
def test_a_build_gives_the_marts_of_the_whole_lines(
    cluster, monkeypatch, catalogue_bytes, customer_ids
):
    monkeypatch.setattr("martwright.models.lines.MAX_CATALOGUE_BYTES", catalogue_bytes)
    placed = [(1, 101), (1, 105), (1, 105), (6, 999), (7, None), (None, 101)]
    tables = shop(
        cluster,
        customers=[
            (customer_id, None, "Lind", None, "Westland", None)
            for customer_id in customer_ids
        ],
        products=[(201, "Lamp", None, "1", 1)],
        orders=[
            (order_id, customer_id, "2024-02-01", "pending", "1")
            for order_id, customer_id in placed
        ],
        order_items=[
            (8, order_id, product_id, 2, "3")
            for order_id, _ in placed
            for product_id in (201, 999, None)
        ],
    )
    built = MartBuild(
        stage(deduplicate_tables_by_order(tables)), Warehouse(cluster).analytics
    ).publish()
    lines = order_lines(stage(deduplicate_tables(tables)))
    for name, mart in MARTS.items():
        assert to_multiset(built[name].drop("refreshed_at")) == to_multiset(mart(lines))


def test_the_items_of_a_crowded_order_do_not_meet_in_one_task(cluster):
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items = cluster.range(200_000).selectExpr("id % 1000 AS item_id", "1L AS order_id")
    landed = deduplicate_tables_by_order({**shop(cluster), "order_items": items})[
        "order_items"
    ]
    per_task = to_multiset(landed.selectExpr("spark_partition_id()"))
    assert per_task.total() == 1000 and max(per_task.values()) < 250


def test_a_ranking_step_shuffles_products_and_not_baskets(cluster, writes, monkeypatch):
    def scores() -> dict[int, float]:
        return {
            row.product_id: row.score
            for row in centrality.copurchase_rank(baskets, iterations=2).collect()
        }

    baskets = Baskets(
        cluster.range(3000).selectExpr(
            "id div 3 AS order_id", "id * id % 19 AS product_id"
        )
    )
    by_edges = scores()
    steps = [sum(write.shuffled) for write in writes if "score" in write.columns]
    assert len(steps) == 2 and max(steps) < 200
    monkeypatch.setattr(centrality, "MAX_BROADCAST_PRODUCTS", 0)
    assert scores() == pytest.approx(by_edges, rel=1e-9)


def test_only_lines_of_changed_products_are_shuffled_to_find_their_versions(
    spark, warehouse, writes
):
    days = {"2023-01-01": "Home", "2023-06-01": "Garden"}
    products = [
        (own, "Lamp", days[day] if own == 202 else "Home", "1", 1, day)
        for day in days
        for own in (201, 202)
    ]
    extracts = {
        "customers": table(
            spark,
            "customer_extracts",
            [(101, "Ada", "Lind", None, "Westland", None, "2023-01-01")],
        ),
        "products": table(spark, "product_extracts", products),
    }
    build_star(
        stage(shop(spark, order_items=BULK_ORDER_ITEMS)),
        extracts,
        warehouse.layer("star"),
    )
    facts = warehouse.layer("star").read(FACT_TABLE).filter("product_id < 204")
    assert set(to_multiset(facts.select("product_id", "product_version"))) == {
        (201, 1),
        (202, 2),
        (203, 0),
    }
    assert (
        sum(
            rows >= len(BULK_ORDER_ITEMS)
            for rows in get_shuffle_row_counts(FACT_TABLE, writes)
        )
        == 1
    )
