"""Tests for the query plan properties that jobs need in order to scale on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, udf

from martwright.baskets.centrality import copurchase_rank
from martwright.baskets.cooccurrence import Baskets
from martwright.models.lines import order_lines, read_sales, read_staged
from martwright.models.marts import orders_summary, revenue_by_category
from martwright.models.staging import stage
from martwright.operators.components import connected_components
from martwright.operators.joins import as_of_join, skew_join
from martwright.plans.ingest import load_table
from martwright.quality.checks import run_checks
from martwright.quality.quarantine import with_rejection_reason
from martwright.quality.suites import LANDING_CHECKS, unique
from martwright.session import SKEW_SETTINGS, enable_skew_splitting, get_task_count
from martwright.sources import scratch
from martwright.sources.synthetic import SyntheticShop
from martwright.sources.tables import read_raw
from martwright.sources.warehouse import Warehouse
from tests.support import get_final_plan, rows_per_operator


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def make_skewed_shop(spark, entity: str, key: str):
    """Generate synthetic shop tables with `key` set to 1 in a third of the `entity` table's rows."""
    tables = dict(SyntheticShop(3000, 3000, 20_000, 40_000).source_tables(spark))
    primary_key = tables[entity].columns[0]
    tables[entity] = tables[entity].withColumn(
        key, expr(f"IF({primary_key} % 3 = 0, 1, {key})")
    )
    return tables


@pytest.mark.parametrize(
    ("entity", "key"),
    [
        ("orders", "customer_id"),
        ("order_items", "product_id"),
        ("order_items", "order_id"),
    ],
)
def test_each_order_lines_join_splits_skewed_key(cluster, entity, key):
    plan = get_final_plan(
        revenue_by_category(order_lines(stage(make_skewed_shop(cluster, entity, key))))
    )
    assert re.search(rf"Join\(skew=true\) \[{key}", plan)
    assert "Broadcast" not in plan


def test_skew_join_splits_skewed_key_when_joining_table_to_its_aggregate(cluster):
    items_df = make_skewed_shop(cluster, "order_items", "product_id")["order_items"]
    counts_df = items_df.groupBy("product_id").count()
    assert "skew=true" not in get_final_plan(items_df.join(counts_df, "product_id"))
    assert "skew=true" in get_final_plan(skew_join(items_df, counts_df, "product_id"))


def test_partitioned_write_splits_only_skewed_partition_across_tasks(cluster):
    df = cluster.range(50_000).selectExpr(
        "id", "IF(id % 1000 = 0, 'small', 'hot') AS kind"
    )
    files = (
        Warehouse(cluster)
        .landing.replace("numbers", df, partition_by="kind")
        .inputFiles()
    )
    assert sum("kind=small" in path for path in files) == 1
    assert sum("kind=hot" in path for path in files) == 8


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_final_plan(orders_summary(order_lines(read_staged(spark, small))))
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "ReadSchema: struct<product_id:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(item_id\)", plan)


def test_landing_checks_run_in_eight_scans(spark, small):
    assert (
        get_final_plan(run_checks(read_raw(spark, small), LANDING_CHECKS)).count(
            "FileScan"
        )
        == 8
    )


def test_uniqueness_checks_on_table_and_staging_view_reuse_shuffle(spark, small):
    raw_tables = read_raw(spark, small)
    datasets = {
        "order_items": raw_tables["order_items"],
        "stg_order_items": stage(raw_tables)["order_items"],
    }
    assert (
        get_final_plan(
            run_checks(datasets, [unique(name, "item_id") for name in datasets])
        ).count("FileScan")
        == 1
    )


def test_row_validation_scans_source_once(cluster, awkward):
    assert (
        get_final_plan(
            with_rejection_reason(
                "order_items", read_raw(cluster, awkward)["order_items"]
            )
        ).count("FileScan")
        == 1
    )


def test_as_of_join_with_far_future_version_adds_one_row_per_key_without_broadcast(
    spark,
):
    versions_df = spark.range(300).selectExpr(
        "id % 100 AS key", "add_months(DATE '2025-01-01', int(id div 100)) AS start"
    )
    versions_df = versions_df.union(spark.sql("SELECT 0, DATE '9999-12-31'"))
    facts_df = spark.range(1000).selectExpr(
        "id % 100 AS key", "DATE '2025-02-15' AS day"
    )
    joined_df = as_of_join(facts_df, versions_df, "key", "day", "start")
    assert rows_per_operator(joined_df, "Generate") == [400]
    assert "Broadcast" not in get_final_plan(joined_df)


def test_session_config_is_independent_of_core_count(spark):
    session = spark.newSession()
    for conf_key in (*SKEW_SETTINGS, "spark.sql.shuffle.partitions"):
        session.conf.unset(conf_key)
    initial_conf = session.conf.getAll
    enable_skew_splitting(session)
    assert session.conf.getAll == {**initial_conf, **SKEW_SETTINGS}
    assert get_task_count(session) == 200


def test_iterative_jobs_delete_stale_checkpoints(spark, small):
    def count_remaining_checkpoints(job) -> int:
        checkpoint_dir = Path(
            spark.conf.get("spark.checkpoint.dir"), "loop", str(id(job))
        )
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
        job(session)
        return len(list(checkpoint_dir.iterdir()))

    def run_connected_components(session):
        return connected_components(
            session.range(64).selectExpr("id", "id + 1 AS next")
        )

    def run_copurchase_rank(session):
        return copurchase_rank(Baskets(read_sales(session, small)), iterations=5)

    assert (
        count_remaining_checkpoints(run_connected_components),
        count_remaining_checkpoints(run_copurchase_rank),
    ) == (1, 3)


def test_task_retry_does_not_double_count_or_duplicate_rows(spark, warehouse):
    @udf("long")
    def fail_on_first_attempt(row_id):
        if row_id == 57 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row_id % 50

    load_result = load_table(
        "numbers",
        spark.range(0, 100, 1, 2).select(fail_on_first_attempt("id").alias("id")),
        warehouse,
    )
    assert (
        load_result.rows_read,
        load_result.rows_loaded,
        warehouse.landing.read("numbers").count(),
    ) == (100, 50, 50)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
