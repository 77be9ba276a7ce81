from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from martwright.sources.bucketed import MAX_WRITES_PER_BUCKET, BucketedTable
from martwright.sources.files import Folder
from martwright.sources.scratch import create_scratch_folder, scratch_scope
from martwright.sources.warehouse import MissingTableError, Warehouse
from tests.support import to_multiset, get_final_plan


def test_snapshot_is_isolated_from_table_replacement(spark, warehouse):
    warehouse.landing.replace("numbers", spark.range(3))
    old_snapshot = warehouse.landing.snapshot()
    warehouse.landing.replace("numbers", spark.range(10, 12))
    assert (
        to_multiset(old_snapshot.read("numbers"))
        == to_multiset(warehouse.landing.snapshot(1).read("numbers"))
        == to_multiset([[0], [1], [2]])
    )
    assert to_multiset(
        Warehouse(spark.newSession(), warehouse.root).landing.read("numbers")
    ) == to_multiset([[10], [11]])


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, warehouse):
    layer = warehouse.landing
    layer.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        layer.replace("numbers", spark.range(100).selectExpr("1 div (id - 99) AS id"))
    uncommitted_files = layer.write("numbers", spark.range(50))
    assert layer.read("numbers").count() == 3
    assert set(layer.paths("numbers", uncommitted_files)) <= set(
        layer.unused_folders("numbers")
    )
    assert not set(layer.paths("numbers", layer.snapshot().files("numbers"))) & set(
        layer.unused_folders("numbers")
    )


def test_unused_folders_excludes_version_referenced_by_another_layer(spark, warehouse):
    source_layer = warehouse.layer("current")
    source_layer.replace("numbers", spark.range(3))
    warehouse.analytics.commit(
        {"numbers": source_layer.lent(source_layer.snapshot().files("numbers"))}
    )
    source_layer.replace("numbers", spark.range(5))
    assert warehouse.analytics.read("numbers").count() == 3
    assert source_layer.unused_folders("numbers") and not warehouse.unused_folders()


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="no table orders"):
        warehouse.landing.read("orders")


def test_existing_commit_file_is_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_compaction_preserves_rows_and_metadata_and_skips_compacted_folders(
    spark, warehouse
):
    layer = warehouse.layer("log")

    def append_twice_and_compact() -> list[str]:
        for batch in range(2):
            layer.commit(
                {
                    "numbers": layer.appended("numbers", spark.range(2)).noting(
                        batch_id=batch
                    )
                }
            )
        layer.compact("numbers")
        return layer.snapshot().files("numbers").folders

    first_folders = append_twice_and_compact()
    second_folders = append_twice_and_compact()
    assert (len(first_folders), len(second_folders), second_folders[0]) == (
        1,
        2,
        first_folders[0],
    )
    assert layer.snapshot().files("numbers").notes["batch_id"] == 1
    assert to_multiset(layer.read("numbers")) == to_multiset([[0], [1]] * 4)


def test_compaction_rewrites_only_buckets_with_appends(spark, warehouse):
    table = BucketedTable(warehouse.layer("log"), "numbers", "id", ids_per_bucket=25)
    files_before = table.appended(spark.range(90))
    table.commit(files_before)
    table.commit(table.appended(spark.range(90, 100)))
    table.layer.compact("numbers")
    files_after = table.layer.snapshot().files("numbers")
    assert (
        len(files_after.folders),
        len(set(files_before.folders) & set(files_after.folders)),
    ) == (4, 3)
    assert to_multiset(table.rows_of(spark.range(80, 200))) == to_multiset(
        spark.range(80, 100)
    )


def test_replacing_keys_rewrites_only_affected_bucket(spark, warehouse):
    table = BucketedTable(
        warehouse.layer("current"), "numbers", "id", ids_per_bucket=25
    )
    files_before = table.created(spark.range(100).selectExpr("id", "'old' AS state"))
    table.commit(files_before)
    files_after = table.with_keys_replaced(
        spark.range(97, 100), spark.range(99, 100).selectExpr("id", "'new' AS state")
    )
    table.commit(files_after)
    assert (
        len(files_before.folders),
        len(set(files_before.folders) & set(files_after.folders)),
    ) == (4, 3)
    assert to_multiset(table.read()) == to_multiset(
        [*[(row_id, "old") for row_id in range(97)], (99, "new")]
    )


def test_bucket_is_auto_compacted_after_max_writes(spark, warehouse):
    table = BucketedTable(warehouse.layer("log"), "numbers", "id")
    for batch in range(MAX_WRITES_PER_BUCKET + 2):
        table.commit(table.appended(spark.range(batch * 10, batch * 10 + 10)))
    assert len(table.layer.snapshot().files("numbers").folders) == 2
    assert to_multiset(table.read()) == to_multiset(spark.range(100))
    assert "GreaterThanOrEqual(id,93)" in get_final_plan(
        table.rows_of(spark.range(93, 95))
    )


def test_bucketing_separates_distant_ids_and_limits_bucket_count_for_sparse_ids(
    spark, warehouse
):
    table = BucketedTable(warehouse.layer("log"), "numbers", "id", ids_per_bucket=10)
    table.commit(table.created(spark.range(10)))
    table.commit(table.appended(spark.range(10**12, 10**12 + 10)))
    assert len(table.rows_of(spark.range(3)).inputFiles()) == 1
    assert (
        len(table.created(spark.range(1000).selectExpr("xxhash64(id) AS id")).folders)
        < 100
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    path_before_scope = Path(create_scratch_folder(spark, "test"))
    with scratch_scope():
        path_in_scope = Path(create_scratch_folder(spark, "test"))
        assert path_in_scope.exists()
    path_after_scope = Path(create_scratch_folder(spark, "test"))
    assert (
        path_before_scope.exists(),
        path_in_scope.exists(),
        path_after_scope.exists(),
    ) == (True, False, True)
