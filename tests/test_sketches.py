"""Tests that compare sketch estimates with exact counts."""

import pytest

from martwright.analytics.sketches import MERGE_GROUPS, find_heavy_hitters
from tests.support import rows_of, rows_per_operator


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 2 THEN -3 ELSE id END AS key"
    assert {
        row.key_id
        for row in find_heavy_hitters(
            spark.range(300_000).selectExpr(key_expr), "key"
        ).collect()
    } == {-1, -3}


def test_sketches_from_many_partitions_are_merged_in_two_levels(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id < 30000 THEN -3 ELSE id END AS key"
    heavy_hitters_df = find_heavy_hitters(
        spark.range(0, 300_000, 1, 600).selectExpr(key_expr), "key"
    )
    assert rows_per_operator(heavy_hitters_df, "Exchange")[0] <= MERGE_GROUPS
    estimates = {row.key_id: row.rows_estimate for row in heavy_hitters_df.collect()}
    assert estimates == pytest.approx({-1: 3000, -3: 29_580}, abs=750)
