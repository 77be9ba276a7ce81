"""Test model output against reference SQL and model quality on data after the training cutoff."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from martwright.learning import cancellation, categories, jobs
from martwright.plain_sql import read_plain_sql
from martwright.sources.tables import literal_table
from tests.deliveries import generate_edge_case_shop
from tests.support import assert_same_table, to_multiset, sql_connection, write_delivery


def validate_job_result(
    result: pa.Table, data_dir: str, prediction_column: str, query_name: str
) -> pd.DataFrame:
    """Assert that predictions are non-null and the other columns match the reference SQL, then convert to pandas."""
    assert_same_table(
        result.drop_columns(prediction_column),
        sql_connection(data_dir),
        read_plain_sql(query_name),
    )
    assert result[prediction_column].null_count == 0
    return result.to_pandas()


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward, tmp_path):
    tables = generate_edge_case_shop()
    flipped_status = {"cancelled": "delivered", "delivered": "cancelled"}
    tables["raw_orders"] = [
        (
            order_id,
            customer_id,
            order_date,
            (
                flipped_status.get(status, status)
                if (order_date or "") >= "2025-10-01"
                else status
            ),
            amount,
        )
        for order_id, customer_id, order_date, status, amount in tables["raw_orders"]
    ]
    flipped_dir = write_delivery(tmp_path, **tables)
    for job in (jobs.cancellation_risk, jobs.repurchase_likelihood):
        original, flipped = (
            sorted(job(spark, data_dir).collect())
            for data_dir in (awkward, flipped_dir)
        )
        assert [row[-2] for row in original] != [row[-2] for row in flipped]
        assert [row[-1] for row in original] == pytest.approx(
            [row[-1] for row in flipped], rel=1e-6
        )


def test_saved_models_handle_unseen_feature_values(spark, small, warehouse):
    jobs.cancellation_risk(spark, small, warehouse.root)
    unseen_df = literal_table(
        spark, [(999, None, None)], "customer_id long, country string, total_amount int"
    )
    assert (
        0
        <= cancellation.score(unseen_df, warehouse.layer("cancellation_model"))
        .first()
        .risk
        <= 1
    )

    layer = warehouse.layer("category_model")
    train_rows = [("Red mug", "Kitchen"), ("Red cap", "Hats"), ("Blue cap", "Hats")]
    categories.train(
        literal_table(spark, train_rows, "name string, category string"), layer
    )
    suggestions = categories.suggest_categories(
        literal_table(spark, [["Large MUG"], ["?"]], "name string"), layer
    )
    assert to_multiset(suggestions) == to_multiset(
        [("Large MUG", "Kitchen"), ("?", "Hats")]
    )
