import pytest
from pyspark.sql.functions import assert_true, col

from martwright.llm.stage_store import StageStore
from tests.llm.corpora import write_corpus


@pytest.fixture
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_corpus(input_dir, ["one text"])
    return input_dir


def test_rerun_reuses_only_completed_stages(spark, inputs, tmp_path):
    initial_store = StageStore(spark, str(tmp_path), [str(inputs)])
    initial_store.result("finished", lambda: spark.range(3))
    initial_store.result("empty", lambda: spark.range(0))
    with pytest.raises(Exception, match="stopped"):
        initial_store.result(
            "failed",
            lambda: spark.range(9).filter(
                assert_true(col("id") < 8, "stopped").isNull()
            ),
        )
    spark.range(1).write.parquet(f"{tmp_path}/half_renamed")

    resumed_store = StageStore(spark, str(tmp_path), [str(inputs)])
    stage_names = "finished", "empty", "failed", "half_renamed"
    assert [
        resumed_store.result(name, lambda: spark.range(5)).count()
        for name in stage_names
    ] == [3, 0, 5, 5]


def test_rejects_stored_stages_when_inputs_change(spark, inputs, tmp_path):
    StageStore(spark, str(tmp_path), [str(inputs)])
    write_corpus(inputs, ["one text", "and another"])
    with pytest.raises(ValueError, match="other input files"):
        StageStore(spark, str(tmp_path), [str(inputs)])
