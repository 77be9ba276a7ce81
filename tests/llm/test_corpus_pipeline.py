import struct

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

import corpus_pipeline
from martwright.llm import execution
from martwright.llm.execution import stored
from martwright.sources.tables import literal_table
from tests.llm.corpora import (
    replace_random_words,
    collect_by_doc_id,
    junk,
    prose,
    write_corpus,
)
from tests.support import to_multiset

PASSAGE = prose("passage", 55)
QUESTION = prose("question", 25)
LABELLED = [
    make_text(seed, 60 + 5 * seed) for seed in range(30) for make_text in (junk, prose)
]
INJECTED_TEXTS = [
    LABELLED[59],
    replace_random_words(LABELLED[59], 1, 2),
    f"{prose('one', 80)}\n{PASSAGE}",
    f"{PASSAGE} {prose('other', 80)}",
    f"{prose('leak', 80)} {QUESTION}",
]
EXPECTED_RETAINED_DOCS = {n: text for n, text in enumerate(LABELLED) if n % 2}
EXPECTED_RETAINED_DOCS |= {62: f"{prose('one', 80)}\n", 63: prose("other", 80)}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        LABELLED + INJECTED_TEXTS,
        [0, 1] * 30,
        [QUESTION],
    )


def test_removes_injected_cases_and_preserves_clean_documents(
    spark, corpus, merging_encoder, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    rows = collect_by_doc_id(corpus_pipeline.run(session, corpus))
    assert len(list(tmp_path.glob("martwright-step-*"))) == 1
    assert {row.doc_id: row.text for row in rows} == EXPECTED_RETAINED_DOCS
    for row in rows:
        token_ids = merging_encoder.encode_ordinary(row.text)
        assert row[2:] == (
            "en",
            len(row.text),
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            len(token_ids),
        )


def test_task_retries_and_resumed_run_produce_same_result(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    @udf("boolean")
    def fail_first_attempt():
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (tmp_path / f"failure-{task.taskAttemptId()}").touch()
            raise OSError("executor lost")
        return True

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    materialize = execution.materialize
    command = ["--data", corpus, "--output", f"{tmp_path}/stages"]
    flaky_udf = fail_first_attempt.asNondeterministic()
    monkeypatch.setattr(
        execution, "materialize", lambda df: materialize(df.filter(flaky_udf()))
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, interrupt) for name, _ in stages[2:])],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(command)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:2]), *stages[2:]],
    )
    corpus_pipeline.main(command)

    assert len(list(tmp_path.glob("failure-*"))) > 15
    assert [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()] == [
        35,
        33,
        33,
        32,
        32,
    ]
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/stages/bpe_encoding").select("doc_id", "text")
    ) == to_multiset(EXPECTED_RETAINED_DOCS.items())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    clean = [(None, prose(101, 150), None, None), (1, prose(102, 120), "en", -1)]
    dup = (1, prose(103, 99), "en", 0)
    blank = [(None, None, None, None), (2, "", None, 0)]
    docs = literal_table(
        spark,
        [*clean, dup, dup, *blank],
        "doc_id long, text string, lang string, n_chars long",
    )
    extra_cols = [
        "row",
        "score",
        "predicted",
        "kept",
        "n_removed",
        "clean_text",
        "contaminated",
        "shard",
        "a.b",
    ]
    docs = docs.withColumns({column: lit("mine") for column in extra_cols})
    result_df = stored(stage(spark, docs, corpus))
    assert result_df.dtypes[: None if name != "bpe_encoding" else -2] == docs.dtypes

    rows = [row[:4] for row in result_df.collect() if row[4:13] == ("mine",) * 9]
    expected = [*clean, *[dup] * {"near_dedup": 1, "substring_dedup": 0}.get(name, 2)]
    if name == "quality_classifier":
        assert to_multiset(rows) in (
            to_multiset(expected),
            to_multiset(expected + blank),
        )
    else:
        assert to_multiset(rows) == to_multiset(expected + blank)
    assert stage(spark, docs.limit(0), corpus).collect() == []
