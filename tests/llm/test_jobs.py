"""Validate corpus jobs on the sample data against plain SQL, a reference encoder, or held-out labels."""

import struct
from hashlib import sha256

import duckdb
import pytest

from martwright.llm import jobs
from martwright.llm.labels import MAX_LABELLED_ROWS, held_out
from martwright.plain_sql import read_plain_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    junk,
    prose,
    write_corpus,
)
from tests.support import assert_same_table, to_multiset, get_final_plan


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f" {prose(1, 40)}\x0b\x0bend\x0b",
        f"\tstart {prose(1, 40)}",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        texts,
        benchmark=[prose(1, 12), *["WORD"] * 11, "", "la la"],
    )


def run_job_and_join_table(spark, corpus_dir: str, job, table_name: str):
    return (
        job(spark, corpus_dir)
        .join(jobs.read_corpus_table(spark, corpus_dir, table_name), "doc_id")
        .toPandas()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passage_report,
        jobs.near_duplicate_groups,
        jobs.contamination_report,
    ],
)
@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_job_output_matches_plain_sql(spark, request, corpus, job):
    corpus_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
        )
    assert_same_table(
        job(spark, corpus_dir).toArrow(), connection, read_plain_sql(job.__name__)
    )


def test_all_rows_whose_id_matches_group_id_are_marked_kept(spark, tmp_path):
    docs_df = documents(
        spark, [*[prose(1, 50)] * 4, prose(2, 50)], ids=[3, 3, 8, None, None]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    groups_df = jobs.near_duplicate_groups(spark, str(tmp_path)).drop("n_shingles")
    assert to_multiset(groups_df) == to_multiset(
        [
            (3, 3, True),
            (3, 3, True),
            (8, 3, False),
            (None, 3, False),
            (None, None, True),
        ]
    )


def test_predicts_quality_for_held_out_documents(spark, sample):
    held_out_pdf = run_job_and_join_table(
        spark, sample, jobs.quality_scores, "labels"
    ).query("held_out")
    assert (
        len(held_out_pdf) > 50
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts = [make_text(seed, 60) for seed in range(20) for make_text in (junk, prose)]
    labels = [0, 1] * 20
    scores = collect_by_doc_id(
        jobs.quality_scores(
            spark, write_corpus(tmp_path_factory.mktemp("true"), texts, labels)
        )
    )
    flipped_labels = [
        label ^ row.held_out for label, row in zip(labels, scores, strict=True)
    ]
    assert flipped_labels != labels
    relabelled_dir = write_corpus(
        tmp_path_factory.mktemp("false"), texts, flipped_labels
    )
    assert collect_by_doc_id(jobs.quality_scores(spark, relabelled_dir)) == scores


def test_quality_rules_keep_good_documents_and_drop_bad_ones(spark, sample):
    verdicts_pdf = run_job_and_join_table(
        spark, sample, jobs.quality_verdicts, "labels"
    ).query("not base_failed")
    keep_rate = verdicts_pdf.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.3


def test_trusted_corpus_contains_all_high_quality_training_documents(
    spark, tmp_path, monkeypatch
):
    n_good, trusted_counts = 2 * MAX_LABELLED_ROWS, []

    def spy_fit_log_ratios(trusted_df, raw_df, original_fn=jobs.fit_log_ratios):
        trusted_counts.append(to_multiset(trusted_df.groupBy("text").count()))
        return original_fn(trusted_df, raw_df)

    monkeypatch.setattr(jobs, "fit_log_ratios", spy_fit_log_ratios)
    texts = ["good"] * n_good + ["other"] * 30
    labels = [1] * n_good + [0, None] * 9
    jobs.quality_verdicts(spark, write_corpus(tmp_path, texts, labels))
    assert trusted_counts == [
        to_multiset(
            [("good", spark.range(n_good).toDF("doc_id").where(~held_out()).count())]
        )
    ]


def test_predicts_languages_for_held_out_documents(spark, sample):
    held_out_pdf = run_job_and_join_table(
        spark, sample, jobs.document_languages, "documents"
    ).query("held_out")
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.98 and held_out_pdf.score.between(0, 1).all()


def test_tokens_match_reference_encoder_and_line_counts_sum_to_total(
    spark, sample, merging_encoder
):
    line_counts_by_doc = {
        row.doc_id: row for row in jobs.tokens_per_line(spark, sample).collect()
    }
    for row in run_job_and_join_table(
        spark, sample, jobs.token_round_trip, "documents"
    ).itertuples():
        ids = merging_encoder.encode_ordinary(row.text)
        assert row.ids_sha256 == sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()
        assert (
            row.n_tokens
            == len(ids)
            == sum(
                line.n_tokens for line in line_counts_by_doc[row.doc_id].section_tokens
            )
        )


def test_license_report_counts_family_names_and_lists_all_labels(spark, tmp_path):
    texts = [
        "Under CC BY-NC 4.0 or the MIT License; cc by.",
        "All rights reserved.",
        None,
    ]
    assert collect_by_doc_id(
        jobs.license_report(spark, write_corpus(tmp_path, texts))
    ) == [
        (0, 12, 3, 1, 10, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (1, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.document_languages,
        jobs.token_round_trip,
        jobs.license_report,
    ],
)
def test_scoring_prunes_columns_and_avoids_shuffles(spark, odd_corpus, job):
    plan = get_final_plan(job(spark, odd_corpus))
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        and "Exchange" not in plan
    )
