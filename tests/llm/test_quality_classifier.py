from zlib import crc32

import numpy as np

from martwright.llm.additive_model import BoostingParams, fit_additive_model
from martwright.llm.labels import held_out, sample_labelled_texts
from martwright.llm.quality_classifier import fit_quality_model, score_quality
from martwright.llm.text_measures import extract_text_features
from martwright.sources.tables import literal_table
from tests.llm.corpora import documents, collect_by_doc_id, junk, prose
from tests.support import to_multiset


def examples(spark):
    rows = [
        (make_text(seed, 30 + 3 * seed), label)
        for seed in range(60)
        for make_text, label in ((prose, 1), (junk, 0))
    ]
    return literal_table(
        spark, [*rows, (junk(0, 50), None), (junk(1, 50), 7)], "text string, label int"
    )


def test_learning_xor_requires_pairwise_interaction_term():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def compute_labels(features):
        return (features["b"] > 0.5) ^ (features["d"] > 0.5)

    def compute_accuracy(model):
        return (
            (model.probability(model.contributions(test)) > 0.5) == compute_labels(test)
        ).mean()

    interaction_model = fit_additive_model(
        train,
        compute_labels(train).astype(float),
        BoostingParams(pairs=1, pair_rounds=100),
    )
    assert interaction_model.terms[-1].features == ("b", "d")
    assert compute_accuracy(interaction_model) > 0.95
    assert (
        compute_accuracy(
            fit_additive_model(
                train, compute_labels(train).astype(float), BoostingParams(pairs=0)
            )
        )
        < 0.6
    )


def test_single_feature_model_recovers_probabilities_from_noisy_labels():
    rng = np.random.default_rng(1)
    values = rng.random(20_000)
    true_probs = np.where((values > 0.3) & (values < 0.6), 0.9, 0.2)
    model = fit_additive_model(
        {"x": values}, (rng.random(len(values)) < true_probs).astype(float)
    )
    assert (
        np.abs(
            model.probability(model.contributions({"x": values})) - true_probs
        ).mean()
        < 0.06
    )


def test_extracts_features_from_short_text():
    features = {
        name: values.tolist()
        for name, values in extract_text_features(
            [b"Go go go #1\nGo go go #1", b""]
        ).items()
    }
    assert features["n_words"] == [8, 0] and features["top_word_share"] == [0.75, 0]
    assert features["stutter_share"] == features["duplicate_line_share"] == [0.5, 0]
    assert features["repeated_word_share"] == [1, 0] and features["symbol_share"] == [
        2 / 23,
        0,
    ]


def test_accepts_unseen_prose_and_rejects_junk_even_after_clean_prefix(spark):
    good_texts = [prose(seed, 120) for seed in range(100, 110)]
    bad_texts = [
        *(junk(seed, 120) for seed in range(100, 110)),
        f"{prose(0, 20)} {junk(0, 400)}",
    ]
    rows = collect_by_doc_id(
        score_quality(
            documents(spark, good_texts + bad_texts), fit_quality_model(examples(spark))
        )
    )
    assert [row.predicted for row in rows] == [1] * len(good_texts) + [0] * len(
        bad_texts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_model_fit_on_bounded_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        fit_quality_model(examples(spark).repartition(n), max_rows=40) for n in (1, 5)
    )
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(single_partition.terms, multi_partition.terms, strict=True)
    )
    assert max(len(term.table) for term in single_partition.terms) <= 40


def test_empty_training_set_gives_neutral_scores(spark):
    scored_df = score_quality(
        documents(spark, [None, "", "some words"]),
        fit_quality_model(examples(spark).limit(0)),
    )
    assert collect_by_doc_id(scored_df, "score", "predicted") == [(0.5, 1)] * 3


def test_held_out_split_uses_doc_id_checksum(spark):
    ids = [None, *range(-3, 30)]
    rows = collect_by_doc_id(
        documents(spark, [""] * len(ids), ids).withColumn("out", held_out()), "out"
    )
    assert [row.out for row in rows] == [
        n is not None and crc32(str(n).encode()) % 5 == 0 for n in ids
    ]


def test_sampling_ignores_null_and_duplicate_labels_and_respects_max_rows(spark):
    docs_df = documents(spark, list("abcd"))
    labels_df = literal_table(
        spark,
        [(0, 1), (0, 1), (1, None), (None, 0), (2, 0), (3, 1)],
        "doc_id long, quality int",
    )
    assert to_multiset(
        sample_labelled_texts(docs_df, labels_df, "quality")
    ) == to_multiset([("a", 1), ("c", 0), ("d", 1)])
    assert sample_labelled_texts(docs_df, labels_df, "quality", max_rows=2).count() == 2
