from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest

from martwright.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WHITESPACE_DELIMITED_WORD,
    documents,
    collect_by_doc_id,
    junk,
    prose,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_measures(text: str | None) -> tuple:
    text = text or ""
    words = WHITESPACE_DELIMITED_WORD.findall(text)
    lines = [
        line for line in text.split("\n") if WHITESPACE_DELIMITED_WORD.search(line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_measures_match_reference_implementation(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = map(
        " ".join,
        (
            unique_words,
            unique_words[1:],
            unique_words[:25] + ["a"] * 25,
            unique_words[:24] + ["a"] * 26,
        ),
    )
    texts = [
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "<a> | b&c",
        prose(1, 3000),
    ]
    texts += [junk(kind, 70) for kind in range(3)]
    rows = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts), np.zeros(16)), *MEASURES, "kept"
    )
    assert [row[:-1] for row in rows] == [
        compute_expected_measures(text) for text in texts
    ]
    assert [row.kept for row in rows[:6]] == [True, False, True, False, False, False]


def test_log_ratio_matches_unhashed_ngram_reference(spark):
    trusted_texts = ["a b a", "b c"]
    raw_texts = ["a b a", "b c", "x x x y", "a x", None]

    def extract_ngrams(text: str | None) -> list:
        return [*(text or "").split(), *pairwise((text or "").split())]

    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted_texts, raw_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = [
        [
            log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in extract_ngrams(text)
        ]
        for text in raw_texts
    ]
    docs_df = documents(spark, raw_texts).repartition(3)
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(documents(spark, trusted_texts), docs_df, prior_count=1)
    )
    assert [row.log_ratio for row in collect_by_doc_id(result_df)] == pytest.approx(
        [np.mean(doc_ratios or [0]) for doc_ratios in log_ratios]
    )


def test_log_ratio_rejects_junk_that_passes_base_rules(spark):
    good_texts = [prose(seed, 300) for seed in range(150)]
    bad_texts = [junk(3 * seed, 300) for seed in range(30)]
    docs_df = documents(spark, good_texts + bad_texts)
    rows = collect_by_doc_id(
        apply_quality_rules(
            docs_df, fit_log_ratios(docs_df.filter("doc_id < 60"), docs_df)
        )
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )


def test_log_ratios_are_zero_for_empty_trusted_corpus(spark):
    assert not fit_log_ratios(documents(spark, []), documents(spark, ["a b c"])).any()
