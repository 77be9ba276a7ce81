import random
from collections import Counter

import pytest

from martwright.llm import repeated_passages
from martwright.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WHITESPACE_DELIMITED_WORD,
    documents,
    replace_random_words,
    collect_by_doc_id,
    prose,
)
from tests.support import to_multiset


def assert_removal_matches_brute_force(
    spark, texts: list[str | None], window: int, **options
) -> None:
    tokenized = [WHITESPACE_DELIMITED_WORD.findall(text or "") for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window, **options)
    )
    for row, words, ngrams in zip(rows, tokenized, ngrams_by_doc, strict=True):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        assert {
            start + offset
            for start, length in row.removed_spans
            for offset in range(length)
        } == removed_indices
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert WHITESPACE_DELIMITED_WORD.findall(row.clean_text or "") == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def test_removes_duplicates_near_duplicates_and_shared_passages_across_shards(spark):
    original = prose("original", 400)
    passage = prose("passage", 60).split()
    excerpts = [
        " ".join(passage[start : start + length])
        for start, length in enumerate([60, 34, 35])
    ]
    with_excerpts = [
        f"{prose(n, 50)} {excerpt} {prose(-n - 1, n)}"
        for n, excerpt in enumerate(excerpts)
    ]
    with_internal_repeat = f"{prose(7, 40)} {prose(8, 9)}\n{prose(7, 40)}"
    with_long_word = f"{prose(9, 20)} {'x' * 1_000_000} {prose(10, 20)}"
    duplicates = [
        original,
        original,
        replace_random_words(original, 1, 3),
        replace_random_words(original, 2, 12),
        *[with_long_word] * 2,
    ]
    texts = [
        *duplicates,
        *with_excerpts,
        with_internal_repeat,
        prose(11, 500),
        *EDGE_CASE_TEXTS,
    ]
    assert_removal_matches_brute_force(spark, texts, 35, shard_bytes=999)


@pytest.mark.parametrize("window", [1, 2, 9])
def test_removal_matches_brute_force_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    vocabulary = (
        ["a", "A", "a\0"]
        if window > 2
        else [str(i) for i in range(2000 if window == 1 else 50)]
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(60)]
    assert_removal_matches_brute_force(spark, texts, window, shard_bytes=2000)


def test_frequent_boilerplate_does_not_cause_key_skew(spark, monkeypatch):
    rng, max_group_sizes = random.Random(0), []
    boilerplate = "all rights are hereby kept by the owner"
    texts = [
        f"{rng.randrange(4000)} {rng.randrange(3)} {boilerplate} {rng.randrange(3)} {n}"
        for n in range(3000)
    ]

    def spy_confirmed_passages(
        spans_df, window, original_fn=repeated_passages._confirmed_passages
    ):
        group_sizes_df = (
            spans_df.select("key", "words").distinct().groupBy("key").count()
        )
        max_group_sizes.append(group_sizes_df.agg({"count": "max"}).first()[0])
        return original_fn(spans_df, window)

    monkeypatch.setattr(
        repeated_passages, "_confirmed_passages", spy_confirmed_passages
    )
    assert_removal_matches_brute_force(spark, texts, 9, shard_bytes=50_000)
    assert max_group_sizes[0] < 1000


def test_duplicates_with_null_ids_are_distributed_across_shards(spark):
    docs_df = documents(spark, [prose(1, 40)] * 600 + [prose(2, 40)], ids=[None] * 601)
    sharded_df, shard_col = repeated_passages._assign_shards(
        docs_df, shard_bytes=10_000
    )
    assert sharded_df.groupBy(shard_col).count().agg({"count": "max"}).first()[0] < 100
    assert to_multiset(
        remove_repeated_passages(docs_df, shard_bytes=10_000).select("n_removed")
    ) == {(40,): 600, (0,): 1}


def test_handles_shard_exceeding_automaton_capacity(spark):
    text = " ".join(map(str, range(30_000)))
    assert_removal_matches_brute_force(spark, [text, f"start {text} end"], 3)


def test_whitespace_is_preserved_and_windows_do_not_span_documents(spark):
    texts = ["Keep\tthis.\n a  b\nc Then  this\n", "a b c", "x y", "z", "x y z", None]
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window=3)
    )
    assert [row.clean_text for row in rows] == [
        "Keep\tthis.\n Then  this\n",
        "",
        *texts[2:],
    ]
