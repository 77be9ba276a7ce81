import numpy as np
import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    _WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from martwright.llm.words import ALPHANUMERIC, TokenizedTexts
from martwright.sources.tables import literal_table
from tests.llm.corpora import (
    ALPHANUMERIC_WORD,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_by_doc_id,
    prose,
)
from tests.support import to_multiset, get_final_plan

# Synthetic benchmark data.
QUESTION = prose("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"{prose(1, 5)} {QUESTION[:90]}"),
    (9, "École, word?"),
    *[(2, "la la")] * 2,
    (None, "same line"),
    (3, None),
    (4, "?!"),
    (5, prose("unused", 40)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, items, "item_id long, text string")


def found_plainly(text: str | None) -> tuple:
    words = ALPHANUMERIC_WORD.findall(ascii_lower(text))
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = ALPHANUMERIC_WORD.findall(ascii_lower(item_text))
        size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize("max_text_bytes", [1 << 20, 250])
def test_single_and_multi_pass_results_match_brute_force(spark, max_text_bytes):
    words = QUESTION.split()
    excerpts = [
        f"{prose(n, 20)} {' -- '.join(words[3 : 3 + n]).upper()}!" for n in (9, 10, 27)
    ]
    texts = [
        *excerpts,
        QUESTION,
        f"{QUESTION} la la {QUESTION}",
        " ".join(words[:5]),
        " ".join(words[5:10]),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*texts, "École WORD"])
    result_df = find_contamination(
        docs, benchmark(spark), max_text_bytes=max_text_bytes
    )
    expected = [*map(found_plainly, texts), (2, 2, ["9"], True)]
    assert (
        collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_multi_pass_materializes_only_distinct_contaminated_texts(spark, monkeypatch):
    texts = [
        *(prose(n, 30) for n in range(200)),
        *[f"{QUESTION} la la same line"] * 100,
        None,
    ]
    row_counts = []
    docs = documents(spark, texts, [None] * len(texts)).selectExpr(
        "*", "'mine' hit_spans", "'mine' `a.b`"
    )

    def collect_results(max_text_bytes: int):
        return to_multiset(
            find_contamination(docs, benchmark(spark), 10, max_text_bytes).selectExpr(
                "to_json(struct(*))"
            )
        )

    def materialize_and_count(df, materialize=decontamination.stored):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(decontamination, "stored", materialize_and_count)
    assert collect_results(max_text_bytes=100) == collect_results(
        max_text_bytes=1 << 20
    )
    assert len(row_counts) > 2 and max(row_counts) == 1


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", property(lambda words: np.ones(len(words), np.uint64))
    )
    index = _WindowIndex(["x", "y"], [b"a b c", b"c d"], window=2)
    assert list(index.occurrences(TokenizedTexts([b"b a c d b c"], ALPHANUMERIC))) == [
        (2, 2, {"y"}),
        (4, 2, {"x"}),
    ]


def test_removes_spans_or_whole_documents_without_shuffle(spark):
    docs = documents(
        spark, ["Before:  LA, la. After.", "Clean\n text", None]
    ).selectExpr("*", "'mine' contaminated")
    cleaned_rows = collect_by_doc_id(
        remove_contaminated_spans(docs, benchmark(spark)), "clean_text", "hit_spans"
    )
    assert cleaned_rows == [
        ("Before:  After.", [(1, 2)]),
        ("Clean\n text", []),
        (None, []),
    ]
    filtered_df = drop_contaminated(docs, benchmark(spark))
    assert collect_by_doc_id(filtered_df) == [
        (1, "Clean\n text", "mine"),
        (2, None, "mine"),
    ]
    assert (
        "Exchange" not in get_final_plan(filtered_df)
        and get_final_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_by_doc_id(
        find_contamination(documents(spark, [QUESTION]), benchmark(spark, [])), "n_hit"
    ) == [(0,)]
