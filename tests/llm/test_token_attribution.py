import os
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from martwright.llm.token_attribution import (
    SECTIONS_TYPE,
    attribute_tokens,
    concat_fields,
    line_sections,
)
from martwright.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose

ATTRIBUTION_RULES = {
    "first": min,
    "last": max,
    "largest": lambda overlaps: max(overlaps, key=overlaps.get),
}


@pytest.fixture(scope="module")
def tokenizer():
    """Return an independent reference tokenizer whose character offsets include leading spaces."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return tokenizer


def compute_expected_attribution(
    tokenizer, text: str, layout: list[tuple], rule: str
) -> tuple:
    spans = pairwise(accumulate((max(size or 0, 0) for _, size in layout), initial=0))
    sections = [
        set(range(*span)) for (name, _), span in zip(layout, spans, strict=True) if name
    ]
    token_spans = tokenizer.encode(text).offsets
    counts = [0] * len(sections)
    n_crossing = 0
    for span in token_spans:
        overlaps = {
            n: len(overlap)
            for n, section in enumerate(sections)
            if (overlap := section & set(range(*span)))
        }
        n_crossing += len(overlaps) > 1
        if overlaps:
            counts[ATTRIBUTION_RULES[rule](overlaps)] += 1
    return len(token_spans), n_crossing, len(token_spans) - sum(counts), counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_counts_match_brute_force_attribution(spark, vocabulary, tokenizer, rule):
    rng = random.Random(rule)
    texts = [text and text[:200] for text in EDGE_CASE_TEXTS * 4] + [
        prose(seed, 15) for seed in range(30)
    ]
    sizes = [None, -2, 0, 1, 1, 2, 3, 5, 9, 30]
    layouts = [
        [
            (rng.choice(["a", "b", None]), rng.choice(sizes))
            for _ in range(rng.randrange(15))
        ]
        for _ in texts
    ]
    rows = [
        (n, text, layout or None)
        for n, (text, layout) in enumerate(zip(texts, layouts, strict=True))
    ]
    docs_df = literal_table(
        spark, rows, f"doc_id long, text string, layout {SECTIONS_TYPE}"
    )
    result_df = attribute_tokens(docs_df, vocabulary, col("layout"), rule)
    assert collect_by_doc_id(
        result_df, "n_tokens", "n_crossing", "n_unattributed", "section_tokens.n_tokens"
    ) == [
        compute_expected_attribution(tokenizer, text or "", layout or [], rule)
        for _, text, layout in rows
    ]


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("first", [1, 0, 1]), ("last", [0, 0, 2]), ("largest", [1, 0, 1])],
)
def test_word_spanning_two_fields_counts_as_one_token(spark, vocabulary, rule, counts):
    fields_df = literal_table(
        spark, [("hel", None, "lo world")], "head string, middle string, tail string"
    )
    row = attribute_tokens(
        concat_fields(fields_df, fields_df.columns, ""),
        vocabulary,
        col("sections"),
        rule,
    ).first()
    sections = [("head", 0, 3), ("middle", 3, 0), ("tail", 3, 8)]
    assert row.section_tokens == [
        (*section, count) for section, count in zip(sections, counts, strict=True)
    ]
    assert (row.text, row.n_tokens, row.n_crossing) == ("hello world", 2, 1)


def test_line_sections_cover_all_tokens(spark, vocabulary):
    rows = collect_by_doc_id(
        attribute_tokens(
            documents(spark, ["one two\nthree\n\n", None]), vocabulary, line_sections()
        )
    )
    assert rows[0].section_tokens == [
        ("line", 0, 8, 3),
        ("line", 8, 6, 2),
        ("line", 14, 1, 0),
    ]
    assert [(row.n_tokens, row.n_crossing, row.n_unattributed) for row in rows] == [
        (5, 1, 0),
        (0, 0, 0),
    ]


def test_rejects_unknown_attribution_rule(spark, vocabulary):
    with pytest.raises(ValueError, match="Unknown rule"):
        attribute_tokens(documents(spark, []), vocabulary, line_sections(), "both")
