"""Test every document annotation operator with nulls, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import lit

from martwright.llm.decontamination import remove_contaminated_spans
from martwright.llm.language_id import fit_dictionaries, identify_language
from martwright.llm.license_scan import build_license_index, scan_licenses
from martwright.llm.quality_classifier import fit_quality_model, score_quality
from martwright.llm.quality_rules import apply_quality_rules, fit_log_ratios
from martwright.llm.repeated_passages import remove_repeated_passages
from martwright.llm.token_attribution import attribute_tokens, line_sections
from martwright.llm.tokenization import decode_ids, encode_texts
from martwright.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

SCHEMA = "doc_id long, text string, lang string, label int"
ROWS = [
    *((doc_id, text, "en", doc_id % 2) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None),
    (None, prose(1, 60), None, None),
    *[(50, prose(2, 60), "fr", 1)] * 2,
    (50, prose(3, 200_000), "fr", 1),
]

OPERATORS = {
    "quality classifier": lambda docs, _: score_quality(docs, fit_quality_model(docs)),
    "language": lambda docs, _: identify_language(docs, fit_dictionaries(docs)),
    "token counts": lambda docs, vocabulary: attribute_tokens(
        docs, vocabulary, line_sections()
    ),
    "quality rules": lambda docs, _: apply_quality_rules(
        docs, fit_log_ratios(docs.filter("label = 1"), docs)
    ),
    "tokens": lambda docs, vocabulary: decode_ids(
        encode_texts(docs, vocabulary), vocabulary
    ),
    "repeated passages": lambda docs, _: remove_repeated_passages(docs),
    "licences": lambda docs, _: scan_licenses(docs, build_license_index(docs)),
    "contamination": lambda docs, _: remove_contaminated_spans(
        docs, docs.selectExpr("doc_id item_id", "left(text, 99) text")
    ),
}


def sorted_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


@pytest.mark.parametrize("operator", OPERATORS)
def test_annotates_every_row_regardless_of_extra_columns(spark, vocabulary, operator):
    docs = literal_table(spark, ROWS, SCHEMA)
    baseline_df = OPERATORS[operator](docs, vocabulary)
    expected = baseline_df.collect()
    assert sorted_rows(row[:4] for row in expected) == sorted_rows(ROWS)
    assert all(
        value is not None
        for row in expected
        if row.text is not None
        for value in row[4:]
    )

    added_cols = baseline_df.columns[4:]
    extra_cols = [
        "shard",
        "row",
        "key",
        "n",
        "words",
        "anchor",
        "draw",
        "input_0",
        "column_0",
        "a.b c",
    ]
    wide_df = docs.withColumns(
        {
            name: lit("mine")
            for name in [*added_cols[1:], added_cols[0].upper(), *extra_cols]
        }
    )
    result_df = OPERATORS[operator](
        wide_df.withColumn("nothing", lit(None)), vocabulary
    )
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *extra_cols, "nothing"]
    )
    rows = result_df.collect()
    assert sorted_rows(
        [row[name] for name in baseline_df.columns] for row in rows
    ) == sorted_rows(expected)
    assert {row[name] for row in rows for name in extra_cols} == {"mine"}


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_output(spark, vocabulary, operator):
    result_df = OPERATORS[operator](literal_table(spark, [], SCHEMA), vocabulary)
    assert len(result_df.columns) > 4 and result_df.collect() == []
