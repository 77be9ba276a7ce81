import random

import numpy as np
import pytest

from martwright.llm.license_scan import LicenseIndex, build_license_index, scan_licenses
from martwright.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from tests.llm.corpora import (
    ALPHANUMERIC_WORD,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_by_doc_id,
    prose,
)

MIT_NOTICE = next(notice.text for notice in NOTICES if notice.label == "mit")


def run_license_scan(spark, texts, *templates, **options):
    docs_df = documents(spark, texts)
    return collect_by_doc_id(
        scan_licenses(docs_df, build_license_index(docs_df, *templates, **options))
    )


def test_license_name_positions_match_brute_force_search(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public",
        "License",
        "license,",
        "Apache",
        "MIT",
        "cc",
        "BY-",
        "\n",
        "licensed",
        "mité",
    ]
    texts = [
        *(" ".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)),
        "the MIT",
        "License",
    ]
    names = list(enumerate(name.text.lower().split() for name in FAMILY_NAMES))
    labels = set()
    for row in run_license_scan(spark, texts + EDGE_CASE_TEXTS, FAMILY_NAMES):
        words = ALPHANUMERIC_WORD.findall(ascii_lower(row.text))
        expected = [
            (i, n)
            for i in range(len(words))
            for n, name in names
            if words[i : i + len(name)] == name
        ]
        assert [
            (match.first_word, match.template) for match in row.license_matches
        ] == expected
        assert (row.n_words, row.score) == (len(words), bool(expected))
        labels.update(row.license_labels)
    assert len(labels) == 4


def test_each_embedded_notice_matches_exactly_once(spark):
    rows = run_license_scan(
        spark,
        [
            f"{prose(n, 40)}\n{notice.text}\n{prose(n, 9)}"
            for n, notice in enumerate(NOTICES)
        ],
        NOTICES,
    )
    word_counts = [
        len(ALPHANUMERIC_WORD.findall(notice.text.lower())) for notice in NOTICES
    ]
    assert [row.license_matches for row in rows] == [
        [(40, word_counts[n], n, notice.label, 1)] for n, notice in enumerate(NOTICES)
    ]


def test_reworded_notice_matches_only_with_key_phrases(spark):
    # These variants of the notice are synthetic test data.
    reworded = (
        MIT_NOTICE.replace("any person", "each natural or legal person")
        .replace("merge, ", "")
        .replace(" ", "\n * ")
    )
    restricted = MIT_NOTICE.replace("without restriction", "with restriction")
    key_phrases_only = "Permission is hereby granted, free of charge, to park here without restriction."
    reordered = " ".join(sorted(MIT_NOTICE.split()))
    rows = run_license_scan(
        spark,
        [
            reworded,
            f"{MIT_NOTICE} {MIT_NOTICE}",
            restricted,
            key_phrases_only,
            reordered,
        ],
    )
    assert [len(row.license_matches) for row in rows] == [1, 2, 0, 0, 0]
    assert rows[0].license_labels == ["mit"] and 0.9 < rows[0].score < 1


def test_indexes_template_by_its_rarest_word_in_corpus(spark):
    template = Template(
        "own",
        "one two three four five six seven eight nine ten eleven twelve",
        ("two three",),
    )
    missing_rare_word = template.text.replace("nine", "x")
    missing_common_word = template.text.replace("one", "x")
    rows = run_license_scan(
        spark,
        [missing_common_word, missing_rare_word, missing_rare_word],
        [template],
        rare_words=1,
    )
    assert [row.license_labels for row in rows] == [["own"], [], []]


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="at least one word"):
        LicenseIndex([Template("none", "--")], np.ones(0))
