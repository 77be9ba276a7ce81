import pytest

from martwright.llm.language_id import fit_dictionaries, identify_language
from martwright.sources.tables import literal_table
from tests.llm.corpora import documents, collect_by_doc_id, prose

# Three synthetic languages, two of which share most of their letters.
ALPHABETS = {
    "north": "aeioubdfgklmnprst",
    "south": "aeioubdfgklmnprsv",
    "east": "абвгдежзиклмнопрс",
}


@pytest.fixture(scope="module")
def examples(spark):
    doc_counts = {"north": 60, "south": 30, "east": 20}
    rows = [
        (prose(seed, 80, ALPHABETS[lang]), lang)
        for lang, n_docs in doc_counts.items()
        for seed in range(n_docs)
    ]
    invalid_rows = [(prose(0, 80), None), (None, "west"), ("12 34", "west")]
    return literal_table(
        spark, [*rows, *rows[-1:] * 200, *invalid_rows], "text string, lang string"
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return fit_dictionaries(examples)


def test_identifies_language_regardless_of_case_punctuation_and_digits(
    spark, dictionaries
):
    texts = [prose("unseen", 60, alphabet) for alphabet in ALPHABETS.values()]
    predictions_df = identify_language(
        documents(spark, texts + [t.upper().replace(" ", "!! 7 ") for t in texts]),
        dictionaries,
    )
    assert (
        collect_by_doc_id(predictions_df, "lang_pred", "lang_accepted")
        == [(lang, lang) for lang in ALPHABETS] * 2
    )


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    text = f"{prose(1, 3000, ALPHABETS['north'])} {prose(2, 9000, ALPHABETS['south'])}"
    assert collect_by_doc_id(
        identify_language(documents(spark, [text]), dictionaries), "lang_pred"
    ) == [("south",)]


def test_rejects_low_margin_and_breaks_ties_by_language_frequency(spark, dictionaries):
    predictions_df = identify_language(
        documents(spark, ["語", None, "", "12 + 3 = 15 ☃"]), dictionaries
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score", "lang_accepted") == [
        ("north", 0, "und"),
        *[("und", 0, "und")] * 3,
    ]


def test_handles_one_or_zero_language_dictionaries(spark, dictionaries):
    docs_df = documents(spark, [prose(1, 60, ALPHABETS["north"]), "語"])
    single_language_df = identify_language(docs_df, {"north": dictionaries["north"]})
    assert collect_by_doc_id(single_language_df, "lang_pred", "lang_accepted") == [
        ("north", "north"),
        ("north", "und"),
    ]
    assert (
        collect_by_doc_id(identify_language(docs_df, {}), "lang_pred", "score")
        == [("und", 0)] * 2
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(examples):
    single_partition, multi_partition = (
        fit_dictionaries(examples.repartition(n), sample_documents=5, excerpt_bytes=50)
        for n in (1, 4)
    )
    assert single_partition == multi_partition and list(single_partition) == list(
        ALPHABETS
    )
    assert all(200 < len(content) <= 250 for content in single_partition.values())
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(examples, max_languages=2)
