import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martwright.llm.execution import slice_by_bytes
from martwright.llm.words import ALPHANUMERIC, WHITESPACE_DELIMITED, TokenizedTexts
from tests.llm.corpora import (
    ALPHANUMERIC_WORD,
    EDGE_CASE_TEXTS,
    WHITESPACE_DELIMITED_WORD,
    ascii_lower,
)

TEXTS = st.lists(st.text("abAé \n\t.1\0", max_size=30), max_size=5)


def tokenize_texts(
    texts: list[str], rule: bytes = WHITESPACE_DELIMITED
) -> TokenizedTexts:
    return TokenizedTexts([text.encode() for text in texts], rule)


@given(TEXTS)
@example(EDGE_CASE_TEXTS[1:])
@settings(deadline=None)
def test_tokenization_matches_reference_regex(texts):
    reference_tokenizers = {
        WHITESPACE_DELIMITED: WHITESPACE_DELIMITED_WORD.findall,
        ALPHANUMERIC: lambda text: ALPHANUMERIC_WORD.findall(ascii_lower(text)),
    }
    for rule, tokenize in reference_tokenizers.items():
        words = tokenize_texts(texts, rule)
        expected = [
            "".join(f"{word} " for word in tokenize(text)).encode() for text in texts
        ]
        assert words.phrases(words.bounds[:-1], words.bounds[1:]) == expected


@given(TEXTS, st.integers(1, 7))
@example([" ".join("a" * n + suffix for n in range(50) for suffix in "ab\0")], 1)
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    words = tokenize_texts(texts + texts[:1])
    starts, lengths, hashes = words.shingles(shingle_size)
    phrases = words.phrases(starts, starts + lengths)
    assert (
        len(set(phrases))
        == len(set(hashes))
        == len(set(zip(phrases, hashes, strict=True)))
    )
    assert len(phrases) == sum(
        max(count - shingle_size + 1, 1) for count in words.counts if count
    )


def test_spans_do_not_cross_text_boundaries():
    words = tokenize_texts(["a  b\nc d ", "", "e\tf g"])
    mask = np.array([0, 1, 0, 1, 1, 0, 0], bool)
    spans = words.spans(mask)
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == [[(1, 1), (3, 1)], [], [(0, 1)]]
    assert (words.covered_by_spans(spans) == mask).all()
    assert words.without(mask) == [b"a  c ", b"", b"f g"]


def test_slice_by_bytes_covers_all_values_without_splitting_oversized_ones():
    values = pa.array([b"ab", None, b"x" * 100, b"", b"abcdefgh", b"a"])
    batches = [
        values[batch_slice].to_pylist() for batch_slice in slice_by_bytes(values, 10)
    ]
    assert len(batches) > 2 and sum(batches, []) == values.to_pylist()
