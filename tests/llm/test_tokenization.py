import os
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.bpe import SPLIT_PATTERN, PrefixTable, Vocabulary
from martwright.llm.tokenization import (
    apply_edits,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from martwright.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose

FRAGMENTS = [*"aelst1'.- \n\t\x1c\x85\xa0 　é語«", "the", "'ll", "  ", "\U0001f600"]
TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(
    st.lists(TEXT | st.text(st.characters(max_codepoint=0x7FF)) | st.text(), max_size=4)
)
@settings(max_examples=1000, deadline=None)
def test_encoding_matches_reference_encoder_and_round_trips(
    vocabulary, merging_encoder, texts
):
    ids = vocabulary.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [merging_encoder.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_reference_for_all_assigned_unicode_characters(
    vocabulary, merging_encoder
):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # After a letter or digit, 's is one token. After punctuation or a symbol, the apostrophe joins that character.
    texts = [f"{char}'s" for char in assigned_chars]
    ids = vocabulary.encode([text.encode() for text in texts]).to_pylist()
    mismatches = [
        text
        for text, actual_ids in zip(texts, ids, strict=True)
        if actual_ids != merging_encoder.encode_ordinary(text)
    ]
    assert len(mismatches) == 0


@given(st.lists(st.binary(max_size=30), max_size=3))
@settings(deadline=None)
def test_arbitrary_bytes_round_trip(vocabulary, texts):
    assert vocabulary.decode(vocabulary.encode(texts)).to_pylist() == texts


def test_alternate_rank_file_matches_reference_encoder(spark):
    vocabulary = load_vocabulary(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    reference_encoder = tiktoken.Encoding(
        "multi",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 500, "абвгдежзиклмнопрс"),
        " " * 99 + "." * 99,
    ]
    assert vocabulary.encode([t.encode() for t in texts]).to_pylist() == [
        reference_encoder.encode_ordinary(t) for t in texts
    ]


@given(st.lists(st.text("aeht", max_size=9), max_size=6))
@settings(deadline=None)
def test_append_preserves_encoding_of_every_prefix(vocabulary, merging_encoder, parts):
    table = PrefixTable(vocabulary)
    word = "".join(parts)
    for part in parts:
        table.append(part.encode())
    assert all(
        table.ids(n) == merging_encoder.encode_ordinary(word[:n])
        for n in range(len(word) + 1)
    )


@pytest.mark.parametrize(
    ("start", "end"), [(0, 0), (3000, 3007), (9990, 9995), (9999, 10_000)]
)
def test_edit_in_long_word_recomputes_only_nearby_positions(
    vocabulary, merging_encoder, start, end
):
    word = "".join(filter(str.isalpha, prose(1, 3000)))[:10_000]
    table = PrefixTable(vocabulary, word.encode())
    assert table.replace(start, end, b"thethe") <= 3 * vocabulary.longest
    assert table.ids() == merging_encoder.encode_ordinary(
        f"{word[:start]}thethe{word[end:]}"
    )


@given(TEXT, TEXT, TEXT, TEXT)
@settings(max_examples=500, deadline=None)
def test_splice_matches_encoding_of_edited_text(
    vocabulary, merging_encoder, prefix, old, new, suffix
):
    start = len(prefix.encode())
    ids = merging_encoder.encode_ordinary(prefix + old + suffix)
    spliced = vocabulary.splice(ids, start, start + len(old.encode()), new.encode())
    assert spliced == merging_encoder.encode_ordinary(prefix + new + suffix)


def test_rejects_invalid_bpe_vocabulary(spark):
    byte_ranks = {bytes([code]): code for code in range(256)}
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="Token 256"):
        Vocabulary({**byte_ranks, b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="more than 9 tokens"):
        load_vocabulary(spark, max_tokens=9)
    assert Vocabulary({**byte_ranks, b"ab": 300}).decode(
        pa.array([[300], [299]])
    ).to_pylist() == [b"ab", None]


def test_encodes_and_decodes_documents(spark, vocabulary, merging_encoder):
    texts = [*EDGE_CASE_TEXTS, prose(1, 5000)]
    result_df = decode_ids(
        encode_texts(documents(spark, texts), vocabulary), vocabulary
    )
    expected = [
        (merging_encoder.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert collect_by_doc_id(result_df, "n_tokens", "token_ids", "decoded") == [
        (len(ids), pack_token_ids(ids), data) for ids, data in expected
    ]


def test_verify_raises_on_lossy_encoding(spark):
    # This vocabulary is intentionally invalid: two bytes share a token ID.
    lossy_vocabulary = Vocabulary(
        {**{bytes([code]): code for code in range(256)}, b"a": ord("b")}
    )
    with pytest.raises(Exception, match="does not give back the text"):
        encode_texts(documents(spark, ["a b"]), lossy_vocabulary, verify=True).collect()


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids = [
        pack_token_ids([64]),
        None,
        b"abc",
        pack_token_ids([64, 2**31]),
        pack_token_ids([999_999]),
        b"",
    ]
    encoded_df = literal_table(spark, enumerate(ids), "doc_id long, token_ids binary")
    assert [
        row.decoded for row in collect_by_doc_id(decode_ids(encoded_df, vocabulary))
    ] == [b"a", None, None, None, None, b""]


def test_apply_edits_updates_stored_token_ids(spark, vocabulary, merging_encoder):
    ids = pack_token_ids(merging_encoder.encode_ordinary("the quick fox"))
    edits = {
        "the quickest fox": (9, None, "est"),
        "the quick foxes": (None, None, "es"),
        "thefox": (3, 10, None),
        "new": (-5, 99, "new"),
    }
    rows = [*((ids, *edit) for edit in edits.values()), (None, 0, 0, "a")]
    schema = "doc_id long, token_ids binary, edit_start int, edit_end int, replacement string"
    result_df = apply_edits(
        literal_table(spark, [(n, *row) for n, row in enumerate(rows)], schema),
        vocabulary,
    )
    expected = [pack_token_ids(merging_encoder.encode_ordinary(text)) for text in edits]
    assert [row.token_ids for row in collect_by_doc_id(result_df)] == [*expected, None]
