"""Encode a corpus to token ids, decode it, and incrementally update stored ids after text edits.

No shuffle is needed: the vocabulary is broadcast, and each task encodes its rows using the prefix tables in `bpe`.
"""

import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from martwright.llm.bpe import Vocabulary
from martwright.llm.execution import Columns, text_bytes, with_computed_columns
from martwright.sources.files import Folder

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_TOKENS = 1 << 20

# Words are deduplicated within each slice before encoding, so larger slices are more efficient.
ENCODING_SLICE_BYTES = 1 << 21


def load_vocabulary(
    spark: SparkSession, path: str | None = None, max_tokens: int = MAX_TOKENS
) -> Vocabulary:
    """Load a BPE rank file from any Spark-readable storage, by default from the local directory `$TOKENIZER_DIR`.

    Raises `ValueError` if the file has more than `max_tokens` tokens, to limit the broadcast size.
    """
    location = (
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).absolute().as_uri()
    )
    folder, _, filename = location.rpartition("/")
    lines = Folder(spark, folder or ".").read_text(filename).splitlines()
    if len(lines) > max_tokens:
        raise ValueError(f"{location} has more than {max_tokens} tokens.")
    return Vocabulary.from_lines(lines)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add `token_ids` (packed little-endian 32-bit integers, as training data loaders expect) and `n_tokens`.

    A null or empty text has no tokens. Text that looks like a special token is encoded as ordinary text. If
    `verify` is set, all ids are decoded and the job fails unless the result matches the input exactly.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: list[bytes]) -> Columns:
        ids = vocab_bc.value.encode(texts)
        if verify and vocab_bc.value.decode(ids).to_pylist() != texts:
            raise ValueError("Decoding the token ids does not give back the text.")
        return [pack_ids(ids)]

    return _with_token_count(
        with_computed_columns(
            docs, encode_batch, "token_ids binary", slice_bytes=ENCODING_SLICE_BYTES
        )
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null, truncated or out-of-vocabulary input yields null."""
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        lambda ids: [vocab_bc.value.decode(unpack_ids(ids))],
        "decoded binary",
        col("token_ids"),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the columns of both `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: list[bytes]) -> Columns:
        packed = pack_ids(vocab_bc.value.encode(texts))
        return packed, vocab_bc.value.decode(unpack_ids(packed))

    schema = "token_ids binary, decoded binary"
    return _with_token_count(
        with_computed_columns(
            docs, round_trip, schema, slice_bytes=ENCODING_SLICE_BYTES
        )
    )


def apply_edits(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Update `token_ids` and `n_tokens` for one edit per row, re-encoding only the words around the edit.

    The byte range [`edit_start`, `edit_end`) is replaced with `replacement`. The result matches a full re-encode of
    the edited text. A null start appends, a null end inserts, and offsets are clipped to the text bounds.
    Ids that cannot be decoded become null.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    def edit_batch(
        packed: list[bytes | None],
        starts: pa.Array,
        ends: pa.Array,
        replacements: pa.Array,
    ) -> Columns:
        ids = unpack_ids(packed)
        sizes = pc.binary_length(vocab_bc.value.decode(ids))
        starts = pc.min_element_wise(
            pc.max_element_wise(starts, 0, skip_nulls=False), sizes
        )
        ends = pc.min_element_wise(pc.max_element_wise(ends, starts), sizes)
        edits = zip(
            *(
                column.to_pylist()
                for column in (sizes, ids, starts, ends, replacements)
            ),
            strict=True,
        )
        edited_ids = [
            None if size is None else vocab_bc.value.splice(*splice_args)
            for size, *splice_args in edits
        ]
        return [pack_ids(pa.array(edited_ids, ids.type))]

    offset_columns = (col(name).cast("long") for name in ("edit_start", "edit_end"))
    inputs = col("token_ids"), *offset_columns, text_bytes("replacement")
    return _with_token_count(
        with_computed_columns(df, edit_batch, "token_ids binary", *inputs)
    )


def pack_ids(ids: pa.ListArray) -> list[bytes | None]:
    data = ids.values.to_numpy().astype("<u4").tobytes()
    offsets = (ids.offsets.to_numpy().astype(int) * 4).tolist()
    ranges = zip(ids.is_valid().to_pylist(), pairwise(offsets), strict=True)
    return [data[start:end] if valid else None for valid, (start, end) in ranges]


def unpack_ids(packed: Sequence[bytes | None]) -> pa.ListArray:
    """Invert `pack_ids`. Values that are null or not a multiple of four bytes long become null."""
    null_mask = [data is None or len(data) % 4 != 0 for data in packed]
    buffers = [
        b"" if is_null else data
        for data, is_null in zip(packed, null_mask, strict=True)
    ]
    offsets = pa.array(np.cumsum([0, *map(len, buffers)]) // 4, pa.int32())
    return pa.ListArray.from_arrays(
        offsets,
        np.frombuffer(b"".join(buffers), "<i4"),
        mask=pa.array(null_mask, pa.bool_()),
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", (octet_length("token_ids") / 4).cast("long"))
