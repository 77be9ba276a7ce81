"""Attribute token counts to fields or sections so that they sum to the model's actual input length.

Encoding each section separately gives wrong counts because tokens can cross section boundaries. Instead, the full
text is encoded once, token spans are joined to section spans, and each crossing token is assigned to one section.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from martwright.llm.bpe import Vocabulary
from martwright.llm.execution import (
    Columns,
    build_struct_lists,
    text_bytes,
    valid_text,
    with_computed_columns,
)
from martwright.llm.tokenization import ENCODING_SLICE_BYTES
from martwright.llm.words import run_starts, expand_ranges

SECTIONS_TYPE = "array<struct<name: string, n_chars: long>>"
BoundaryRule = Literal["first", "last", "largest"]

_RESULT_SCHEMA = (
    "n_tokens long, n_crossing long, n_unattributed long,"
    "section_tokens array<struct<name: string, first_char: long, n_chars: long, n_tokens: long>>"
)


def line_sections() -> Column:
    """Return one section named `line` for each line of `text`, including its line break."""
    lines = regexp_extract_all(valid_text(), lit(r"[^\n]*\n|[^\n]+"), 0)
    return transform(lines, lambda line: _section_struct(lit("line"), line))


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into `text` with `separator` and record their layout in `sections`. Nulls count as empty."""
    values = [valid_text(name) for name in fields]
    gap = _section_struct(lit(None).cast("string"), lit(separator))
    layout = [
        part
        for name, value in zip(fields, values, strict=True)
        for part in (gap, _section_struct(lit(name), value))
    ]
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*layout[1:])}
    )


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    rule: BoundaryRule = "largest",
) -> DataFrame:
    """Count tokens per text and per section, without a shuffle.

    `sections` lists the `name` and `n_chars` of consecutive parts of the text. Unnamed parts are gaps, null or
    negative lengths count as 0, and sections are clipped to the end of the text. A token spans every character it
    contains at least one byte of. `rule` assigns a token that overlaps several sections to the `first`, the `last`,
    or the one with the `largest` character overlap (ties go to the earlier section). Adds these columns:

    - `n_tokens` and `n_crossing`: the total token count and the number that overlap more than one section.
    - `section_tokens`: `name`, zero-based `first_char`, `n_chars` and `n_tokens` for each section.
    - `n_unattributed`: the number of tokens outside all sections. This plus the section counts equals `n_tokens`.

    A null or empty text has no tokens, and null `sections` is treated as an empty list.
    """
    if rule not in ("first", "last", "largest"):
        raise ValueError(f"Unknown rule for tokens on a border: {rule}")
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def attribute_batch(texts: list[bytes], layouts: pa.ListArray) -> Columns:
        ids = vocab_bc.value.encode(texts)
        # Character and token offsets are global to the batch, so one interval join covers all texts.
        chars_before = np.cumsum(
            np.frombuffer(b"\x80" + b"".join(texts), np.uint8) & 0xC0 != 0x80,
            dtype=np.int32,
        )
        byte_bounds = np.concatenate(
            [[0], np.cumsum(vocab_bc.value.lengths[ids.values.to_numpy()])]
        )
        token_spans = (
            chars_before[byte_bounds[:-1] + 1] - 1,
            chars_before[byte_bounds[1:]],
        )
        text_bounds = chars_before[np.cumsum([0, *map(len, texts)])]

        text_indices, names, starts, ends = _compute_section_spans(layouts, text_bounds)
        counts, crossing = _allocate_tokens(*token_spans, starts, ends, rule)
        n_tokens = ids.value_lengths().to_numpy()
        n_attributed, n_crossing = (
            np.bincount(text_indices, n, len(texts)).astype(np.int64)
            for n in (counts, crossing)
        )
        span_fields = {
            "first_char": starts - text_bounds[text_indices],
            "n_chars": ends - starts,
        }
        section_tokens = build_struct_lists(
            text_indices, len(texts), name=names, **span_fields, n_tokens=counts
        )
        return n_tokens, n_crossing, n_tokens - n_attributed, section_tokens

    inputs = text_bytes(valid_text()), sections.cast(SECTIONS_TYPE)
    return with_computed_columns(
        docs, attribute_batch, _RESULT_SCHEMA, *inputs, slice_bytes=ENCODING_SLICE_BYTES
    )


def _section_struct(name: Column, content: Column) -> Column:
    return struct(name.alias("name"), length(content).cast("long").alias("n_chars"))


def _compute_section_spans(
    layouts: pa.ListArray, text_bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return the text index, name, start offset and end offset of each named section."""
    names, lengths = layouts.flatten().flatten()
    n_parts = layouts.value_lengths().fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(len(layouts)), n_parts)
    offsets = np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy().clip(0, text_bounds[-1]))]
    )
    shift = (text_bounds[:-1] - offsets[np.cumsum(n_parts) - n_parts])[text_indices]
    starts, ends = (
        np.minimum(edges + shift, text_bounds[text_indices + 1])
        for edges in (offsets[:-1], offsets[1:])
    )
    is_named = names.is_valid().to_numpy(zero_copy_only=False)
    return (
        text_indices[is_named],
        names.filter(is_named),
        starts[is_named],
        ends[is_named],
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: BoundaryRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens assigned to each section and how many also overlap another. Both span lists must be sorted."""
    first_tokens = np.searchsorted(token_ends, starts.astype(np.int32), "right")
    n_overlapping = (
        np.searchsorted(token_starts, ends.astype(np.int32)) - first_tokens
    ) * (ends > starts)
    tokens = expand_ranges(first_tokens, n_overlapping)
    duplicate_indices = np.flatnonzero(tokens[1:] == tokens[:-1])
    crossing_indices = np.union1d(duplicate_indices, duplicate_indices + 1)
    tokens = tokens[crossing_indices]
    candidates = np.searchsorted(np.cumsum(n_overlapping), crossing_indices, "right")

    overlaps = np.minimum(token_ends[tokens], ends[candidates]) - np.maximum(
        token_starts[tokens], starts[candidates]
    )
    precedence = {"first": candidates, "last": -candidates, "largest": -overlaps}[rule]
    assigned_sections = candidates[np.lexsort((precedence, tokens))][run_starts(tokens)]
    n_crossing = np.bincount(assigned_sections, minlength=len(starts))
    return (
        n_overlapping - np.bincount(candidates, minlength=len(starts)) + n_crossing,
        n_crossing,
    )
