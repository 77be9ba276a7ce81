"""Detect and remove benchmark contamination in a training corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, so matching ignores case and
punctuation. The benchmark's n-gram hashes are broadcast, each task looks up the n-grams of its own documents, and
every hash match is verified against the actual words. If one broadcast is enough, the corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.execution import (
    Columns,
    stored,
    text_bytes,
    temp_column_name,
    with_computed_columns,
)
from martwright.llm.words import ALPHANUMERIC, SPANS_TYPE, TokenizedTexts
from martwright.operators.joins import skew_join
from martwright.sources.scratch import release_materialized

WINDOW = 10
MAX_BROADCAST_TEXT_BYTES = 8 << 20

_FILTER_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Find benchmark n-grams in each text. An n-gram is `window` consecutive words of an item, or a whole shorter item.

    `benchmark` must have `item_id` and `text` columns. Adds the following columns:

    - `n_words`, `n_hit`: the total word count and the count within matched n-grams; `contaminated` is `n_hit > 0`.
    - `hit_spans`: the zero-based `first_word` and `n_words` of each maximal run of matched words.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.

    Null texts and texts without words never match, on either side. An item with a null id matches but is not listed,
    and rows with the same id count as one item. Each broadcast covers at most `max_text_bytes` of the benchmark plus
    its longest item, and is about six times that size. A larger benchmark takes multiple passes, with the same result.
    Each pass rescans the texts and materializes only its hits, which are joined back to the documents once.
    """
    *earlier_chunks, last_chunk = _split_benchmark(benchmark, max_text_bytes)
    partial_df = (
        _with_materialized_hits(docs, earlier_chunks, window)
        if earlier_chunks
        else docs.withColumns(_empty_hit_columns())
    )
    hits_df = _add_hits(partial_df, _broadcast_windows(last_chunk, window))
    return hits_df.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark n-gram, unchanged. Rows with null text are kept."""
    row = struct("*").alias("row")
    return (
        find_contamination(docs.select(row, "text"), benchmark, window)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Add the `find_contamination` columns and `clean_text`, the text without matched words and their trailing
    separators. `clean_text` is null for null text. Words that become adjacent after removal are not rescanned.
    """

    def remove_spans(texts: list[bytes], spans: pa.ListArray) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        return [words.without(words.covered_by_spans(spans))]

    hits_df = find_contamination(docs, benchmark, window)
    cleaned_df = with_computed_columns(
        hits_df, remove_spans, "clean_text binary", text_bytes(), col("hit_spans")
    )
    return cleaned_df.withColumn(
        "clean_text", when(col("text").isNotNull(), col("clean_text").cast("string"))
    )


class _WindowIndex:
    """Index of benchmark n-grams sorted by hash. Keeps the normalized text to rule out hash collisions."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        starts, lengths, hashes = words.shingles(window)
        order = np.argsort(hashes)
        self._spelled, offsets = words.spelled
        self._item_ids = item_ids
        self._lengths = np.unique(lengths).tolist()
        self._hashes = hashes[order]
        self._entries = np.stack(
            [words.owners[starts], offsets[starts], offsets[starts + lengths]], 1
        )[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[hashes >> 64 - _FILTER_BITS] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, frozenset[str | None]]]:
        """Yield the start position, length and item ids of each indexed n-gram found in `words`."""
        items_by_phrase: dict[bytes, frozenset[str | None]] = {}
        for length in self._lengths:
            starts, hashes = words.windows(length)
            is_candidate = self._filter[hashes >> 64 - _FILTER_BITS]
            lows, highs = (
                np.searchsorted(self._hashes, hashes[is_candidate], side)
                for side in ("left", "right")
            )
            starts, lows, highs = (
                values[lows < highs] for values in (starts[is_candidate], lows, highs)
            )
            phrases = words.phrases(starts, starts + length)
            for start, low, high, phrase in zip(
                starts.tolist(), lows, highs, phrases, strict=True
            ):
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = self._items_with(
                        phrase, self._entries[low:high].tolist()
                    )
                if items_by_phrase[phrase]:
                    yield start, length, items_by_phrase[phrase]

    def _items_with(
        self, phrase: bytes, entries: list[list[int]]
    ) -> frozenset[str | None]:
        return frozenset(
            self._item_ids[item]
            for item, start, end in entries
            if self._spelled[start:end] == phrase
        )


def _split_benchmark(benchmark: DataFrame, max_text_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into chunks, checking that each fits in one broadcast."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    item_size = octet_length("text") + octet_length(text_bytes("item_id")) + 1
    n_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_chunk_size = chunk_sizes.agg(F.max("size")).first()[0] or 0
        if max_chunk_size <= max_text_bytes:
            return [items.filter(chunk_id == i) for i in range(n_chunks)]
        n_chunks = ceil(1.25 * n_chunks * max_chunk_size / max_text_bytes)


def _broadcast_windows(chunk: DataFrame, window: int) -> Broadcast[_WindowIndex]:
    return chunk.sparkSession.sparkContext.broadcast(
        _WindowIndex(*chunk.toArrow().to_pydict().values(), window)
    )


def _empty_hit_columns() -> dict[str, Column]:
    return {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }


def _with_materialized_hits(
    docs: DataFrame, chunks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add the unmerged `hit_spans` and `item_ids` for the given chunks. Duplicate texts share one materialized row."""
    digest = unhex(sha2(text_bytes(), 256))
    chunk_hits = []
    for chunk in chunks:
        broadcast_index = _broadcast_windows(chunk, window)
        hits_df = _add_hits(
            docs.select("text").withColumns(_empty_hit_columns()), broadcast_index
        ).filter("n_hit > 0")
        chunk_hits.append(
            stored(
                hits_df.select(digest.alias("digest"), *_empty_hit_columns()).distinct()
            )
        )
        broadcast_index.destroy()
    combined_hits = struct(
        *(flatten(collect_list(name)).alias(name) for name in _empty_hit_columns())
    )
    hits_by_digest = stored(
        reduce(DataFrame.union, chunk_hits)
        .groupBy("digest")
        .agg(combined_hits.alias("hits"))
    )
    release_materialized(*chunk_hits)

    join_key = temp_column_name()
    hits_col = temp_column_name()
    joined_df = skew_join(
        docs.withColumn(join_key, digest),
        hits_by_digest.toDF(join_key, hits_col),
        join_key,
        "left",
    )
    filled_columns = {
        name: coalesce(col(hits_col)[name], default)
        for name, default in _empty_hit_columns().items()
    }
    return joined_df.withColumns(filled_columns).drop(join_key, hits_col)


def _add_hits(docs: DataFrame, broadcast_index: Broadcast[_WindowIndex]) -> DataFrame:
    """Merge the hits from one n-gram index into `hit_spans` and `item_ids`."""

    def scan_batch(
        texts: list[bytes], spans: pa.ListArray, item_ids: pa.ListArray
    ) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        hit_mask = words.covered_by_spans(spans)
        id_sets_by_doc = [{frozenset(ids)} for ids in item_ids.to_pylist()]
        for start, length, matched_ids in broadcast_index.value.occurrences(words):
            hit_mask[start : start + length] = True
            id_sets_by_doc[words.owners[start]].add(matched_ids)
        merged_ids = [
            sorted(frozenset.union(*id_sets) - {None}) for id_sets in id_sets_by_doc
        ]
        return words.counts, words.totals(hit_mask), words.spans(hit_mask), merged_ids

    schema = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    return with_computed_columns(
        docs, scan_batch, schema, text_bytes(), col("hit_spans"), col("item_ids")
    )
