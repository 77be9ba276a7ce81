"""Substring deduplication: find and remove every passage that occurs more than once in a corpus.

A single automaton of all repeated passages would not fit on one machine, and scanning the corpus with many smaller
ones would take quadratic time. Instead, documents are partitioned into shards of a few megabytes, and each shard gets
an automaton of only the passages that can occur in it.

1. Each window has an *anchor* (minimizer), its short n-gram with the smallest hash. Equal windows have equal anchors,
   and adjacent windows usually share one; together they form a span called a *stretch*. Anchors are counted.
2. Stretches with a repeated anchor are grouped by it, and their windows are compared word by word. A run of repeated
   windows is a confirmed *passage*. An anchor with hundreds of distinct stretches, as in boilerplate, is a hot key
   (flagged `crowded`): its windows are grouped individually instead, so that no group grows with the corpus.
3. The passages are joined back to their shards and compiled into Aho-Corasick automata, which scan all documents.

Hashes only select candidates for comparison. Removal is based on exact word matches.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.llm.execution import (
    Columns,
    map_batches,
    map_cogrouped_shards,
    slice_by_bytes,
    stored,
    text_bytes,
    temp_column_name,
)
from martwright.llm.words import (
    WHITESPACE_DELIMITED,
    SPANS_TYPE,
    TokenizedTexts,
    run_starts,
    expand_ranges,
)
from martwright.operators.joins import skew_join
from martwright.sources.scratch import release_materialized

WINDOW = 35
SHARD_BYTES = 1 << 21

# Stretches are bucketed by six bits of their hash. It takes about 300 distinct stretches to fill all 64 buckets.
_VARIANT_BITS = 6
_PASSAGES_PER_AUTOMATON = 8192
_GROUPS_PER_BATCH = 1024
_ROW_OVERHEAD_BYTES = 64
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, clean_text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs at another position, in the same text or another.

    Text is split on ASCII whitespace and compared without normalization. All occurrences are removed, so duplicate
    texts, including duplicate rows, lose all their words unless they are shorter than a window. Adds these columns:

    - `n_words`, `n_removed`, and `removed_spans` with the zero-based `first_word` and `n_words` of each maximal span.
    - `clean_text`: the text without the removed words and their trailing whitespace, otherwise unchanged.

    A null text has no words and a null `clean_text`. `doc_id` may be null or non-unique; it is only used to spread
    duplicates across shards. Each shard holds about `shard_bytes` of text, or more if a single document is longer.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    sharded_docs, shard_col = _assign_shards(docs, shard_bytes)
    texts = sharded_docs.select(
        col(shard_col).alias("shard"), text_bytes().alias("text")
    )

    anchors = _find_repeated_anchors(texts, window)
    stretches = _extract_candidate_spans(texts, anchors, window)
    passages = _confirmed_passages(stretches, window)
    stretch_keys = stretches.select("shard", xxhash64("words").alias("stretch"))
    passages_by_shard = skew_join(stretch_keys, passages, "stretch").select(
        "shard", "passage"
    )
    release_materialized(anchors)
    return _remove_occurrences(sharded_docs, passages_by_shard)


def _assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, str]:
    """Append a shard id column that is stable across passes, and return the DataFrame and the column name."""
    row_hash = xxhash64("doc_id", text_bytes())
    shard_col = temp_column_name()
    row_bytes = octet_length(text_bytes()).cast("long") + _ROW_OVERHEAD_BYTES
    bytes_by_hash = docs.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
    )
    total_bytes, max_duplicate_bytes = (
        bytes_by_hash.agg(F.sum("all"), F.max("repeats")).fillna(1).first()
    )
    n_shards = lit(ceil(total_bytes / shard_bytes))
    if max_duplicate_bytes <= shard_bytes:
        return docs.withColumn(shard_col, pmod(row_hash, n_shards)), shard_col
    # Rows with the same id and text would overflow a shard. Shard by row position, which is stable only if materialized.
    return (
        stored(
            docs.withColumn(
                shard_col, pmod(xxhash64(monotonically_increasing_id()), n_shards)
            )
        ),
        shard_col,
    )


def _find_anchor_spans(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and anchor hash of each stretch."""
    anchor_size = ceil(window / 3)
    hashes = words.run_hashes(anchor_size)
    starts = words.window_starts(window)
    # Pack the position into the low bits, so the minimum also gives its index and ties resolve to the leftmost.
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - anchor_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchor_positions = rolling_min[starts] & 0xFFFFFFFF
    first_windows = run_starts(anchor_positions)
    return (
        starts[first_windows],
        np.diff(first_windows, append=len(starts)),
        hashes[anchor_positions[first_windows]].view(np.int64),
    )


def _find_repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each `shard`'s anchors that occur more than once in the corpus, flagging hot keys as `crowded`."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                words = TokenizedTexts(
                    batch["text"][chunk].to_pylist(), WHITESPACE_DELIMITED
                )
                starts, n_windows, anchors = _find_anchor_spans(words, window)
                window_hashes = words.run_hashes(window)
                variants = (
                    window_hashes[starts] + window_hashes[starts + n_windows - 1]
                    >> 64 - _VARIANT_BITS
                )
                yield batch["shard"][chunk].take(
                    words.owners[starts]
                ), anchors, variants.astype(np.int32)

    occurrences = stored(
        map_batches(texts, extract_anchors, "shard long, anchor long, variant int")
    )
    has_all_variants = expr("bit_or(shiftleft(1L, variant)) = -1")
    anchor_counts = occurrences.groupBy("anchor").agg(
        count("*").alias("n"), has_all_variants.alias("crowded")
    )
    repeated_anchors = stored(
        skew_join(
            occurrences.drop("variant"),
            anchor_counts.filter("n > 1").drop("n"),
            "anchor",
        )
    )
    release_materialized(occurrences)
    return repeated_anchors


def _extract_candidate_spans(
    texts: DataFrame, anchors: DataFrame, window: int
) -> DataFrame:
    """Return each shard's distinct stretches around repeated anchors, with `words`, count `n` and grouping `key`."""

    def extract_from_shard(shard_docs: pa.Table, shard_anchors: pa.Table) -> Columns:
        repeated_anchors = shard_anchors["anchor"].combine_chunks()
        hot_anchors = repeated_anchors.filter(shard_anchors["crowded"].combine_chunks())
        counts = Counter()
        for chunk in slice_by_bytes(shard_docs["text"]):
            words = TokenizedTexts(
                shard_docs["text"][chunk].to_pylist(), WHITESPACE_DELIMITED
            )
            starts, n_windows, keys = _find_anchor_spans(words, window)
            is_repeated, is_hot = (
                pc.is_in(keys, value_set).to_numpy(zero_copy_only=False)
                for value_set in (repeated_anchors, hot_anchors)
            )
            is_unsplit = is_repeated & ~is_hot
            ends = starts + n_windows + window - 1
            counts.update(
                zip(
                    keys[is_unsplit].tolist(),
                    words.phrases(starts[is_unsplit], ends[is_unsplit]),
                    strict=True,
                )
            )
            window_starts = expand_ranges(starts[is_hot], n_windows[is_hot])
            window_keys = words.run_hashes(window)[window_starts].view(np.int64)
            counts.update(
                zip(
                    window_keys.tolist(),
                    words.phrases(window_starts, window_starts + window),
                    strict=True,
                )
            )
        shard_ids = shard_docs["shard"][:1].to_pylist() * len(counts)
        return (
            shard_ids,
            [key for key, _ in counts],
            [words for _, words in counts],
            list(counts.values()),
        )

    return stored(
        map_cogrouped_shards(
            texts,
            anchors,
            extract_from_shard,
            StructType.fromDDL("shard long, key long, words binary, n long"),
        )
    )


def _confirmed_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return each repeated `passage`, keyed by the hash of the `stretch` that contains it."""

    def confirm_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _GROUPS_PER_BATCH):
                groups = batch["members"][offset : offset + _GROUPS_PER_BATCH]
                members = list(
                    zip(
                        *(field.to_pylist() for field in groups.flatten().flatten()),
                        strict=True,
                    )
                )
                bounds = pairwise(
                    accumulate(groups.value_lengths().to_pylist(), initial=0)
                )
                repeated_runs = [
                    row
                    for start, end in bounds
                    for row in _find_repeated_runs(members[start:end], window)
                ]
                yield [stretch_hash for stretch_hash, _ in repeated_runs], [
                    passage for _, passage in repeated_runs
                ]

    stretch_counts = stretches.groupBy("key", "words").agg(F.sum("n").alias("n"))
    member = struct(xxhash64("words").alias("stretch"), "words", "n")
    groups = (
        stretch_counts.groupBy("key")
        .agg(collect_list(member).alias("members"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    return stored(
        map_batches(
            groups.select("members"), confirm_passages, "stretch long, passage binary"
        )
    )


def _find_repeated_runs(
    members: Sequence[tuple[int, bytes, int]], window: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each stretch's maximal runs of windows that occur more than once in the group."""
    if all(n > 1 for _, _, n in members):
        yield from ((stretch_hash, words) for stretch_hash, words, _ in members)
        return
    window_counts, window_bounds = Counter(), []
    for _, words, n in members:
        offsets = list(accumulate((len(word) + 1 for word in words.split()), initial=0))
        window_bounds.append(list(zip(offsets, offsets[window:])))
        window_counts.update(
            [words[start:end] for start, end in window_bounds[-1]] * min(n, 2)
        )
    for (stretch_hash, words, _), member_bounds in zip(
        members, window_bounds, strict=True
    ):
        for is_repeated, run in groupby(
            member_bounds,
            lambda bounds: window_counts[words[bounds[0] : bounds[1]]] > 1,
        ):
            if is_repeated:
                run = list(run)
                yield stretch_hash, words[run[0][0] : run[-1][1]]


def _remove_occurrences(sharded_docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Scan each shard's documents with automata built from its passages, and remove the matches."""
    # Rename columns by position so they can pass through Python regardless of their original names.
    input_cols = sharded_docs.columns[:-1]
    passthrough_cols = [f"column_{i}" for i in range(len(input_cols))]
    text_col = passthrough_cols[[name.lower() for name in input_cols].index("text")]
    sharded_docs = sharded_docs.toDF(*passthrough_cols, "shard")

    def remove_from_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> Columns:
        texts = shard_docs[text_col].cast(pa.binary()).fill_null(b"").to_pylist()
        words = TokenizedTexts(
            [*texts, *shard_passages["passage"].unique().to_pylist()],
            WHITESPACE_DELIMITED,
        )
        removal_mask = _mark_occurrences(words, len(texts))
        results = (
            words.counts,
            words.totals(removal_mask),
            words.spans(removal_mask),
            words.without(removal_mask),
        )
        return *(shard_docs[name] for name in passthrough_cols), *(
            result[: len(texts)] for result in results
        )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    temp_cols = {name: temp_column_name() for name in result_schema.names}
    schema = StructType([*sharded_docs.schema.fields[:-1], *result_schema])
    cleaned = map_cogrouped_shards(
        sharded_docs, passages, remove_from_shard, schema
    ).toDF(*input_cols, *temp_cols.values())
    renamed = cleaned.withColumns(
        {name: col(temp_col) for name, temp_col in temp_cols.items()}
    ).drop(*temp_cols.values())
    return renamed.withColumn(
        "clean_text", when(col("text").isNotNull(), col("clean_text").cast("string"))
    )


def _mark_occurrences(words: TokenizedTexts, n_documents: int) -> np.ndarray:
    """Return a mask of document words covered by a passage. Texts after the first `n_documents` are the passages."""
    # Encode each word as two characters from disjoint alphabets. This aligns matches to word boundaries, keeps long
    # words from deepening the trie, and avoids nodes with thousands of children, which the automaton scans linearly.
    codes = words.codes()
    encoded = (
        np.stack([1 + codes % 64, 0x10000 + codes // 64], axis=1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    texts = [encoded[start:end] for start, end in pairwise((2 * words.bounds).tolist())]
    mask = np.zeros(len(words), bool)
    for offset in range(n_documents, len(texts), _PASSAGES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in texts[offset : offset + _PASSAGES_PER_AUTOMATON]:
            automaton.add_word(passage)
        automaton.make_automaton()
        for first_word, text in zip(words.bounds.tolist(), texts[:n_documents]):
            for last_index, length in automaton.iter(text):
                end = first_word + (last_index + 1) // 2
                mask[end - length // 2 : end] = True
    return mask
