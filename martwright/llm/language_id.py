"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language's sample is a Zstandard raw-content dictionary. Samples and texts are first normalized to lowercase
words, so that capitalization, numbers and markup, which occur in every language, do not drive the prediction.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)

from martwright.llm.execution import (
    Columns,
    text_bytes,
    valid_text,
    with_computed_columns,
)
from martwright.llm.labels import bottom_k_prefilter
from martwright.llm.words import ALPHABETIC, TokenizedTexts
from martwright.sources.tables import literal_table

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1000
EXCERPT_BYTES = 256
MAX_LANGUAGES = 256
MIN_MARGIN_BYTES = 3
MIN_MARGIN_SHARE = 0.02

# Compress long texts in chunks; otherwise a text's own history would soon outweigh the dictionary.
_CHUNK_BYTES = 4096
_COMPRESSION_LEVEL = 5


def fit_dictionaries(
    examples: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_bytes: int = EXCERPT_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` in `examples`, ordered by descending text count.

    A dictionary contains `excerpt_bytes` from the middle of at most `sample_documents` distinct texts, sampled by
    hash. Rows with a null language or no letters are ignored. Exceeding `max_languages` raises `ValueError`, so the
    three parameters bound the data collected to the driver and later broadcast.
    """
    text = valid_text()
    excerpt_start = greatest((length(text) - excerpt_bytes) / 2, lit(1)).cast("int")
    valid_df = examples.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        xxhash64(text).alias("draw"),
        text_bytes(substring(text, excerpt_start, excerpt_bytes)).alias("excerpt"),
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages.")

    sampled_df = (
        valid_df.join(
            broadcast(
                literal_table(
                    examples.sparkSession, lang_counts, "lang string, n_texts long"
                )
            ),
            "lang",
        )
        .filter(bottom_k_prefilter(col("draw"), col("n_texts"), sample_documents))
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .filter(col("place") <= sample_documents)
        .select("place", "lang", "excerpt")
    )
    excerpts = {
        lang: [] for lang, _ in sorted(lang_counts, key=lambda row: (-row[1], row[0]))
    }
    for _, lang, excerpt in sorted(sampled_df.collect()):
        excerpts[lang].append(bytes(excerpt))
    return {
        lang: b"".join(sample[:excerpt_bytes] for sample in _normalize_texts(samples))
        for lang, samples in excerpts.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin_bytes: int = MIN_MARGIN_BYTES,
    min_margin_share: float = MIN_MARGIN_SHARE,
) -> DataFrame:
    """Compress each text with every dictionary, without a shuffle, and add the following columns:

    - `lang_pred`: the language with the smallest compressed size. Ties are broken by the order of `dictionaries`.
    - `margin_bytes`: the gap to the second-best size. With one language, the baseline uses no dictionary.
    - `score`: the margin as a fraction of the second-best size, from 0 to 1.
    - `lang_accepted`: `lang_pred`, or `und` if the margin is below `min_margin_bytes` or `min_margin_share`.

    The result is `und` with margin and score 0 if the text is null or has no letters, or if `dictionaries` is empty.
    """
    broadcast_compressors = docs.sparkSession.sparkContext.broadcast(
        _Compressors(dictionaries)
    )
    languages = np.array([*dictionaries, UNDETERMINED], object)

    def predict_batch(texts: list[bytes], has_letter: pa.Array) -> Columns:
        sizes = broadcast_compressors.value.compressed_sizes(_normalize_texts(texts))
        can_predict = has_letter.to_numpy(zero_copy_only=False) & (len(languages) > 1)
        best_idx = sizes[:, : max(len(languages) - 1, 1)].argmin(axis=1)
        second_best_sizes = np.partition(sizes, 1, axis=1)[:, 1]
        margins = (
            second_best_sizes - sizes[np.arange(len(texts)), best_idx]
        ) * can_predict
        scores = margins / np.maximum(second_best_sizes, 1)
        is_confident = (
            can_predict & (margins >= min_margin_bytes) & (scores >= min_margin_share)
        )
        return (
            languages[np.where(can_predict, best_idx, -1)],
            scores,
            margins,
            languages[np.where(is_confident, best_idx, -1)],
        )

    schema = "lang_pred string, score double, margin_bytes long, lang_accepted string"
    return with_computed_columns(
        docs, predict_batch, schema, text_bytes(valid_text()), _has_letter()
    )


class _Compressors:
    """One compressor per dictionary, created lazily on each worker. Padded to at least two with empty dictionaries."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._contents = [*dictionaries.values(), b"", b""][: max(len(dictionaries), 2)]
        self._prepared: list[zstandard.ZstdCompressor] = []

    def compressed_sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
        self._prepared = self._prepared or [
            self._prepare(content) for content in self._contents
        ]
        chunked_texts = [
            [text[i : i + _CHUNK_BYTES] for i in range(0, len(text), _CHUNK_BYTES)]
            for text in texts
        ]
        sizes = [
            [
                sum(map(len, map(compressor.compress, chunks)))
                for chunks in chunked_texts
            ]
            for compressor in self._prepared
        ]
        return np.array(sizes, np.int64).T

    @staticmethod
    def _prepare(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _has_letter() -> Column:
    return valid_text().rlike(r"\p{L}")


def _normalize_texts(texts: Sequence[bytes]) -> list[bytes]:
    lowercased = (
        pc.utf8_lower(pa.array(texts, pa.large_string()))
        .cast(pa.large_binary())
        .to_pylist()
    )
    words = TokenizedTexts(lowercased, ALPHABETIC)
    return words.phrases(words.bounds[:-1], words.bounds[1:])
