"""Quality rules: fixed thresholds on length and repetition, plus a test of similarity to a trusted corpus.

The test models the trusted and raw corpora as multinomials over hashed unigrams and bigrams, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023). Instead of resampling by the likelihood
ratio, it applies a threshold to the length-normalized log ratio, so results are deterministic.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.execution import Columns, sum_count_vectors, with_computed_columns
from martwright.llm.text_measures import (
    CONTINUATION_BYTES,
    SYMBOLS,
    count_bytes,
    sum_byte_counts,
    count_duplicate_lines,
    count_repeated_words,
)
from martwright.llm.words import WHITESPACE_DELIMITED, TokenizedTexts

BUCKETS = 1 << 16
NGRAM_SIZES = (1, 2)
PRIOR_COUNT = 32.0
MIN_LOG_RATIO = -0.06
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    buckets: int = BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in `trusted` to its probability in `raw`.

    Both DataFrames are counted in full. A bucket's trusted count is divided by the count expected from its raw
    frequency, with `prior_count` added to both for smoothing. Rare buckets get values near 0, unseen ones exactly 0.
    """

    def count_ngrams(texts: list[bytes]) -> np.ndarray:
        return np.bincount(
            _hash_ngrams(TokenizedTexts(texts, WHITESPACE_DELIMITED), buckets)[1],
            minlength=buckets,
        )

    trusted_counts, raw_counts = (
        sum_count_vectors(docs, count_ngrams, buckets) for docs in (trusted, raw)
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and pass/fail flags without a shuffle. Text is split on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words, and of code points in them.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in trigrams that occur more than once in the text.
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams.
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated.
    - `kept`: not failed, and `log_ratio` at least `min_log_ratio`. A value equal to a threshold passes.

    A null or empty text gets 0 for all metrics and fails. The default threshold is slightly below 0, because good
    text that is absent from the trusted corpus is slightly more likely under the raw corpus, which includes it.
    """

    def compute_metrics(texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, WHITESPACE_DELIMITED)
        byte_counts = count_bytes(texts)
        text_indices, ngram_buckets = _hash_ngrams(words, len(log_ratios))
        n_ngrams = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        return (
            words.counts,
            words.totals(words.lengths)
            - sum_byte_counts(byte_counts, CONTINUATION_BYTES),
            sum_byte_counts(byte_counts, SYMBOLS),
            count_duplicate_lines(texts),
            count_repeated_words(words),
            np.bincount(text_indices, log_ratios[ngram_buckets], len(texts)) / n_ngrams,
        )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
    }
    return with_computed_columns(docs, compute_metrics, _METRICS_SCHEMA).withColumns(
        flag_cols
    )


def _hash_ngrams(words: TokenizedTexts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each n-gram."""
    starts, hashes = map(
        np.concatenate, zip(*(words.windows(size) for size in NGRAM_SIZES), strict=True)
    )
    return words.owners[starts], ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.int64
    )
