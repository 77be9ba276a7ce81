"""Language-agnostic text metrics: character classes, word lengths and repetition."""

import string
from collections.abc import Sequence

import numpy as np

from martwright.llm.words import WHITESPACE_DELIMITED_LOWER, TokenizedTexts, run_starts

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 3

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": SYMBOLS,
    "pause": b".,;:",
    "exclamation": b"!?",
    "other_sign": b"\"'()+-/=@[\\]^_`{}~",
    "white_space": string.whitespace.encode(),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}


def count_bytes(texts: Sequence[bytes]) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    return np.array(byte_counts, np.int64).reshape(len(texts), 256)


def sum_byte_counts(byte_counts: np.ndarray, byte_values: bytes) -> np.ndarray:
    return byte_counts[:, list(byte_values)].sum(axis=1)


def count_duplicate_lines(texts: Sequence[bytes]) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def count_repeated_words(
    words: TokenizedTexts, ngram_size: int = REPEAT_WINDOW
) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text, including first occurrences."""
    starts, hashes = words.windows(ngram_size)
    keys = hashes + words.owners[starts].astype(np.uint64)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    repeat_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    return words.totals(
        words.covered(
            starts[order[np.concatenate([repeat_indices, repeat_indices + 1])]],
            ngram_size,
        )
    )


def extract_text_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Return document-level features keyed by name. All features are 0 for an empty text."""
    words = TokenizedTexts(texts, WHITESPACE_DELIMITED_LOWER)
    byte_counts = count_bytes(texts)
    n_continuation_bytes = sum_byte_counts(byte_counts, CONTINUATION_BYTES)
    n_chars = np.maximum(byte_counts.sum(axis=1) - n_continuation_bytes, 1)
    n_words = np.maximum(words.counts, 1)
    n_lines = sum_byte_counts(byte_counts, b"\n") + 1
    n_distinct_words, top_word_counts = _word_frequencies(words)
    equals_previous = np.ones(len(words), bool)
    equals_previous[run_starts(words.hashes, words.owners)] = False
    return {
        "n_words": words.counts,
        "words_per_line": words.counts / n_lines,
        "mean_word_length": (words.totals(words.lengths) - n_continuation_bytes)
        / n_words,
        "single_byte_word_share": words.totals(words.lengths == 1) / n_words,
        "short_word_share": words.totals((words.lengths > 1) & (words.lengths <= 3))
        / n_words,
        "long_word_share": words.totals(words.lengths > 15) / n_words,
        "distinct_word_share": n_distinct_words / n_words,
        "top_word_share": top_word_counts / n_words,
        "stutter_share": words.totals(equals_previous) / n_words,
        "repeated_word_share": count_repeated_words(words) / n_words,
        "duplicate_line_share": count_duplicate_lines(texts) / n_lines,
        **{
            f"{name}_share": sum_byte_counts(byte_counts, byte_values) / n_chars
            for name, byte_values in _CHARACTER_CLASSES.items()
        },
    }


def _word_frequencies(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct words and the count of the most frequent word in each text."""
    keys = np.sort(words.owners << 40 | (words.hashes >> 24).astype(np.int64))
    group_starts = run_starts(keys)
    text_indices = keys[group_starts] >> 40
    top_word_counts = np.zeros(len(words.texts), np.int64)
    np.maximum.at(
        top_word_counts, text_indices, np.diff(group_starts, append=len(keys))
    )
    return np.bincount(text_indices, minlength=len(words.texts)), top_word_counts
