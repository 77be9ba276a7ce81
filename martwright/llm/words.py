"""Vectorized word tokenization. Words are stored as offsets into one buffer to avoid a Python object per word."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.execution import build_struct_lists

SPACE = 0x20
SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"

_WHITESPACE = b" \t\n\x0b\x0c\r"
_ASCII_NON_ALPHANUMERIC = bytes(code for code in range(0x80) if not chr(code).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def build_translation_table(separators: bytes, *, fold_case: bool) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


WHITESPACE_DELIMITED = build_translation_table(_WHITESPACE, fold_case=False)
WHITESPACE_DELIMITED_LOWER = build_translation_table(_WHITESPACE, fold_case=True)
# These two tables treat all non-ASCII characters as word characters.
ALPHANUMERIC = build_translation_table(_ASCII_NON_ALPHANUMERIC, fold_case=True)
ALPHABETIC = build_translation_table(
    _ASCII_NON_ALPHANUMERIC + b"0123456789", fold_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ (values >> 31)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class TokenizedTexts:
    """A batch of texts split into words. Word indices are global: text `i` covers `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.texts = texts
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        self._buffer = b" ".join([b"", *texts, b" " * 7]).translate(translation_table)
        self._in_word = np.frombuffer(self._buffer, np.uint8) != SPACE
        edges = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self._starts = edges[::2].copy()
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.lengths = edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=(1,))
        starts, lengths = self._starts, self.lengths
        seeds = lengths.astype(np.uint64) * np.uint64(_GOLDEN)
        hashes = mix64(
            seeds ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        spans = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self._buffer[pos : pos + n]) for pos, n in spans],
            np.uint64,
        )
        return hashes

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash every sequence of `size` consecutive words, including those that cross text boundaries."""
        return (
            mix64(_rolling_hashes(self.hashes, size))
            if len(self) >= size
            else np.empty(0, np.uint64)
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each sliding window of `size` words within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window."""
        starts = self.window_starts(size)
        return starts, self.run_hashes(size)[starts]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's start index, length and hash. A text with 1 to `size - 1` words yields one shingle."""
        starts, hashes = self.windows(size)
        parts = [(starts, np.full(len(starts), size), hashes)]
        for length in np.unique(
            self.counts[(self.counts > 0) & (self.counts < size)]
        ).tolist():
            starts = self.bounds[:-1][self.counts == length]
            lengths = np.full(len(starts), length)
            text_hashes = _rolling_hashes(
                self.hashes[expand_ranges(starts, lengths)], length
            )[::length]
            parts.append((starts, lengths, mix64(text_hashes)))
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    @cached_property
    def spelled(self) -> tuple[bytes, np.ndarray]:
        """A buffer of normalized words, each followed by one space, and their start offsets plus the end offset."""
        keep_mask = self._in_word[1:] | self._in_word[:-1]
        offsets = np.concatenate([[0], np.cumsum(self.lengths + 1)])
        return np.frombuffer(self._buffer, np.uint8)[1:][keep_mask].tobytes(), offsets

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the normalized text of each word range [start, end), with one space after every word."""
        normalized, offsets = self.spelled
        return [
            normalized[a:b]
            for a, b in zip(
                offsets[starts].tolist(), offsets[ends].tolist(), strict=True
            )
        ]

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share a code only if they are equal."""
        normalized, offsets = self.spelled
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def covered(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given ranges."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + lengths, minlength=size)
            )[:-1]
            > 0
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(word_values)])[self.bounds])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by `mask`, with zero-based indices within the text."""
        starts, ends = self._runs(mask)
        text_indices = self.owners[starts]
        return build_struct_lists(
            text_indices,
            len(self.texts),
            first_word=starts - self.bounds[text_indices],
            n_words=ends - starts,
        )

    def covered_by_spans(self, spans: pa.ListArray) -> np.ndarray:
        """Convert per-text spans back to a word mask. This is the inverse of `spans`."""
        first_words, lengths = (field.to_numpy() for field in spans.flatten().flatten())
        return self.covered(
            np.repeat(self.bounds[:-1], spans.value_lengths().to_numpy()) + first_words,
            lengths,
        )

    def without(self, mask: np.ndarray) -> list[bytes]:
        """Return the original texts with the words selected by `mask` and their trailing separators removed."""
        starts, ends = self._runs(mask)
        text_indices = self.owners[starts]
        cut_starts = self._starts[starts] - self._text_starts[text_indices]
        cut_ends = (
            np.append(self._starts, len(self._buffer))[ends]
            - self._text_starts[text_indices]
        )
        segments = [[] for _ in self.texts]
        cursors = [0] * len(self.texts)
        for text_index, start, end in zip(
            text_indices.tolist(), cut_starts.tolist(), cut_ends.tolist(), strict=True
        ):
            segments[text_index].append(
                self.texts[text_index][cursors[text_index] : start]
            )
            cursors[text_index] = end
        return [
            b"".join([*parts, text[pos:]])
            for text, parts, pos in zip(self.texts, segments, cursors, strict=True)
        ]

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = run_starts(mask, self.owners)
        ends = np.append(starts, len(self))[1:]
        return starts[mask[starts]], ends[mask[starts]]


def _rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of `size` hashes, using recursive doubling."""
    if size == 1:
        return hashes
    if size % 2:
        return (
            _rolling_hashes(hashes, size - 1)[:-1] * np.uint64(_GOLDEN)
            + hashes[size - 1 :]
        )
    half = size // 2
    half_hashes = _rolling_hashes(hashes, half)
    return (
        half_hashes[:-half] * np.uint64(pow(_GOLDEN, half, 1 << 64))
        + half_hashes[half:]
    )
