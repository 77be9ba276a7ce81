"""Byte-level byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to itself. Of all the
tokens that end a prefix, exactly one is therefore compatible with the last token of the preceding bytes. A table
of this token for every prefix is filled from left to right. Appending bytes never changes existing entries, and
backtracking through the table gives the encoding of any prefix.
"""

import base64
import sys
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers

# The pre-tokenisation pattern the public byte-level rank files were trained with. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT = regex.compile(SPLIT_PATTERN)
_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
_CACHE_ENTRIES = 340_000
_CACHED_CHUNK_BYTES = 48

_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"))


class _BoundedCache(dict):
    """A memoisation cache that evicts all entries when it reaches its size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Vocabulary:
    """A BPE vocabulary of all 256 bytes and merges of two earlier tokens, with ranks as IDs and no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        for rank, token in enumerate(self.tokens):
            if token and len(token) > 1:
                self._halves[rank] = self._last_merge(token, rank)
        self.lengths = np.array([len(token or b"") for token in self.tokens])
        self.longest = int(self.lengths.max())
        self._too_new = _find_unsupported_characters()

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> "Vocabulary":
        """Parse a rank file with one Base64-encoded token and its rank per line."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, filter(str.strip, lines))
            }
        )

    def stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return True if no merge with a rank below `until` crosses the boundary between two tokens.

        The merges that formed the tokens are undone in reverse order. At each step, the two parts at the boundary
        must not form a token that takes priority over the merge just undone. Ties go to the leftmost merge.
        """
        tokens = self.tokens
        merge_pairs = self._halves
        get_rank = self.ranks.get
        while get_rank(tokens[left] + tokens[right], inf) >= until:
            if merge_pairs[right] and (right >= left or not merge_pairs[left]):
                until, right = right + 1, merge_pairs[right][0]
            elif merge_pairs[left]:
                until, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def extend_table(self, last_tokens: list[int], data: bytes) -> None:
        """Extend `last_tokens` in place with the last token of each remaining prefix of `data`."""
        is_compatible = self._fits
        n_tokens = len(self.tokens)
        n_computed = len(last_tokens)
        offset = max(n_computed - self.longest, 0)
        for end, (token, size) in self._token_finder.iter(
            data[offset:].decode("latin-1")
        ):
            if offset + end == n_computed and (
                size > n_computed
                or is_compatible[last_tokens[-size] * n_tokens + token]
            ):
                last_tokens.append(token)
                n_computed += 1

    def read_table(self, last_tokens: Sequence[int], end: int) -> list[int]:
        """Return the token IDs for the first `end` bytes."""
        ids, tokens = [], self.tokens
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token IDs. Invalid UTF-8 bytes are preserved and treated as symbols."""
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        cache = self._known_chunks
        packed = [
            (
                cache[chunk]
                if len(chunk) <= _CACHED_CHUNK_BYTES
                else self._encode_chunk(chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ]
        offsets, ids = _get_offsets_and_data(
            pa.array(packed, pa.large_binary()).take(chunks.indices)
        )
        list_offsets = offsets[np.searchsorted(boundaries, text_starts)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), np.frombuffer(ids, np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if the list is null or contains a null or unknown ID."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._token_array.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets, data = _get_offsets_and_data(tokens)
        list_offsets = np.concatenate(
            [[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        )
        is_invalid = ids.is_null().to_numpy(zero_copy_only=False)
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_invalid[np.searchsorted(list_offsets, unknown_indices, "right") - 1] = True
        buffers = [
            pa.array(~is_invalid).buffers()[1],
            pa.py_buffer(offsets[list_offsets]),
            data,
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)

    def splice(
        self, ids: Sequence[int], start: int, end: int, replacement: bytes
    ) -> list[int]:
        """Return the token IDs after replacing the byte range [start, end), re-encoding only the surrounding words."""
        original = b"".join(self.tokens[token] for token in ids)
        boundaries = np.flatnonzero(_find_safe_boundaries(original))
        # A boundary depends on the bytes on both sides, so the edit may invalidate any boundary it touches.
        span_start = boundaries[max(np.searchsorted(boundaries, start) - 1, 0)]
        span_end = boundaries[
            min(np.searchsorted(boundaries, end, "right"), len(boundaries) - 1)
        ]
        token_start, token_end = np.searchsorted(
            np.cumsum(self.lengths[list(ids)]), [span_start, span_end], "right"
        )
        span_ids = self.encode(
            [original[span_start:start] + replacement + original[end:span_end]]
        )[0].as_py()
        return [*ids[:token_start], *span_ids, *ids[token_end:]]

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker builds its own automaton and caches."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(Vocabulary, name)
        }

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            pair = self.ranks.get(token[:split_index]), self.ranks.get(
                token[split_index:]
            )
            parts_defined = None not in pair and all(
                self._halves[part] or len(self.tokens[part]) == 1 for part in pair
            )
            if parts_defined and self.stay_apart(*pair, until=rank):
                return pair
        raise ValueError(f"Token {rank} is not a merge of two earlier tokens.")

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return _SPLIT.findall(text)
        masked_text = "".join(
            "?" if character in self._too_new else character for character in text
        )
        return [
            text[match.start() : match.end()] for match in _SPLIT.finditer(masked_text)
        ]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("i")
        for match in self._split(chunk.decode(errors="surrogateescape")):
            piece = match.encode(errors="surrogateescape")
            last_tokens = []
            self.extend_table(last_tokens, piece)
            ids.fromlist(self.read_table(last_tokens, len(piece)))
        return ids.tobytes()

    @cached_property
    def _token_finder(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that yields the tokens ending at each byte, longest first."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _fits(self) -> _BoundedCache:
        return _BoundedCache(
            lambda pair: self.stay_apart(*divmod(pair, len(self.tokens)))
        )

    @cached_property
    def _known_chunks(self) -> _BoundedCache:
        return _BoundedCache(self._encode_chunk)

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())


class PrefixTable:
    """An unsplit piece of text and the last token of each of its prefixes, updated incrementally on every edit."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = bytearray()
        self.last_tokens = []
        self.append(data)

    def append(self, suffix: bytes) -> None:
        self.data += suffix
        self._vocabulary.extend_table(self.last_tokens, self.data)

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace a byte range and return the number of table entries recomputed.

        An entry depends only on preceding entries within the maximum token length. Once that many consecutive
        entries match the old table, the remaining entries can be reused.
        """
        tail = self.data[end:]
        old_entries = self.last_tokens[end:]
        max_token_len = self._vocabulary.longest
        del self.data[start:], self.last_tokens[start:]
        self.append(replacement)
        offset = 0
        while offset < len(tail) and (
            not offset
            or self.last_tokens[-max_token_len:]
            != old_entries[offset - max_token_len : offset]
        ):
            self.append(tail[offset : offset + max_token_len])
            offset += max_token_len
        n_computed = len(self.data) - start
        self.data += tail[offset:]
        self.last_tokens += old_entries[offset:]
        return n_computed

    def ids(self, n_bytes: int | None = None) -> list[int]:
        """Return the token IDs for the whole text, or for its first `n_bytes` bytes."""
        return self._vocabulary.read_table(
            self.last_tokens, len(self.data) if n_bytes is None else n_bytes
        )


def _find_unsupported_characters() -> frozenset[str]:
    """Return the characters that `regex` classifies as letters or digits but standard tokenisers treat as symbols.

    Token IDs must match between training and serving, so those tokenisers' older Unicode tables take precedence.
    """
    alphanumerics = "".join(
        regex.findall(_LETTERS_AND_DIGITS, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    strip_supported = tokenizers.normalizers.Replace(
        tokenizers.Regex(_LETTERS_AND_DIGITS), ""
    )
    return frozenset(strip_supported.normalize_str(alphanumerics))


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of offsets where a split pattern match ends regardless of context, plus both ends of the data.

    Boundaries fall before a space followed by non-whitespace, and between an ASCII letter and an ASCII non-letter.
    The resulting chunks repeat so often that few need to be split and encoded.
    """
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_letter = _IS_ASCII_LETTER[codes]
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (codes[1:] < 0x80)
    is_boundary[:-2] |= (codes[:-1] == 0x20) & ~_MAY_START_SPACE[codes[1:]]
    return is_boundary


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of an Arrow array, which must not be a slice of another array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return offsets, data[: offsets[-1]]
