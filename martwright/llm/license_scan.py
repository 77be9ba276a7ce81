"""Detect license names and notices using a positional inverted index of their rarest words.

Each template is indexed by its words with the lowest document frequency, along with their offsets. Each occurrence of
an indexed word in a document votes for a template start position. Candidates with enough votes are then verified:
they must contain the template's key phrases and most of its words, in order.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from martwright.llm.execution import Columns, sum_count_vectors, with_computed_columns
from martwright.llm.license_templates import TEMPLATES, Template
from martwright.llm.words import ALPHANUMERIC, TokenizedTexts, expand_ranges

RARE_WORDS_PER_TEMPLATE = 8
MIN_COVERAGE = 0.75

_MATCHES_TYPE = "array<struct<first_word: long, n_words: long, template: int, label: string, coverage: double>>"


class LicenseIndex:
    """Inverted index of each template's highest-IDF words. Its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: np.ndarray,
        rare_words: int = RARE_WORDS_PER_TEMPLATE,
    ):
        """Build the index. `idf` has one weight per template word, concatenated in template order."""
        words = _tokenize_words([template.text for template in templates])
        if not words.counts.all():
            raise ValueError("Every licence template needs at least one word.")
        self.templates = tuple(templates)
        self._hashes, self._weights = (
            np.split(values, words.bounds[1:-1]) for values in (words.hashes, idf)
        )
        self._key_phrases = [
            _spelled(template.key_phrases or [template.text]) for template in templates
        ]

        rare_indices = np.lexsort((-idf, words.owners))[
            expand_ranges(words.bounds[:-1], words.counts.clip(max=rare_words))
        ]
        rare_indices = rare_indices[np.argsort(words.hashes[rare_indices])]
        self._posted_words = words.hashes[rare_indices]
        self._posted_templates = words.owners[rare_indices]
        self._posted_offsets = rare_indices - words.bounds[self._posted_templates]

        # Notices may have a few inserted or deleted words, such as an owner's name, and may lack some rare words.
        is_notice = np.array(
            [bool(template.key_phrases) for template in templates], bool
        )
        n_postings = words.counts.clip(max=rare_words)
        self._slack = np.where(is_notice, words.counts // 4, 0)
        self._votes_needed = np.where(is_notice, (n_postings + 1) // 2, n_postings)

    def matches(self, words: TokenizedTexts, min_coverage: float) -> list[list[tuple]]:
        """Return the verified matches for each text, sorted by position."""
        matches_by_doc = [[] for _ in words.texts]
        next_allowed_start = {}
        for template_id, doc_idx, start in self._likely_places(words):
            if start < next_allowed_start.get((template_id, doc_idx), start):
                continue
            first, end, coverage = self._verify(words, template_id, doc_idx, start)
            if coverage and coverage >= min_coverage:
                label = self.templates[template_id].label
                matches_by_doc[doc_idx].append(
                    (
                        first - int(words.bounds[doc_idx]),
                        end - first,
                        template_id,
                        label,
                        coverage,
                    )
                )
                if self._slack[template_id]:
                    next_allowed_start[template_id, doc_idx] = (
                        end - self._slack[template_id]
                    )
        return [sorted(doc_matches) for doc_matches in matches_by_doc]

    def _likely_places(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Yield [template id, document index, start position] for each candidate with enough votes, in sorted order."""
        hits = np.flatnonzero(_is_known_hash(words.hashes, self._posted_words))
        lows, highs = (
            np.searchsorted(self._posted_words, words.hashes[hits], side)
            for side in ("left", "right")
        )
        postings, hits = expand_ranges(lows, highs - lows), np.repeat(
            hits, highs - lows
        )
        votes = np.stack(
            [
                self._posted_templates[postings],
                words.owners[hits],
                hits - self._posted_offsets[postings],
            ]
        )
        votes = votes[:, np.lexsort(votes[::-1])]
        last_vote_idx = np.arange(len(hits)) + self._votes_needed[votes[0]] - 1
        deltas = votes[:, last_vote_idx.clip(max=len(hits) - 1)] - votes
        has_enough_votes = (
            (last_vote_idx < len(hits))
            & ~deltas[:2].any(axis=0)
            & (deltas[2] <= self._slack[votes[0]])
        )
        yield from np.unique(votes[:, has_enough_votes], axis=1).T.tolist()

    def _verify(
        self, words: TokenizedTexts, template_id: int, doc_idx: int, start: int
    ) -> tuple[int, int, float]:
        """Return the matched word range near `start` and its IDF-weighted coverage (0 if a key phrase is missing)."""
        template = self._hashes[template_id]
        weights = self._weights[template_id]
        tolerance = self._slack[template_id]
        first, end = np.clip(
            [start - tolerance, start + len(template) + 2 * tolerance],
            *words.bounds[doc_idx : doc_idx + 2],
        )
        region = b" " + words.phrases([first], [end])[0]
        if not all(phrase in region for phrase in self._key_phrases[template_id]):
            return start, start, 0.0
        matcher = SequenceMatcher(
            None, template.tolist(), words.hashes[first:end].tolist(), autojunk=False
        )
        *blocks, _ = matcher.get_matching_blocks()
        matched_weight = weights[
            [
                offset
                for block in blocks
                for offset in range(block.a, block.a + block.size)
            ]
        ].sum()
        return (
            int(first + blocks[0].b),
            int(first + blocks[-1].b + blocks[-1].size),
            float(matched_weight / weights.sum()),
        )


def build_license_index(
    corpus: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    rare_words: int = RARE_WORDS_PER_TEMPLATE,
) -> LicenseIndex:
    """Index the templates using document frequencies from all of `corpus`. IDF ties go to the earlier word."""
    vocabulary, word_ids = np.unique(
        _tokenize_words([template.text for template in templates]).hashes,
        return_inverse=True,
    )

    def count_doc_frequencies(texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        in_vocab = _is_known_hash(words.hashes, vocabulary)
        doc_word_pairs = np.unique(
            words.owners[in_vocab] << 32
            | np.searchsorted(vocabulary, words.hashes[in_vocab])
        )
        return np.append(
            np.bincount(doc_word_pairs & 0xFFFFFFFF, minlength=len(vocabulary)),
            len(texts),
        )

    counts = sum_count_vectors(corpus, count_doc_frequencies, len(vocabulary) + 1)
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return LicenseIndex(templates, idf[word_ids], rare_words)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Search each text for the indexed templates, without a shuffle, and add the following columns:

    - `n_words`: the word count, where a word is a run of digits, letters and non-ASCII characters.
    - `license_matches`: all matches by position, with zero-based `first_word`, `n_words`, the `template` index, its
      `label` and `coverage`, the fraction of its IDF weight matched. Templates at the same position are all listed.
    - `license_labels`, distinct and sorted, and `score`, the highest coverage.

    Texts with no match, including null and empty texts, get empty lists and a score of 0.
    """

    def scan_batch(texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        return words.counts, index.matches(words, min_coverage)

    summary_columns = {
        "license_labels": sort_array(array_distinct("license_matches.label")),
        "score": coalesce(array_max("license_matches.coverage"), lit(0.0)),
    }
    return with_computed_columns(
        docs, scan_batch, f"n_words long, license_matches {_MATCHES_TYPE}"
    ).withColumns(summary_columns)


def _tokenize_words(texts: Sequence[str]) -> TokenizedTexts:
    return TokenizedTexts([text.encode() for text in texts], ALPHANUMERIC)


def _spelled(phrases: Sequence[str]) -> list[bytes]:
    words = _tokenize_words(phrases)
    return [
        b" " + phrase for phrase in words.phrases(words.bounds[:-1], words.bounds[1:])
    ]


def _is_known_hash(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in a small set. A prefix lookup table cheaply rejects most non-members."""
    prefix_filter = np.zeros(1 << 16, bool)
    prefix_filter[known_hashes >> 48] = True
    mask = prefix_filter[hashes >> 48]
    mask[mask] = np.isin(hashes[mask], known_hashes)
    return mask
