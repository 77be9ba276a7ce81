"""Shingle sets and their bottom-k sketches: the k smallest values of a single hash function.

The k smallest values across two sketches are a uniform sample of the union of their sets. The fraction of those
values present in both sketches estimates the Jaccard similarity (Broder, "On the Resemblance and Containment
of Documents", 1997).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from martwright.llm.words import WHITESPACE_DELIMITED_LOWER, TokenizedTexts, run_starts

# Sentinel used to pad the sketches of small sets. No shingle hashes to this value.
PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`.

    Sketches are only used to prune candidate pairs. The false negative rate is at most `miss_probability` at the
    threshold, far lower for more similar pairs, and zero if the union fits in a sketch. Shingles are identified
    by 63-bit hashes, with a collision probability of 1 in 50 billion for two texts of 10,000 words.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.percent <= 100
            and 1 <= self.sketch_size <= 1024
        ):
            raise ValueError(
                f"{self} needs a word per shingle, 1 to 100 percent and a sketch of 1 to 1024 values."
            )
        if self.tolerance == self.sketch_size:
            raise ValueError(
                f"{self} needs a larger sketch: linked texts might share none of its values."
            )

    @cached_property
    def tolerance(self) -> int:
        """Maximum number of unshared values allowed in a full union sketch, computed as a binomial quantile."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return size - next(
            n
            for n, probability in enumerate(cdf)
            if probability > self.miss_probability
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct 63-bit shingle hashes in ascending order; the first k form its sketch."""
        words = TokenizedTexts(texts, WHITESPACE_DELIMITED_LOWER)
        starts, _, hashes = words.shingles(self.shingle_words)
        order = np.argsort(starts, kind="stable")
        hashes_by_text = np.split(
            (hashes[order] % PADDING).view(np.int64),
            np.searchsorted(starts[order], words.bounds[1:-1]),
        )
        return [values[run_starts(values)] for values in map(np.sort, hashes_by_text)]

    def sizes_fit(self, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )

    def estimates(
        self, left: np.ndarray, right: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of padded sketches, returning 0 where a match is ruled out."""
        merged = np.sort(np.hstack([left, right]), axis=1, kind="stable")
        is_valid = merged[:, 1:] != PADDING
        is_duplicate = (merged[:, 1:] == merged[:, :-1]) & is_valid
        ranks = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int16)
        n_sampled = np.minimum(ranks[:, -1], self.sketch_size)
        n_shared = (is_duplicate & (ranks <= self.sketch_size)).sum(axis=1)
        max_unshared = np.minimum(
            self.tolerance, total_sizes * (100 - self.percent) // (100 + self.percent)
        )
        return np.where(n_sampled - n_shared <= max_unshared, n_shared / n_sampled, 0)

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * n_shared >= self.percent * (len(merged) - n_shared)
