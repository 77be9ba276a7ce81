from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import execution, near_duplicates
from martwright.llm.bottom_k import PADDING, SimilarityConfig
from martwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WHITESPACE_DELIMITED_WORD,
    ascii_lower,
    documents,
    replace_random_words,
    collect_by_doc_id,
    prose,
)
from tests.support import to_multiset


def group_by_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    """Group texts into connected components using exact all-pairs Jaccard similarity."""
    tokenized = [WHITESPACE_DELIMITED_WORD.findall(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and components[a] != components[b]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), component, component == n)
        for n, component in enumerate(components)
    ]


def numbers(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, size):
    originals = [
        prose(seed, n_words)
        for seed, n_words in enumerate([12, 40, 100, 130, 400, 3000])
    ]
    variants = [
        replace_random_words(text, n, len(text.split()) * n // (40 * size))
        for text in originals
        for n in range(9)
    ]
    chain = [numbers(1000 + 15 * step, 1200 + 15 * step) for step in range(12)]
    # Pairs at and just below the threshold, sharing 80 or 79 of 100 shingles and 800 or 799 of 1,000.
    boundary_cases = [
        numbers(start, start + n + size - 1)
        for start, shingle_counts in {
            2000: (100, 80),
            3000: (100, 79),
            4000: (1000, 800),
            6000: (1000, 799),
        }.items()
        for n in shingle_counts
    ]
    texts = [
        *variants[::-1],
        *chain,
        *boundary_cases,
        originals[1].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(9, 150_000),
    ]
    assert collect_by_doc_id(
        group_near_duplicates(documents(spark, texts), SimilarityConfig(size))
    ) == group_by_brute_force(texts, size)


def test_preserves_edges_across_tiles_of_large_group(spark, monkeypatch):
    monkeypatch.setattr(execution, "_MAX_BROADCAST_KEYS", 0)
    # Variants of one template are too dissimilar to match each other, but each matches its own lightly edited copy.
    variants = [replace_random_words(numbers(0, 200), seed, 9) for seed in range(40)]
    masked_variants = [
        " ".join("blank" if word.startswith("edit") else word for word in t.split())
        for t in variants
    ]
    texts = [
        *masked_variants,
        *(
            replace_random_words(text, 100 + n, 1)
            for n, text in enumerate(masked_variants)
        ),
    ]
    expected = group_by_brute_force(texts, 2)
    assert 20 < sum(kept for *_, kept in expected) <= 40
    assert (
        collect_by_doc_id(
            group_near_duplicates(
                documents(spark, texts), SimilarityConfig(2), block_nodes=3
            )
        )
        == expected
    )


def test_large_duplicate_cluster_uses_small_tiles_and_scales_linearly(
    spark, monkeypatch
):
    original, tile_sizes = prose(1, 150), []
    texts = [
        *[original] * 500,
        *(replace_random_words(original, seed, 1 + seed % 4) for seed in range(1500)),
        prose(2, 150),
    ]

    def spy_likely_partners(
        tiles_df, *args, original_fn=near_duplicates.likely_partners
    ):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_fn(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "likely_partners", spy_likely_partners)
    groups_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(2), block_nodes=32
    )
    assert to_multiset(groups_df.select("component_id", "kept")) == {
        (0, True): 1,
        (0, False): 1999,
        (2000, True): 1,
    }
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 10 * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (prose(seed, 50) for seed in range(4))
    rows = [(None, a), (7, a), (7, a), (7, b), (None, c), (None, c), (3, d)]
    rows += [(1, None), (1, None), (2, ""), (None, None)]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = docs_df.withColumns(
        {
            name: lit("mine")
            for name in ("kept", "row_key", "node", "component_id", "a.b")
        }
    )
    groups_df = group_near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    assert to_multiset(groups_df.filter("NOT kept").drop("kept")) == to_multiset(
        [(None, 7), (7, 7), (None, None), (1, 1)]
    )
    expected = [(7, a), (7, b), (None, c), (3, d), (1, None), (2, ""), (None, None)]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [(*row, *["mine"] * 5) for row in expected]
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_union_sketches_estimate_similarity_and_retain_pairs_at_threshold():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()

    def estimate_similarities(n_union: int, n_exclusive: int) -> np.ndarray:
        hashes = rng.integers(PADDING, size=(2000, n_union))
        sketches = [
            np.sort(side)[:, :128]
            for side in (hashes[:, n_exclusive:], hashes[:, :-n_exclusive])
        ]
        padded = [
            np.pad(side, [(0, 0), (0, 128 - side.shape[1])], constant_values=PADDING)
            for side in sketches
        ]
        return config.estimates(*padded, np.full(2000, 2 * (n_union - n_exclusive)))

    assert estimate_similarities(1000, 100).all() and estimate_similarities(
        1000, 100
    ).mean() == pytest.approx(0.8, abs=0.005)
    assert not estimate_similarities(1000, 300).any()
    assert set(estimate_similarities(100, 10)) == {0.8} and set(
        estimate_similarities(100, 11)
    ) == {0}
