"""Test the generic operators against brute-force results on skewed data (one key has about half the rows)."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import ceil

import pytest
from pyspark.sql.functions import col, desc

from martwright.operators.cleaning import (
    HeaderError,
    deduplicate_with_counts,
    normalize_column_names,
    find_duplicate_keys,
)
from martwright.operators.components import connected_components
from martwright.operators.differences import compare_row_frequencies
from martwright.operators.joins import as_of_join, skew_join
from martwright.operators.ordered import (
    exact_quantiles,
    with_running_totals,
    with_position,
    with_previous_row,
)
from martwright.operators.pairs import build_member_blocks
from martwright.operators.similarity import find_pairs_within_one_edit
from martwright.sources.tables import literal_table
from tests.support import to_multiset

_rng = random.Random(3)
ROWS = [
    (_rng.choice(["hot", "hot", "hot", "a", "b", None]), number, _rng.randint(-5, 20))
    for number in range(400)
]
ROWS.append(("alone", 400, 7))
GROUPS = {group: [row for row in ROWS if row[0] == group] for group, _, _ in ROWS}


@pytest.fixture(scope="module")
def rows(spark):
    """Return ROWS as a DataFrame, with partition coalescing disabled so that groups span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return literal_table(
        session, _rng.sample(ROWS, len(ROWS)), "team string, number int, amount int"
    )


def test_running_totals_accumulate_across_partitions(rows):
    expected = [
        (*row, running_total, sum(member[2] for member in members))
        for members in GROUPS.values()
        for row, running_total in zip(
            members, accumulate(member[2] for member in members), strict=True
        )
    ]
    assert to_multiset(
        with_running_totals(rows, ["number"], {"so_far": col("amount")}, by=["team"])
    ) == to_multiset(expected)


def test_positions_are_contiguous_across_partitions(rows):
    ranked = enumerate(sorted(ROWS, key=lambda row: (-row[2], row[1])), 1)
    assert to_multiset(with_position(rows, [desc("amount"), "number"])) == to_multiset(
        [(position, *row) for position, row in ranked]
    )


def test_positions_restart_per_group(rows):
    expected = [
        (position, *row)
        for members in GROUPS.values()
        for position, row in enumerate(members, 1)
    ]
    assert to_multiset(with_position(rows, ["number"], by=["team"])) == to_multiset(
        expected
    )


def test_previous_row_crosses_partitions_but_not_groups(rows):
    expected = [
        pair
        for members in GROUPS.values()
        for pair in pairwise([None, *[row[1] for row in members]])
    ]
    assert to_multiset(
        with_previous_row(rows, ["team"], ["number"]).select(
            "previous.number", "number"
        )
    ) == to_multiset(expected)


def test_quantiles_are_exact(rows):
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    amounts = {
        group: sorted(row[2] for row in members) for group, members in GROUPS.items()
    }
    expected = [
        (
            group,
            len(values),
            sum(values),
            *[values[ceil(q * len(values)) - 1] for q in quantiles.values()],
        )
        for group, values in amounts.items()
    ]
    assert to_multiset(
        exact_quantiles(rows, ["team"], "amount", quantiles)
    ) == to_multiset(expected)


def test_blocks_have_bounded_size_and_contain_each_member_once(rows):
    blocks = build_member_blocks(
        rows.dropna(), "team", "number", block_size=16
    ).collect()
    assert max(len(block.members) for block in blocks) <= 32
    actual = [
        (block.team, number, block.group_size)
        for block in blocks
        for number in block.members
    ]
    assert to_multiset(actual) == to_multiset(
        [(team, number, len(GROUPS[team])) for team, number, _ in ROWS if team]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(rows, how):
    totals = rows.filter("team IS DISTINCT FROM 'a'").groupBy("team").count()
    assert to_multiset(skew_join(rows, totals, "team", how)) == to_multiset(
        rows.join(totals, "team", how)
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(1, 130), 129)
    edges = [
        *pairwise(chain),
        *[(5000, leaf) for leaf in range(1000, 1200)],
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    expected = [
        *[(node, 1) for node in range(2, 130)],
        *[(node, 1000) for node in [*range(1001, 1200), 5000]],
    ]
    assert to_multiset(
        connected_components(literal_table(spark, edges, "a long, b long"))
    ) == to_multiset([*expected, (-1, -2)])


def test_finds_pairs_within_edit_distance_one(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        shorter, longer = sorted([a, b], key=len)
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    rng = random.Random(2)
    texts = list(
        enumerate("".join(rng.choices("aé😀", k=rng.randrange(6))) for _ in range(90))
    )
    pairs = find_pairs_within_one_edit(
        literal_table(spark, texts, "id int, text string"), "text"
    )
    expected = [
        (i, j, int(a != b))
        for (i, a), (j, b) in combinations(texts, 2)
        if is_within_one_edit(a, b)
    ]
    assert to_multiset(
        pairs.selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)", "distance")
    ) == to_multiset(expected)


def test_as_of_join_uses_latest_version_even_if_null(spark):
    days = [date(2024, 12, 20) + timedelta(days=offset) for offset in range(130)]
    versions = [
        (1, days[5], 10),
        (1, days[12], 11),
        (1, days[13], None),
        (1, days[80], 12),
        (2, days[43], 20),
    ]
    facts = [(key, day) for key in (1, 2, 3, None) for day in [*days, None]]

    def get_price_as_of(key, day):
        return [
            None,
            *[
                price
                for version_key, start, price in versions
                if version_key == key and day and start <= day
            ],
        ][-1]

    joined_df = as_of_join(
        literal_table(spark, facts, "key int, day date"),
        literal_table(spark, versions, "key int, start date, price int"),
        *("key", "day", "start"),
    )
    assert to_multiset(joined_df.drop("start")) == to_multiset(
        [(*fact, get_price_as_of(*fact)) for fact in facts]
    )


def test_column_names_are_normalized_unless_they_collide():
    assert normalize_column_names(["\ufeff Order_ID ", "STATUS\t"]) == [
        "order_id",
        "status",
    ]
    with pytest.raises(HeaderError, match="collide.*: a"):
        normalize_column_names(["A ", "a", "b"])


def test_duplicate_rows_use_null_safe_equality_on_all_columns(spark):
    df = literal_table(
        spark,
        [(1, "a"), (1, " a"), (2, "A"), (None, None), (None, None)],
        "id int, text string",
    )
    assert to_multiset(deduplicate_with_counts(df)) == to_multiset(
        [(1, "a", 1), (1, " a", 1), (2, "A", 1), (None, None, 2)]
    )
    assert to_multiset(find_duplicate_keys(df, "id")) == to_multiset([(1,)])
    diff_df = compare_row_frequencies(df, df.filter("id = 1")).filter(
        "left_copies != right_copies"
    )
    assert to_multiset(diff_df) == to_multiset([(2, "A", 1, 0), (None, None, 2, 0)])
