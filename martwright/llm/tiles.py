"""Pairwise node comparison that splits groups of any size into bounded tiles, each processed by one task.

A group is the set of nodes that share a `pivot`. Pairs exist only inside a task, as array indices. Tasks emit one row
per node with a candidate match and, after verification, one link per merged component (the `family` column).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.bottom_k import PADDING, SimilarityConfig
from martwright.llm.execution import Columns, slice_by_sizes, map_batches, stored
from martwright.llm.words import expand_ranges
from martwright.operators.joins import skew_join

# A node with this many shingles counts as two toward block capacity, so blocks of long texts hold fewer nodes.
_SHINGLES_PER_SLOT = 4096
_NODES_PER_BATCH = 4096
_PAIRS_PER_BATCH = 1024


def required_block_count(block_nodes: int, capacity: Column | None = None) -> Column:
    """Return the number of blocks needed for a group's members, or for `capacity` if given."""
    return ceil(
        (_required_capacity() if capacity is None else capacity)
        / (block_nodes * _SHINGLES_PER_SLOT)
    )


def _required_capacity() -> Column:
    return F.sum(col("n_shingles") + _SHINGLES_PER_SLOT)


def _block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("pivot", "node"), n_blocks_col)


def build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a group, replicating the pivot to every tile to connect them."""
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(col("node") == col("pivot"), all_blocks).otherwise(
        array(_block("n_blocks"))
    )
    block_assignments = members.withColumn("block", explode(blocks))
    return block_assignments.withColumns(
        {"tile": array("pivot", "block"), "family": col("node")}
    )


def build_cross_component_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles that pair each block of nodes outside the pivot's component with every block of the group."""
    components = members.groupBy("pivot", "family").agg(
        _required_capacity().alias("room"), expr("bool_or(node = pivot) AS central")
    )
    block_counts = components.groupBy("pivot").agg(
        max_by("family", "central").alias("pivot_family"),
        required_block_count(block_nodes, expr("sum(IF(central, room, 0))")).alias(
            "n_inside"
        ),
        required_block_count(block_nodes, expr("sum(IF(central, 0, room))")).alias(
            "n_outside"
        ),
    )
    in_pivot_component = col("family") == col("pivot_family")
    # Blocks outside the pivot's component are numbered from 0 up, and blocks inside it from -1 down.
    node_block = when(in_pivot_component, -1 - _block("n_inside")).otherwise(
        _block("n_outside")
    )
    paired_blocks = sequence(
        when(in_pivot_component, 0).otherwise(-col("n_inside")), col("n_outside") - 1
    )
    block_pairs = skew_join(
        members, block_counts.filter("n_outside > 0"), "pivot"
    ).withColumn("other", explode(paired_blocks))
    return block_pairs.withColumn(
        "tile",
        array("pivot", least(node_block, "other"), greatest(node_block, "other")),
    )


def likely_partners(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with a sketch-based candidate match in their tile. `partners` lists earlier matches, best first."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_sizes(
                batch["members"].value_lengths().to_numpy(), _NODES_PER_BATCH
            ):
                yield _estimate_tiles(batch[chunk], similarity)

    members = sort_array(collect_list(struct("node", "family", "n_shingles", "sketch")))
    members_by_tile = tiles.groupBy("tile").agg(members.alias("members"))
    return stored(
        map_batches(
            members_by_tile,
            find_candidates,
            "tile array<long>, node long, family long, partners array<long>",
        )
    )


def _estimate_tiles(tiles: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    *numeric_cols, sketch_lists = tiles["members"].flatten().flatten()
    nodes, components, set_sizes = (column.to_numpy() for column in numeric_cols)
    sketches = np.full((len(nodes), similarity.sketch_size), PADDING)
    sketches[np.arange(similarity.sketch_size) < set_sizes[:, None]] = (
        sketch_lists.flatten().to_numpy()
    )

    tile_sizes = tiles["members"].value_lengths().to_numpy().astype(np.int64)
    tile_indices = np.repeat(np.arange(len(tiles)), tile_sizes)
    tile_starts = np.repeat(np.cumsum(tile_sizes) - tile_sizes, tile_sizes)
    n_preceding = np.arange(len(nodes)) - tile_starts
    left, right = np.repeat(np.arange(len(nodes)), n_preceding), expand_ranges(
        tile_starts, n_preceding
    )
    is_candidate = (components[left] != components[right]) & similarity.sizes_fit(
        set_sizes[left], set_sizes[right]
    )
    left, right = left[is_candidate], right[is_candidate]

    estimates = np.zeros(len(left))
    for offset in range(0, len(left), _PAIRS_PER_BATCH):
        a = left[offset : offset + _PAIRS_PER_BATCH]
        b = right[offset : offset + _PAIRS_PER_BATCH]
        estimates[offset : offset + _PAIRS_PER_BATCH] = similarity.estimates(
            sketches[a], sketches[b], set_sizes[a] + set_sizes[b]
        )
    order = np.lexsort((-estimates, left))
    left, right = (side[order[estimates[order] > 0]] for side in (left, right))
    candidate_indices = np.union1d(left, right)
    offsets = np.append(np.searchsorted(left, candidate_indices), len(left)).astype(
        np.int32
    )
    candidate_lists = pa.ListArray.from_arrays(offsets, nodes[right])
    return (
        tiles["tile"].take(tile_indices[candidate_indices]),
        nodes[candidate_indices],
        components[candidate_indices],
        candidate_lists,
    )


def verify_candidate_links(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates on their full `shingle_sets`, and return just enough links to merge matching components."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            links = [
                link
                for tile in batch["members"]
                for link in _find_spanning_links(tile.values, similarity)
            ]
            yield [src for src, _ in links], [dst for _, dst in links]

    members = collect_list(struct("node", "family", "partners", "shingles")).alias(
        "members"
    )
    members_by_tile = (
        skew_join(candidates, shingle_sets, "node")
        .groupBy("tile")
        .agg(members)
        .select("members")
    )
    return stored(map_batches(members_by_tile, verify_batches, "one long, other long"))


def _find_spanning_links(
    members: pa.StructArray, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Verify a tile's pairs, skipping those already connected, and link each component to the smallest reachable one."""
    nodes, components, candidate_lists, serialized_sets = (
        field.to_pylist() for field in members.flatten()
    )
    shingle_sets = {
        node: np.frombuffer(shingles, np.int64)
        for node, shingles in zip(nodes, serialized_sets, strict=True)
    }
    roots = dict(zip(nodes, components, strict=True))
    for node, candidates in zip(nodes, candidate_lists, strict=True):
        for candidate in candidates:
            if roots[node] != roots[candidate] and similarity.linked(
                shingle_sets[node], shingle_sets[candidate]
            ):
                new_root, old_root = sorted((roots[node], roots[candidate]))
                roots = {
                    member: new_root if root == old_root else root
                    for member, root in roots.items()
                }
    return list(
        {
            (component, roots[node])
            for node, component in zip(nodes, components)
            if component != roots[node]
        }
    )
