"""Near-duplicate detection with bottom-k MinHash sketches. Every reported link is verified exactly.

1. Texts with the same shingle set are deduplicated into a single *node*.
2. Each node is added to an inverted index under its rarest sketch values: one more than a linked node can be
   missing. Linked nodes therefore share a posting list, while very common values are not indexed.
3. Each posting list selects its most representative node as its *pivot*. Lists with the same pivot are merged into
   one *group*, since near-duplicates would otherwise be compared again in dozens of lists.
4. Groups are partitioned into *tiles* of bounded size. Within a tile, union sketches prune candidate pairs, and the
   rest are verified on their full shingle sets until no more components can be merged.
5. A group that spans several tiles gets a second pass, which compares only the nodes not yet connected to the pivot
   against all others. A large cluster of near-duplicates thus takes linear work without missing any links. The cost
   is still quadratic, though spread over all tasks, for a large group of unlinked nodes sharing their rarest values.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from martwright.llm.bottom_k import SimilarityConfig
from martwright.llm.execution import (
    Columns,
    join_to_keys,
    stored,
    text_bytes,
    temp_column_name,
    with_computed_columns,
)
from martwright.llm.tiles import (
    required_block_count,
    likely_partners,
    build_pivot_tiles,
    build_cross_component_tiles,
    verify_candidate_links,
)
from martwright.operators.components import connected_components
from martwright.operators.joins import skew_join
from martwright.sources.scratch import release_materialized

BLOCK_NODES = 128


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Only `doc_id` and `text` are read. Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than
    the shingle size yields one shingle. A null or blank text yields none and is never linked. `component_id` is the
    smallest `doc_id` in the connected component, and exactly one row per component, one with that id, is `kept`.
    Rows that share an id are evaluated on their own text, and rows with the same id and text are duplicates. Rows
    with a null id are linked as usual, but `component_id` is null only if the component has no non-null id.
    """
    return _classify_duplicates(
        docs, similarity or SimilarityConfig(), block_nodes
    ).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with all columns unchanged.

    Among rows with the same id and text, an arbitrary one is retained.
    """
    key_col = temp_column_name()
    retained_keys = (
        _classify_duplicates(docs, similarity or SimilarityConfig(), BLOCK_NODES)
        .filter("kept")
        .select(col("row_key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, _row_key())
        .join(retained_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _row_key() -> Column:
    """Return a 128-bit hash of id and text that identifies a row even if its id is null or not unique."""
    content = concat(text_bytes("doc_id"), lit(b"\0"), text_bytes())
    return unhex(substring(sha2(content, 256), 1, 32))


def _classify_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    texts = docs.select("doc_id", "text", _row_key().alias("row_key"))
    rows, nodes = _build_rows_and_nodes(texts, similarity)
    components = _find_components(texts, nodes, similarity, block_nodes)
    members = stored(_with_component(rows, components).drop("node"))
    release_materialized(rows)

    sort_key = struct(isnull("doc_id"), "doc_id", "row_key", "row")
    with_canonical_row = skew_join(
        members, members.groupBy("family").agg(F.min(sort_key).alias("first")), "family"
    )
    result_cols = {
        "component_id": col("first.doc_id"),
        "kept": col("row") == col("first.row"),
    }
    return with_canonical_row.withColumns(result_cols).select(
        "doc_id", "n_shingles", *result_cols, "row_key"
    )


def _build_rows_and_nodes(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each numbered `row` with its `node` (the first row with the same shingles), and each node's `sketch`."""

    def compute_sketches(batch: list[bytes]) -> Columns:
        shingle_sets = similarity.shingle_sets(batch)
        sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        return (
            [len(shingles) for shingles in shingle_sets],
            sketches,
            [sha256(shingles).digest()[:16] for shingles in shingle_sets],
        )

    sketched = with_computed_columns(
        texts, compute_sketches, "n_shingles long, sketch array<long>, set_key binary"
    ).drop("text")
    set_key = when(col("n_shingles") > 0, col("set_key")).otherwise(col("row_key"))
    sketched = stored(
        sketched.withColumns({"set_key": set_key, "row": monotonically_increasing_id()})
    )
    first_rows = sketched.groupBy("set_key").agg(F.min("row").alias("node"))
    rows = stored(
        skew_join(sketched.drop("sketch"), first_rows, "set_key").drop("set_key")
    )
    non_empty_rows = sketched.filter("n_shingles > 0").select(
        col("row").alias("node"), "row_key", "n_shingles", "sketch"
    )
    nodes = stored(non_empty_rows.join(first_rows, "node", "left_semi"))
    release_materialized(sketched)
    return rows, nodes


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component id of each `node` as `family`: the smallest node it is known to be connected to."""
    joined = skew_join(nodes, components, "node", "left")
    return joined.withColumn("family", coalesce("component", "node")).drop("component")


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the connected components of the near-duplicate graph."""
    groups = _build_candidate_groups(nodes, similarity)
    block_counts = groups.groupBy("pivot").agg(
        required_block_count(block_nodes).alias("n_blocks")
    )
    sized_groups = stored(skew_join(groups.drop("n_shingles"), block_counts, "pivot"))
    grouped_nodes = stored(join_to_keys(nodes, sized_groups, "node"))
    large_group_nodes = grouped_nodes.filter("n_blocks > 1").drop("n_blocks", "row_key")
    release_materialized(nodes, groups, sized_groups)

    candidates = likely_partners(build_pivot_tiles(grouped_nodes), similarity)
    shingle_sets = _compute_shingle_sets(
        texts,
        grouped_nodes,
        candidates.select("node").union(large_group_nodes.select("node")),
        similarity,
    )
    links = verify_candidate_links(candidates, shingle_sets, similarity)
    components = connected_components(links)
    release_materialized(candidates, links)

    if not large_group_nodes.isEmpty():
        members = stored(_with_component(large_group_nodes, components))
        candidates = likely_partners(
            build_cross_component_tiles(members, block_nodes), similarity
        )
        candidate_nodes = stored(candidates.select("node").distinct())
        links = verify_candidate_links(
            candidates, join_to_keys(shingle_sets, candidate_nodes, "node"), similarity
        )
        if not links.isEmpty():
            components = connected_components(components.union(links))
        release_materialized(members, candidates, candidate_nodes, links)
    release_materialized(grouped_nodes, shingle_sets)
    return components


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each `pivot` with every `node` in its posting lists, including itself.

    Uses prefix filtering: all sketches are sorted in the same order, rarest values first. Two sketches with enough
    overlap have their first shared value within a short prefix of both, so only that prefix is indexed (Chaudhuri
    et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
    """
    sketch_values = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    frequencies = stored(
        sketch_values.groupBy("value")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    set_size = col("n_shingles")
    sketch_length = least("n_shingles", lit(similarity.sketch_size))
    # How many values a linked node can be missing: from the set if both fit in a sketch, else from the union sketch.
    max_missing = when(
        100 * set_size <= similarity.percent * similarity.sketch_size,
        floor(set_size * (100 - similarity.percent) / 100),
    ).otherwise(
        least(
            floor(set_size * (100 - similarity.percent) / similarity.percent),
            lit(similarity.tolerance),
        )
    )
    # Rank by descending frequency so that values unique to a node count toward the prefix without being listed.
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), desc("value"))
    )
    postings = stored(
        skew_join(sketch_values, frequencies, "value")
        .withColumn("place", frequency_rank)
        .filter(col("place") >= sketch_length - max_missing)
        .select(
            "value",
            "node",
            "n_shingles",
            F.sum("frequency").over(Window.partitionBy("node")).alias("typical"),
        )
    )
    # Linked sets fall in the same or adjacent size buckets, so posting lists are split by bucket and each node is
    # also replicated to the next one up (`guest` = 1). This prunes most pairs that only share a value by chance.
    size_bucket = floor(log(101 / similarity.percent, "n_shingles"))
    entries = postings.withColumn("guest", explode(lit([0, 1]))).withColumn(
        "sizes", size_bucket + col("guest")
    )
    pivot = F.max(struct("typical", "node"))["node"].alias("pivot")
    has_candidates = (count("*") > 1) & (F.min("guest") == 0)
    posting_lists = (
        entries.groupBy("value", "sizes")
        .agg(pivot, has_candidates.alias("needed"))
        .filter("needed")
    )
    groups = stored(
        skew_join(entries, posting_lists, ["value", "sizes"])
        .select("pivot", "node", "n_shingles")
        .distinct()
    )
    release_materialized(frequencies, postings)
    return groups


def _compute_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    candidate_nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute full `shingles` for candidate nodes only, since the sets of all texts would exceed the corpus size."""
    keys = stored(
        nodes.select("node", "row_key")
        .dropDuplicates(["node"])
        .join(candidate_nodes, "node", "left_semi")
    )
    serialized = with_computed_columns(
        join_to_keys(texts.drop("doc_id"), keys, "row_key").dropDuplicates(["row_key"]),
        lambda batch: [
            [shingles.tobytes() for shingles in similarity.shingle_sets(batch)]
        ],
        "shingles binary",
    )
    shingle_sets = stored(serialized.select("node", "shingles"))
    release_materialized(keys)
    return shingle_sets
