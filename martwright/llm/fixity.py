"""Audit the fixity of replicated WARC collections using Merkle trees.

The leaves of a replica's tree are its records. The levels above are ranges of record start offsets, spans of ranges,
archive files, shelves (hash buckets of files) and the root. A node's path depends only on names and offsets, so
independently built trees are comparable, and its digest covers its sorted children. Matching roots mean the replicas
are identical. Otherwise the audit traverses only the mismatched branches, down to the corrupted records.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.llm.execution import stored
from martwright.llm.warc import RECORD_FIELDS
from martwright.sources.files import Folder
from martwright.sources.scratch import release_materialized

# A node at depth n is keyed by the first n of these columns; the root has an empty key.
PATH_COLUMNS = ("shelf", "archive", "span", "range", "offset")

# These limit the fan-out: 1,024 spans per 4 GB file, and a few hundred files per shelf for each petabyte.
RANGE_BITS = 16
SPAN_BITS = 22
SHELVES = 4096

_MANIFEST_FILE = "replicas.json"


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees of several replicas, roots first. Each level has `replica`, a `PATH_COLUMNS` prefix and `digest`."""

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    @property
    def roots(self) -> DataFrame:
        return self.levels[0]


def build_trees(records: DataFrame, replicas: Sequence[str]) -> MerkleTrees:
    """Build and materialize a Merkle tree per replica from `replica`, `archive` and the `list_records` columns.

    Rows with an unlisted or null replica are ignored, as are extra columns. A null archive defaults to an empty name,
    a null offset to 0, and duplicate rows count once. An empty replica has no nodes, so all records count as missing.
    """
    replicas = tuple(dict.fromkeys(replicas))
    if not replicas:
        raise ValueError("An audit needs at least one replica.")
    filled_df = records.select("replica", "archive", *RECORD_FIELDS).fillna(
        {"archive": "", "offset": 0, "digest": ""}
    )
    bucket_columns = {
        "shelf": pmod(xxhash64("archive"), lit(SHELVES)),
        "span": shiftright("offset", SPAN_BITS),
        "range": shiftright("offset", RANGE_BITS),
    }
    levels = [
        stored(
            filled_df.filter(col("replica").isin(*replicas)).withColumns(bucket_columns)
        )
    ]
    for depth in reversed(range(len(PATH_COLUMNS))):
        # The JSON includes the level name and each child's key, so different nodes never have the same hash input.
        children = to_json(
            sort_array(collect_set(struct(PATH_COLUMNS[depth], "digest")))
        )
        parents = (
            levels[0]
            .groupBy("replica", *PATH_COLUMNS[:depth])
            .agg(sha2(children, 256).alias("digest"))
        )
        levels.insert(0, stored(parents))
    return MerkleTrees(replicas, tuple(levels))


def write_trees(trees: MerkleTrees, folder: str) -> None:
    """Write trees to a new folder, as a baseline for later audits or for comparison at another site.

    Each level is sorted by path so that traversal can skip the row groups of intact shelves. The manifest is
    written last, and a folder without one cannot be read.
    """
    for depth, level in enumerate(trees.levels):
        (level.orderBy(*PATH_COLUMNS[:depth]) if depth else level).write.parquet(
            f"{folder}/level-{depth}"
        )
    Folder(trees.roots.sparkSession, folder).create_text(
        _MANIFEST_FILE, json.dumps(trees.replicas)
    )


def read_trees(spark: SparkSession, folders: Sequence[str]) -> MerkleTrees:
    """Read trees saved by `write_trees` from one or more folders. Replica names must be unique across folders."""
    replicas = tuple(
        name
        for folder in folders
        for name in json.loads(Folder(spark, folder).read_text(_MANIFEST_FILE))
    )
    if not replicas or len(set(replicas)) < len(replicas):
        raise ValueError(
            f"An audit needs replicas with distinct names, not {replicas}."
        )
    levels = (
        spark.read.parquet(*(f"{folder}/level-{depth}" for folder in folders))
        for depth in range(len(PATH_COLUMNS) + 1)
    )
    return MerkleTrees(replicas, tuple(levels))


def find_mismatched_records(trees: MerkleTrees) -> DataFrame:
    """Return the leaves reached by traversing only the nodes that differ between replicas.

    The mismatched shelves (at most `SHELVES`) are collected and pushed down as a filter on all deeper levels.
    """
    nodes = trees.roots
    parents = []
    shelf_filter = lit(True)
    for depth, children in enumerate(trees.levels[1:]):
        path_cols = list(PATH_COLUMNS[:depth])
        is_mismatch = (count("*") < len(trees.replicas)) | (
            F.min("digest") != F.max("digest")
        )
        mismatches = stored(
            nodes.groupBy(*path_cols)
            .agg(is_mismatch.alias("differs"))
            .filter("differs")
        )
        release_materialized(*parents)
        if mismatches.isEmpty():
            return trees.levels[-1].filter(lit(False))
        if path_cols == ["shelf"]:
            shelf_filter = expr(
                f"shelf IN ({', '.join(str(row.shelf) for row in mismatches.collect())})"
            )
        children = children.filter(shelf_filter)
        nodes = (
            children.join(mismatches, path_cols, "left_semi") if path_cols else children
        )
        parents = [mismatches]
    return nodes.distinct()


def audit_fixity(trees: MerkleTrees, trusted: str | None = None) -> DataFrame:
    """Return one row per `replica`, `archive` and `offset` where a replica differs from the reference version.

    The reference comes from the `trusted` replica or, if none is given, from a strict majority. The `finding` is
    `altered`, `missing` or `unexpected`; if no version has a majority, as in a tie, it is `disputed` for every
    replica. `length`, `record_id` and `target_uri` describe the reference record if any, and `repair_from` names a
    replica that has it. Inserted or deleted bytes shift all later records in the file, so those are reported too,
    because an offset index would no longer find them. Identical or empty replicas produce no rows.
    """
    if trusted not in (None, *trees.replicas):
        raise ValueError(
            f"The trusted replica {trusted} is not among {trees.replicas}."
        )
    records = find_mismatched_records(trees)
    key_cols = ["archive", "offset"]
    expected_keys = (
        records.select(key_cols)
        .distinct()
        .withColumn("replica", explode(lit(list(trees.replicas))))
    )
    replica_records = expected_keys.join(records, ["replica", *key_cols], "left")

    has_majority = 2 * count("*").over(Window.partitionBy(*key_cols, "digest")) > len(
        trees.replicas
    )
    flagged_df = replica_records.withColumn(
        "is_right", col("replica") == trusted if trusted else has_majority
    )
    version = when(
        col("is_right"),
        struct("replica", "digest", "length", "record_id", "target_uri"),
    )
    resolved_df = flagged_df.withColumn(
        "right", F.min(version).over(Window.partitionBy(*key_cols))
    )
    reference = col("right")
    finding = (
        when(reference.isNull(), "disputed")
        .when(isnull("digest"), "missing")
        .when(reference["digest"].isNull(), "unexpected")
        .otherwise("altered")
    )
    return resolved_df.filter(
        reference.isNull() | ~reference["digest"].eqNullSafe(col("digest"))
    ).select(
        "replica",
        *key_cols,
        finding.alias("finding"),
        *(
            coalesce(reference[name], col(name)).alias(name)
            for name in ("length", "record_id", "target_uri")
        ),
        "digest",
        reference["digest"].alias("expected_digest"),
        reference["replica"].alias("repair_from"),
    )
