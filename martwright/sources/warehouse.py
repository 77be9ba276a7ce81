"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place breaks concurrent readers and leaves a partial table if the job fails. Instead,
each write goes to a new folder, and a small commit file then lists the folders that make up each table in a
layer. Readers see all of a commit or none of it. Only one application may write to a layer at a time.
"""

import json
import threading
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import enable_skew_splitting, run_concurrently
from martwright.sources.files import Folder, NewFolder
from martwright.sources.parquet import compressed_writer
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import literal_table

_COMMIT_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream job."""


@dataclass(frozen=True)
class TableFiles:
    """The manifest of one table version.

    `folders` are relative to the table's directory, which is in layer `home` if set, or else in the table's own layer.
    """

    schema: dict
    folders: list[str]
    notes: dict = field(default_factory=dict)
    partition_by: str | None = None
    home: str | None = None

    def only(self, partitions: Collection) -> "TableFiles":
        """Return a copy restricted to the given partition values."""
        partition_values = {str(value) for value in partitions}
        return replace(
            self,
            folders=[
                name
                for name in self.folders
                if _parse_partition_value(name) in partition_values
            ],
        )

    def without(self, partitions: Collection) -> "TableFiles":
        """Return a copy that excludes the given partition values."""
        excluded_folders = set(self.only(partitions).folders)
        return replace(
            self,
            folders=[name for name in self.folders if name not in excluded_folders],
        )

    def writes_per_partition(self) -> Counter[str]:
        return Counter(map(_parse_partition_value, self.folders))

    def showing(self, columns: Collection[str]) -> "TableFiles":
        """Return a copy with the same folders and the schema projected to `columns`."""
        selected_fields = [
            column for column in self.schema["fields"] if column["name"] in columns
        ]
        return replace(self, schema={**self.schema, "fields": selected_fields})

    def noting(self, **notes) -> "TableFiles":
        """Return a copy with `notes`, small metadata values, added to its commit metadata."""
        return replace(self, notes={**self.notes, **notes})

    def plus(self, newer: "TableFiles") -> "TableFiles":
        """Merge this manifest with that of a later write."""
        return replace(
            newer,
            folders=self.folders + newer.folders,
            notes={**self.notes, **newer.notes},
        )


# Maps each table modified by a step to the function that writes its next version.
Writes = Mapping[str, Callable[[], TableFiles]]


@dataclass(frozen=True)
class Snapshot:
    """The state of a layer as of one commit. It remains readable after later commits."""

    layer: "Layer"
    version: int
    tables: Mapping[str, TableFiles]

    def files(self, name: str) -> TableFiles:
        if name not in self.tables:
            raise MissingTableError(
                f"Version {self.version} of {self.layer.path} has no table {name}."
            )
        return self.tables[name]

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        files = self.files(name)
        return self.layer.open(
            name, files if partitions is None else files.only(partitions)
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


class Layer:
    """A group of tables that share a commit log and can be updated atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._commits = Folder(spark, f"{path}/_commits")
        self._known_version = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest one by default. Versions start at 1."""
        version = self._latest_version() if version is None else version
        if not self._commits.exists(_commit_file_name(version)):
            return Snapshot(self, version, {})
        tables = json.loads(self._commits.read_text(_commit_file_name(version)))
        return Snapshot(
            self, version, {name: TableFiles(**files) for name, files in tables.items()}
        )

    def exists(self, name: str) -> bool:
        return name in self.snapshot().tables

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read the latest committed version of a table, optionally restricted to the given partitions."""
        return self.snapshot().read(name, partitions)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
        **notes,
    ) -> TableFiles:
        """Write rows to a new folder that is invisible to readers until committed.

        Values of `partition_by` become folder names, so they must be path-safe: numbers, dates or simple words.
        Files within a partition are sorted by `sort_by`. With `rebalance`, a shuffle gives each small partition one
        file and splits large ones across tasks. Without it, each task writes one file per partition value it holds.
        """
        folder = self._new_folder(name)
        if partition_by is None:
            compressed_writer(rows).parquet(folder.path, "append")
            return TableFiles(rows.schema.jsonValue(), [folder.name], notes)
        enable_skew_splitting(rows.sparkSession)
        df = rows.hint("rebalance", partition_by) if rebalance else rows
        compressed_writer(df.sortWithinPartitions(partition_by, *sort_by)).parquet(
            folder.path, "append", partition_by
        )
        partition_folders = [
            f"{folder.name}/{subfolder}"
            for subfolder in folder.names(f"{partition_by}=*")
        ]
        return TableFiles(
            rows.schema.jsonValue(), partition_folders, notes, partition_by
        )

    def appended(self, name: str, rows: DataFrame) -> TableFiles:
        """Write rows for an append-only table and return its next, uncommitted version."""
        current_files = self.snapshot().tables.get(name)
        new_files = self.write(name, rows)
        return new_files if current_files is None else current_files.plus(new_files)

    def open(self, name: str, files: TableFiles) -> DataFrame:
        """Read one version of a table, committed or not."""
        schema = StructType.fromJson(files.schema)
        if not files.folders:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._table_path(name, files)
        )
        return reader.parquet(*self.paths(name, files)).selectExpr(
            *[f"`{column}`" for column in schema.names]
        )

    def paths(self, name: str, files: TableFiles) -> list[str]:
        """Return the folder paths of a table version. They hold plain Parquet that external tools can read."""
        return [f"{self._table_path(name, files)}/{folder}" for folder in files.folders]

    def lent(self, files: TableFiles) -> TableFiles:
        """Return a zero-copy reference to a version written in this layer, for another layer to commit."""
        return replace(files, home=self.name)

    def commit(self, tables: Mapping[str, TableFiles]) -> None:
        """Atomically commit the given table versions, leaving the layer's other tables unchanged."""
        with _COMMIT_LOCK:
            snapshot = self.snapshot()
            manifests = {
                name: asdict(files)
                for name, files in {**snapshot.tables, **tables}.items()
            }
            self._commits.create_text(
                _commit_file_name(snapshot.version + 1), json.dumps(manifests)
            )

    def apply(self, writes: Writes, **notes) -> None:
        """Run the writes concurrently and commit them atomically, adding `notes` to each table's metadata."""
        self.commit(
            {
                name: files.noting(**notes)
                for name, files in run_concurrently(self.spark, writes).items()
            }
        )

    def replace(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Create or replace a table and read it back. `options` are passed to `write`."""
        files = self.write(name, rows, **options)
        self.commit({name: files})
        return self.open(name, files)

    def compact(self, name: str) -> None:
        """Compact the small files from repeated appends into larger ones, leaving the rest of the table untouched."""
        files = self.snapshot().files(name)
        if files.partition_by:
            write_counts = files.writes_per_partition()
            to_compact = [
                folder
                for folder in files.folders
                if write_counts[_parse_partition_value(folder)] > 1
            ]
        else:
            to_compact = files.folders[files.notes.get("compact_folders", 0) :]
        if len(to_compact) < 2 or files.home not in (None, self.name):
            return
        df = self.open(name, replace(files, folders=to_compact))
        rewritten = self.write(
            name, df if files.partition_by else df.hint("rebalance"), files.partition_by
        )
        compacted = replace(
            files, folders=sorted(set(files.folders) - set(to_compact))
        ).plus(rewritten)
        self.commit({name: compacted.noting(compact_folders=len(compacted.folders))})

    def unused_folders(self, name: str) -> list[str]:
        """List write folders that the current table version does not reference. Cleanup is left to the storage owner."""
        referenced = {
            folder.partition("/")[0] for folder in self.snapshot().files(name).folders
        }
        table_dir = Folder(self.spark, f"{self.path}/{name}")
        return [
            f"{table_dir.path}/{folder}"
            for folder in table_dir.names("write=*")
            if folder not in referenced
        ]

    def _new_folder(self, name: str) -> NewFolder:
        return NewFolder(self.spark, f"{self.path}/{name}", "write=w")

    def _table_path(self, name: str, files: TableFiles) -> str:
        return f"{self.path.removesuffix(self.name)}{files.home or self.name}/{name}"

    def _latest_version(self) -> int:
        """Return the latest commit version.

        Streams produce many commits, so the log is listed only once and later versions are probed sequentially.
        """
        version = self._known_version or int(
            (self._commits.last_name("[0-9]*.json") or "0").removesuffix(".json")
        )
        while self._commits.exists(_commit_file_name(version + 1)):
            version += 1
        self._known_version = version
        return version


class Warehouse:
    """The layers under one root folder. Uses a temporary folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )

    def layer(self, name: str) -> Layer:
        return Layer(self.spark, f"{self.root}/{name}")

    def layers(self) -> list[Layer]:
        return [self.layer(name) for name in Folder(self.spark, self.root).names("*")]

    def unused_folders(self) -> list[str]:
        """List write folders that no current table references, either in their own layer or from another layer."""
        tables = [
            (layer, *table)
            for layer in self.layers()
            for table in sorted(layer.snapshot().tables.items())
        ]
        shared_paths = [
            path
            for layer, name, files in tables
            if files.home
            for path in layer.paths(name, files)
        ]
        candidates = (
            folder for layer, name, _ in tables for folder in layer.unused_folders(name)
        )
        return [
            folder
            for folder in candidates
            if not any(path.startswith(folder) for path in shared_paths)
        ]

    @property
    def landing(self) -> Layer:
        """The layer for ingested source data, deduplicated but otherwise unchanged."""
        return self.layer("landing")

    @property
    def analytics(self) -> Layer:
        """The layer for the marts that the dashboard reads."""
        return self.layer("analytics")

    @property
    def quarantine(self) -> Layer:
        """The layer for rejected rows and their rejection reasons."""
        return self.layer("quarantine")

    @property
    def audit(self) -> Layer:
        """The layer for each refresh's check results and the records that failed column tests."""
        return self.layer("audit")
