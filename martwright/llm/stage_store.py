"""Stage checkpointing, so that an interrupted job can resume from its completed stages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import Folder, TemporaryFolder
from martwright.sources.scratch import scratch_scope

_FINGERPRINT_FILE = "inputs.fingerprint"


class StageStore:
    """Persistent checkpoint folder with one Parquet table per completed stage. Not safe for concurrent runs.

    The input files or folders are fingerprinted when the store is first opened. Reopening it after an input file
    has been added, removed or modified raises a `ValueError`, because the checkpoints would be stale.
    """

    def __init__(self, spark: SparkSession, path: str, input_paths: Sequence[str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        fingerprint = _compute_fingerprint(spark, input_paths)
        if not self._folder.exists(_FINGERPRINT_FILE):
            self._folder.create_text(_FINGERPRINT_FILE, fingerprint)
        elif self._folder.read_text(_FINGERPRINT_FILE) != fingerprint:
            raise ValueError(
                f"{path} holds stages that were made from other input files. Choose a new folder."
            )

    def result(self, name: str, compute_stage: Callable[[], DataFrame]) -> DataFrame:
        """Return the table `name`, calling `compute_stage` only if no completed checkpoint exists."""
        # Folder renames are not atomic on object stores, so only the marker guarantees that a table is complete.
        marker = f"{name}.done"
        if not self._folder.exists(marker):
            staging_folder = TemporaryFolder(self._spark, self._folder.path, "_draft")
            with scratch_scope():
                compute_stage().write.parquet(staging_folder.path, mode="append")
            self._folder.swap_in(staging_folder.name, name)
            self._folder.create_text(marker, "")
        return self._spark.read.parquet(f"{self._folder.path}/{name}")


def _compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the file count and a hash of the paths, sizes and modification times, without opening any file."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.selectExpr(
        "concat_ws(' ', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
