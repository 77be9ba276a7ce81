"""Small-file utilities for any storage Spark can read: HDFS, an object store or a local disk."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system's scheme and host."""
        return (
            self._storage.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        statuses = self._storage.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._storage.globStatus(self._child(pattern)) or ()
        ]

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._storage.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def swap_in(self, staging_name: str, name: str) -> None:
        """Rename a fully written staging subfolder to `name`, archiving any existing one under `_replaced`."""
        renames = [(staging_name, name)]
        if self.exists(name):
            self._storage.mkdirs(self._child("_replaced"))
            renames.insert(
                0, (name, f"_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
            )
        for source, target in renames:
            if not self._storage.rename(self._child(source), self._child(target)):
                raise OSError(f"Could not rename {source} to {target} in {self.path}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class NewFolder(Folder):
    """A newly created subfolder with a unique name. Only folders created this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._created = self._hadoop_path(self.path)
        self._storage.mkdirs(self._created)

    def discard(self) -> None:
        self._storage.delete(self._created, True)
        self._storage.cancelDeleteOnExit(self._created)


class TemporaryFolder(NewFolder):
    """A new folder that is deleted on application exit, unless it is discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._storage.deleteOnExit(self._created)
