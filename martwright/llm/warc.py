"""List the records in WARC files, either uncompressed or gzipped per record, tolerating corrupt data."""

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_replace

from martwright.llm.execution import (
    Columns,
    map_batches,
    temp_column_name,
    with_computed_columns,
)
from martwright.sources.files import Folder

RECORD_FIELDS = {
    "offset": "long",
    "length": "long",
    "record_id": "string",
    "target_uri": "string",
    "digest": "string",
}
WINDOW_BYTES = 8 << 20

_RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_FIELDS.items())
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_VERSION_LINE.pattern + rb"|\x1f\x8b\x08")
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 1 << 16
_STEP_BYTES = 1 << 16
# Deflate expands by at most about 1000x, so this also bounds the decompressed data held in memory.
_INFLATE_STEP_BYTES = 1 << 13
_RECORDS_PER_BATCH = 4096


def open_uri(uri: str) -> pa.NativeFile:
    """Open a file on a mounted disk, HDFS, S3, GCS or Azure, using the credentials Arrow finds on this machine."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)


def scan_replicas(
    spark: SparkSession,
    replica_dirs: Mapping[str, str],
    open_file: Callable[[str], pa.NativeFile] = open_uri,
    window_bytes: int = WINDOW_BYTES,
) -> DataFrame:
    """Return the same rows as `list_records(read_replicas(...))` without loading entire files or records into memory.

    Spark lists the files and partitions them by size. Each task opens its files by URI with `open_file` and
    streams them through a buffer of about `window_bytes`.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(entry["uri"]) as file:
                rows = (
                    (entry["replica"], entry["archive"], *row)
                    for row in _iter_records(_BufferedFile(file, window_bytes))
                )
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield list(map(list, zip(*chunk, strict=True)))

    files_df = _read_archives(
        spark, replica_dirs, col("_metadata.file_path").alias("uri")
    )
    return map_batches(
        files_df, scan_partition, f"replica string, archive string, {_RECORD_SCHEMA}"
    )


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read the WARC files under each replica directory as `replica`, `archive` (the relative path) and `content`.

    Use this for storage that only Spark can access. Each file must be under 2 GB, and executors need enough memory
    for a few copies of the largest file. `scan_replicas` has neither limitation.
    """
    return _read_archives(spark, replica_dirs, col("content"))


def list_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per record: `offset`, `length`, `record_id`, `target_uri`, `digest`.

    The digest is the SHA-256 of the stored bytes, and every byte belongs to exactly one row. A corrupt range becomes
    a row that extends to the next readable record, with any recoverable header fields. An empty or null file
    yields one row of length 0. Other columns pass through unless their names collide with the new ones.
    """

    def parse_batch(contents: list[bytes | None]) -> Columns:
        return [
            [
                list(_iter_records(_BufferedFile(pa.BufferReader(content or b""))))
                for content in contents
            ]
        ]

    record_col = temp_column_name()
    parsed_df = with_computed_columns(
        files_df,
        parse_batch,
        f"{record_col} array<struct<{_RECORD_SCHEMA}>>",
        col("content"),
    ).drop("content")
    field_columns = {name: col(record_col)[name] for name in RECORD_FIELDS}
    return (
        parsed_df.withColumn(record_col, explode(record_col))
        .withColumns(field_columns)
        .drop(record_col)
    )


def _read_archives(
    spark: SparkSession, replica_dirs: Mapping[str, str], extra_column: Column
) -> DataFrame:
    def read_replica(replica: str, folder: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        depth = (
            Folder(spark, folder).uri.replace(":///", ":/").rstrip("/").count("/") + 1
        )
        relative_path = regexp_replace("path", f"^([^/]*/){{{depth}}}", "")
        return reader.load(folder).select(
            lit(replica).alias("replica"), relative_path.alias("archive"), extra_column
        )

    return reduce(
        DataFrame.union,
        (read_replica(replica, folder) for replica, folder in replica_dirs.items()),
    )


class _BufferedFile:
    """Random-access file reader that serves small reads from a larger buffered window."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = WINDOW_BYTES):
        self.size = file.size()
        self._file = file
        self._window_bytes = window_bytes
        self._origin, self._held = 0, b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        """Read `n_bytes` starting at `offset`, or fewer at the end of the file."""
        end = min(offset + n_bytes, self.size)
        if end <= offset:
            return b""
        if offset < self._origin or end > self._origin + len(self._held):
            # Buffer some preceding bytes too, because a record is re-read for hashing once its end is found.
            self._origin = max(offset - self._window_bytes // 8, 0)
            buffer_end = min(max(offset + self._window_bytes, end), self.size)
            self._held = self._file.read_at(buffer_end - self._origin, self._origin)
        return self._held[offset - self._origin : end - self._origin]


def _iter_records(
    file: _BufferedFile,
) -> Iterator[tuple[int, int, str | None, str | None, str]]:
    start = 0
    while True:
        end, fields = _parse_record_at(file, start)
        if end is None:
            end = next(
                (
                    pos
                    for pos in _iter_candidate_offsets(file, start + 1)
                    if _parse_record_at(file, pos)[1]
                ),
                file.size,
            )
        digest = sha256()
        for offset in range(start, end, _STEP_BYTES):
            digest.update(file.read(offset, min(_STEP_BYTES, end - offset)))
        yield start, end - start, fields.get("warc-record-id"), fields.get(
            "warc-target-uri"
        ), digest.hexdigest()
        if end == file.size:
            return
        start = end


def _iter_candidate_offsets(file: _BufferedFile, start: int) -> Iterator[int]:
    """Yield the offsets at or after `start` that match a WARC version line or a gzip member signature."""
    for offset in range(start, file.size, _STEP_BYTES):
        matches = _RECORD_START.finditer(
            file.read(offset, _STEP_BYTES + _MAX_START_MARKER_BYTES)
        )
        yield from (
            offset + match.start() for match in matches if match.start() < _STEP_BYTES
        )


def _parse_record_at(
    file: _BufferedFile, start: int
) -> tuple[int | None, dict[str, str]]:
    """Return the end offset (None if corrupt) and any readable header fields of the record at `start`."""
    if file.read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        end, prefix = _read_gzip_member(file, start)
        return end, _parse_header(prefix)[1]
    header_bytes, fields = _parse_header(file.read(start, _MAX_HEADER_BYTES))
    content_length = fields.get("content-length", "").strip()
    if not re.fullmatch(r"[0-9]{1,18}", content_length):
        return None, fields
    body_end = start + header_bytes + int(content_length)
    is_terminated = file.read(body_end, len(_BLANK_LINE)) == _BLANK_LINE
    return body_end + len(_BLANK_LINE) if is_terminated else None, fields


def _parse_header(prefix: bytes) -> tuple[int, dict[str, str]]:
    """Return the record header's length and relevant fields. The fields are empty if no header is found."""
    end = prefix.find(_BLANK_LINE) if _VERSION_LINE.match(prefix) else -1
    matches = _HEADER_FIELD.findall(prefix, 0, max(end, 0))
    return end + len(_BLANK_LINE), {
        name.decode().lower(): value.decode(errors="replace") for name, value in matches
    }


def _read_gzip_member(file: _BufferedFile, start: int) -> tuple[int | None, bytes]:
    """Return the end offset (None if corrupt) and leading decompressed bytes of the gzip member at `start`."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    for offset in range(start, file.size, _INFLATE_STEP_BYTES):
        chunk = file.read(offset, _INFLATE_STEP_BYTES)
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            break
        if decompressor.eof:
            return offset + len(chunk) - len(decompressor.unused_data), prefix
    return None, prefix
