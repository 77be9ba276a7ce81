"""Lossless reading and writing of CSV directories with a header in each file."""

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when
from pyspark.sql.types import IntegralType, StructField, StructType

from martwright.functions.csv_cells import is_missing, is_well_quoted
from martwright.operators.cleaning import HeaderError, normalize_column_names
from martwright.schemas import TEXT
from martwright.sources.files import Folder

# Files with multiline values are not splittable, so output files are capped at this many rows.
ROWS_PER_FILE = 500_000

# RFC 4180 quoting, preserving surrounding whitespace and microsecond precision.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_options() -> dict[str, str]:
    """Return reader options that parse an unquoted empty cell as null and `""` as an empty string.

    Spark converts every cell equal to `nullValue` to null, quoted or not, so it is set to a random sentinel.
    """
    return {
        **_DIALECT,
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }


def append_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Append `df` to a directory as new CSV files, creating the directory if needed."""
    df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).mode("append").csv(
        path, compression=compression
    )


def replace_csv(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> str:
    """Overwrite `<folder>/<name>` with `df` and return that path.

    Files are written to a sibling staging directory and swapped in once complete, so a failed export leaves the
    previous one intact. Replaced files are retained under `<folder>/_replaced`.
    """
    staging_dir = f"_draft-{name}-{uuid4().hex}"
    append_csv(df, f"{folder}/{staging_dir}", compression)
    Folder(df.sparkSession, folder).swap_in(staging_dir, name)
    return f"{folder}/{name}"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_markers: Sequence[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files with a common header, matching columns to `schema` by trimmed, lowercased name.

    Extra columns are kept as strings. Common null markers such as NA become null in numeric and date/time columns;
    string columns keep them unless they are listed in `null_markers`. Empty lines are skipped. An unparseable cell,
    a whitespace-only line or a mismatched header fails the read; use `csv_lines` for input where these are expected.

    Set `multi_line` if you know whether records can span lines. Otherwise it is detected from each file's content,
    never its size: files with only well-formed single-line records are read in parallel splits, and others unsplit.
    """
    header = _lines(spark, path).filter("_metadata.file_block_start = 0").first()
    raw_names = next(csv.reader([header.value])) if header else schema.names
    names = normalize_column_names(raw_names)
    missing_columns = [name for name in schema.names if name not in names]
    if missing_columns:
        raise HeaderError(f"{path} lacks the columns {', '.join(missing_columns)}")

    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    string_schema = StructType([StructField(name, TEXT) for name in raw_names])
    paths_by_parser = (
        _group_paths_by_parser(spark, path, line_sep)
        if multi_line is None
        else {multi_line: [path]}
    )
    dfs = [
        spark.read.options(**read_options()).csv(
            paths, string_schema, multiLine=is_multi_line, lineSep=line_sep
        )
        for is_multi_line, paths in paths_by_parser.items()
    ]
    raw_df = reduce(DataFrame.union, dfs).toDF(*names)
    if null_markers:
        raw_df = raw_df.replace(list(null_markers), None)
    return raw_df.select(
        *map(_cast_field, schema),
        *[f"`{name}`" for name in names if name not in schema.names],
    )


def _cast_field(field: StructField) -> Column:
    """Cast a column to its declared type. Some exporters write integer columns with nulls as floats, e.g. 7.0."""
    cell = col(field.name)
    if field.dataType == TEXT:
        return cell
    integer_text = when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(
        cell
    )
    value = integer_text if isinstance(field.dataType, IntegralType) else cell
    return when(~is_missing(cell), value).cast(field.dataType).alias(field.name)


def _lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    return spark.read.text(path, lineSep=line_sep)


def _group_paths_by_parser(
    spark: SparkSession, path: str, line_sep: str
) -> dict[bool, list[str]]:
    """Group file paths by whether they need the multiline parser (True) or are splittable (False).

    Spark's two parsers differ only on badly quoted or whitespace-only lines, so a file with neither yields the same
    rows with both. Unlike parsing, the scan for such lines can start at any offset in a file.
    """
    lines = _lines(spark, path, line_sep)
    line = col("value")
    ambiguous_df = lines.filter(
        ~is_well_quoted(line) | (~line.contains(",") & line.rlike(r"\A[\x00-\x20]+\z"))
    )
    unsplittable = {
        _uri_to_escaped_glob(row[0])
        for row in ambiguous_df.select("_metadata.file_path").distinct().collect()
    }
    splittable = (
        set(map(_uri_to_escaped_glob, lines.inputFiles())) - unsplittable
        if unsplittable
        else set()
    )
    return (
        {True: sorted(unsplittable), False: sorted(splittable)}
        if splittable
        else {bool(unsplittable): [path]}
    )


def _uri_to_escaped_glob(uri: str) -> str:
    """Convert a file URI to a path with glob characters escaped, so it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri).replace(":///", ":/"))
