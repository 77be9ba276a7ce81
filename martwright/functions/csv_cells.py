"""Column expressions for strict parsing of single CSV lines.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. These expressions
return null instead, so a malformed line can be quarantined with its failure reason.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from martwright.functions.text import BYTE_ORDER_MARK, WHITE_SPACE, lower_case

# Placeholders that export tools write for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A *(-?[0-9]++)(?:\.0)? *\z"
_NUMBER_PATTERN = r"\A *(-?[0-9]++(?:\.[0-9]++)?) *\z"


def is_well_quoted(line: Column) -> Column:
    """Check whether a line is a complete RFC 4180 record."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells per RFC 4180. Return null if its quoting is malformed."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_quoted(line), transform(quoted_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def header_names(line: Column) -> Column:
    """Parse a header into trimmed, lowercase names. Return an empty array for a null, empty or malformed line."""
    header = regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
    names = transform(
        split_cells(header), lambda name: lower_case(btrim(name, lit(WHITE_SPACE)))
    )
    return coalesce(when(header != "", names), array().cast("array<string>"))


def is_missing(cell: Column) -> Column:
    return cell.isin(*NULL_MARKERS)


def is_number(cell: Column) -> Column:
    return cell.rlike(_NUMBER_PATTERN)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as a string, integer or decimal. Return null if it is missing, malformed or out of range."""
    if isinstance(data_type, StringType):
        return when(~is_missing(cell), cell)
    numeric_text = regexp_extract(
        cell,
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN,
        1,
    )
    return nullif(numeric_text, lit("")).try_cast(data_type)
