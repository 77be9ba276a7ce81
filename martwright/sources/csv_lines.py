"""Parse batches of CSV files with varying headers and possibly malformed lines.

The input has one row per line: `file_name`, `line_no` (1 is the header) and `line_text`. Each file's header
is joined to its lines, so one large file is parsed with the same parallelism as many small ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    when,
)

from martwright.functions.csv_cells import (
    parse_cell,
    header_names,
    is_missing,
    is_number,
    split_cells,
)
from martwright.functions.logic import any_of, first_matching_label
from martwright.operators.joins import skew_join
from martwright.operators.ordered import with_position
from martwright.schemas import ENTITY_SCHEMAS, FILE_ENTITIES
from martwright.session import map_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse


def read_lines(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read an entity's file or directory as lines numbered per file. Large files are read in multiple splits."""
    lines = spark.read.text(path).select(
        concat(lit(f"{entity}/"), "_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    numbered_lines = with_position(lines, ["block", "place"], by=["file_name"])
    return numbered_lines.selectExpr("file_name", "position AS line_no", "line_text")


def _entity_from_path() -> Column:
    """Derive a file's entity from its top-level directory, or null if it is not recognized."""
    return first_matching_label(
        {entity: col("file_name").startswith(f"{entity}/") for entity in FILE_ENTITIES}
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _inspect_headers(files: DataFrame) -> DataFrame:
    """Add each header's column `names`, its `missing`, `unexpected` and `repeated` columns, and a `usable` flag."""
    expected_names = coalesce(
        *[
            when(col("entity") == entity, lit(ENTITY_SCHEMAS[entity].names))
            for entity in FILE_ENTITIES
        ]
    )
    names = col("names")
    duplicate_names = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return (
        files.withColumns(
            {"entity": _entity_from_path(), "names": header_names(col("header"))}
        )
        .withColumns(
            {
                "missing": array_except(expected_names, names),
                "unexpected": array_except(names, expected_names),
                "repeated": array_distinct(duplicate_names),
            }
        )
        .withColumn("usable", size("missing") + size("repeated") == 0)
    )


def _usable_headers(lines: DataFrame) -> DataFrame:
    headers = lines.filter(
        (col("line_no") == 1) & _entity_from_path().isNotNull()
    ).withColumnRenamed("line_text", "header")
    valid_headers = _inspect_headers(headers).filter("usable")
    return valid_headers.select(
        "file_name", "entity", "names", size("names").alias("width")
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing, unexpected and duplicate columns, whether it is loadable, and its data line count."""
    headers = lines.filter("line_no = 1").select(
        "file_name", col("line_text").alias("header")
    )
    files = (
        lines.filter(_entity_from_path().isNotNull())
        .groupBy("file_name")
        .agg(count_if(_is_data_line()).alias("data_lines"))
        .join(headers, "file_name", "left")
    )
    issue_columns = [
        array_join(sort_array(issue), ",").alias(f"{issue}_names")
        for issue in ("missing", "unexpected", "repeated")
    ]
    return _inspect_headers(files).select(
        "file_name", *issue_columns, "usable", "data_lines"
    )


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Parse an entity's data lines into typed columns, matched by header name.

    For a malformed line, `problem` is 'header', 'shape' or 'value', `line_text` is preserved and all
    data columns are null.
    """
    schema = ENTITY_SCHEMAS[entity]
    lines = lines.filter(col("file_name").startswith(f"{entity}/"))
    column_indexes = array(
        [array_position("names", name).cast("int") - 1 for name in schema.names]
    )
    layouts = _usable_headers(lines).select(
        "file_name", "width", column_indexes.alias("places")
    )
    raw_cells = {name: col(f"{name}_cell") for name in schema.names}
    has_parse_error = any_of(
        isnull(name) & ~is_missing(raw_cells[name]) for name in schema.names
    )
    error_type = first_matching_label(
        {
            "header": isnull("width"),
            "shape": ~array_size("cells").eqNullSafe(col("width")),
            "value": has_parse_error,
        }
    )
    return (
        skew_join(lines.filter(_is_data_line()), layouts, "file_name", "left")
        .withColumn("cells", split_cells(col("line_text")))
        .withColumns(
            {
                f"{name}_cell": get("cells", get("places", i))
                for i, name in enumerate(schema.names)
            }
        )
        .withColumns(
            {
                field.name: parse_cell(raw_cells[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("problem", error_type)
        .select(
            "file_name",
            "line_no",
            *[when(isnull("problem"), col(name)).alias(name) for name in schema.names],
            "problem",
            when(isnotnull("problem"), col("line_text")).alias("line_text"),
        )
    )


def land_lines(lines: DataFrame, entity: str, warehouse: Warehouse) -> DataFrame:
    """Write valid rows to the landing layer and malformed lines to quarantine, and return their union."""
    parsed_df = materialize(parse_lines(lines, entity))
    outputs = {
        "landing": parsed_df.filter("problem IS NULL").drop("problem", "line_text"),
        "quarantine": parsed_df.filter("problem IS NOT NULL").select(
            "file_name", "line_no", "line_text", "problem"
        ),
    }
    stored = map_concurrently(
        warehouse.spark,
        outputs,
        lambda layer: warehouse.layer(layer).replace(f"csv_{entity}", outputs[layer]),
    )
    return stored["landing"].unionByName(
        stored["quarantine"].drop("line_text"), allowMissingColumns=True
    )


def detect_type_drift(lines: DataFrame) -> DataFrame:
    """Infer each column's type per usable file and compare it with that column's most common type across files."""
    # Materialize first, or Spark would infer a filter on `names` and parse every line as a header to evaluate it.
    headers = materialize(_usable_headers(lines))
    cell = col("cell")
    well_formed_cells = when(size("cells") == col("width"), col("cells"))
    column_stats = (
        skew_join(
            lines.filter(_is_data_line()),
            headers.select("file_name", "width"),
            "file_name",
        )
        .withColumn("cells", split_cells(col("line_text")))
        .select("file_name", posexplode(well_formed_cells).alias("place", "cell"))
        .groupBy("file_name", "place")
        .agg(
            count_if(is_missing(cell)).alias("missing_cells"),
            bool_and(is_missing(cell) | is_number(cell)).alias("numeric"),
            bool_and(~is_missing(cell) & ~cell.contains(".")).alias("whole"),
        )
    )
    inferred = first_matching_label(
        {"integer": col("numeric") & col("whole"), "float": col("numeric")}, "text"
    )
    column_types = materialize(
        headers.select(
            "file_name", "entity", posexplode("names").alias("place", "column_name")
        )
        .join(column_stats, ["file_name", "place"], "left")
        .select(
            "file_name",
            "entity",
            "column_name",
            "missing_cells",
            inferred.alias("inferred_type"),
        )
        .fillna(0, ["missing_cells"])
    )
    dominant_types = column_types.groupBy("entity", "column_name").agg(
        mode("inferred_type", True).alias("usual_type")
    )
    return skew_join(column_types, dominant_types, ["entity", "column_name"]).select(
        "file_name",
        "column_name",
        "missing_cells",
        "inferred_type",
        "usual_type",
        (col("inferred_type") != col("usual_type")).alias("drifted"),
    )
