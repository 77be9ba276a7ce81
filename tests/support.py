"""Shared test helpers for building small tables and comparing results with reference SQL."""

import os
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.schemas import ENTITY_SCHEMAS, TABLE_SCHEMAS
from martwright.sources.tables import literal_table, table_path
from tests.deliveries import SMALL_SHOP

_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"This test needs the sample tables: set TEST_DATA_DIR to the folder that holds {scale}."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _parse_rows(table_name: str, rows: Sequence[Sequence]) -> list[list]:
    """Parse decimal, date and timestamp strings according to the source table's schema."""
    parsers = [
        _PARSERS.get(type(field.dataType)) for field in TABLE_SCHEMAS[table_name]
    ]
    return [
        [
            parse(value) if parse and value is not None else value
            for parse, value in zip(parsers, row, strict=True)
        ]
        for row in rows
    ]


def table(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    return literal_table(spark, _parse_rows(name, rows), TABLE_SCHEMAS[name])


def shop(spark: SparkSession, **extra_rows: Sequence[Sequence]) -> dict[str, DataFrame]:
    """Build the four source tables of the clean SMALL_SHOP dataset, appending any extra rows by entity name."""
    return {
        entity: table(
            spark,
            f"raw_{entity}",
            [*SMALL_SHOP[f"raw_{entity}"], *extra_rows.get(entity, ())],
        )
        for entity in ENTITY_SCHEMAS
    }


def write_delivery(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every source table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in _parse_rows(name, tables.get(name, ()))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(folder), name),
        )
    return str(folder)


def to_multiset(rows: DataFrame | Sequence[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def rows_of(arrow_table: pa.Table) -> list[Row]:
    return [Row(**record) for record in arrow_table.to_pylist()]


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_per_operator(df: DataFrame, name: str) -> list[int]:
    """Run a query and return the output row count of each operator called `name`, from the plan root down."""

    def walk(node):
        if node.nodeName() == name:
            yield node.metrics().apply(
                "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
            ).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def sql_connection(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        if os.path.exists(path):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sql_connection(data_dir).sql(sql).fetchall()


def assert_same_table(actual: pa.Table, connection, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and small floating-point errors."""
    expected = pa.table(connection.sql(sql))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
