"""Read source tables stored as `<name>.parquet` in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.schemas import ENTITY_SCHEMAS, TABLE_SCHEMAS, Tables
from martwright.session import tune_shuffle_partitions


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(
    spark: SparkSession, data_dir: str, entities: Iterable[str] = tuple(ENTITY_SCHEMAS)
) -> Tables:
    """Read the raw orders, order items, customers and products, or a subset of them, without transformation.

    If order items are included, their row count is used to tune the number of shuffle partitions.
    """
    raw_tables = {
        entity: read_table(spark, data_dir, f"raw_{entity}") for entity in entities
    }
    if "order_items" in raw_tables:
        tune_shuffle_partitions(spark, raw_tables["order_items"].count())
    return raw_tables


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings or results.

    Passing the rows through Arrow embeds them in the query plan, so Spark knows their size and starts no
    Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
