"""Typed, trimmed views of the landing tables. Unknown columns and rows with a null primary key are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col
from pyspark.sql.types import DataType, FractionalType, IntegralType

from martwright.functions.dates import iso_date
from martwright.functions.money import line_amount
from martwright.functions.text import normal_email, trim_spaces
from martwright.schemas import ID, PRICE, UNITS, Tables


def _cast_columns(landed: DataFrame, **target_types: DataType) -> list[Column | str]:
    """Cast columns to the given types. Fractional values cast to integers are rounded rather than truncated."""

    def cast_column(name: str, target_type: DataType) -> Column | str:
        source_type = landed.schema[name].dataType
        if source_type == target_type:
            return name
        must_round = isinstance(target_type, IntegralType) and isinstance(
            source_type, FractionalType
        )
        return (bround(name) if must_round else col(name)).cast(target_type).alias(name)

    return [
        cast_column(name, target_type) for name, target_type in target_types.items()
    ]


def stage_orders(landed: DataFrame) -> DataFrame:
    """Stage orders with a trimmed status. An invalid `order_date` becomes null."""
    return landed.filter("order_id IS NOT NULL").select(
        *_cast_columns(landed, order_id=ID, customer_id=ID),
        iso_date("order_date").alias("order_date"),
        trim_spaces("status").alias("status"),
        *_cast_columns(landed, total_amount=PRICE),
    )


def stage_order_items(landed: DataFrame) -> DataFrame:
    """Stage order items and add `line_total`. A total that overflows its type raises an error."""
    columns = _cast_columns(
        landed, item_id=ID, order_id=ID, product_id=ID, quantity=UNITS, unit_price=PRICE
    )
    return (
        landed.filter("item_id IS NOT NULL")
        .select(*columns)
        .withColumn("line_total", line_amount())
    )


def stage_customers(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage customers with trimmed text columns and a lowercased email, appending the columns in `keep`."""
    return landed.filter("customer_id IS NOT NULL").select(
        *_cast_columns(landed, customer_id=ID),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        normal_email("email").alias("email"),
        trim_spaces("country").alias("country"),
        *keep,
    )


def stage_products(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage products with a trimmed name and category, appending the columns in `keep`."""
    return landed.filter("product_id IS NOT NULL").select(
        *_cast_columns(landed, product_id=ID),
        trim_spaces("name").alias("product_name"),
        trim_spaces("category").alias("category"),
        *_cast_columns(landed, unit_price=PRICE, stock=UNITS),
        *keep,
    )


STAGING_MODELS = {
    "orders": stage_orders,
    "order_items": stage_order_items,
    "customers": stage_customers,
    "products": stage_products,
}


def stage(landed: Tables) -> Tables:
    """Build the staging view for each of the given landing tables."""
    return {entity: STAGING_MODELS[entity](df) for entity, df in landed.items()}
