"""Source table schemas, id columns and valid order statuses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The four entity tables, keyed by "orders", "order_items", "customers" and "products".
Tables = Mapping[str, DataFrame]

ID = LongType()
TEXT = StringType()
UNITS = IntegerType()
PRICE = DecimalType(10, 2)
LINE_AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)
TIMESTAMP = TimestampNTZType()

# Valid order statuses.
ORDER_STATUSES = ("delivered", "shipped", "pending", "cancelled")

ENTITY_ID_COLUMNS = {
    "orders": "order_id",
    "order_items": "item_id",
    "customers": "customer_id",
    "products": "product_id",
}

# Orders and items are file exports and may contain duplicates; the database enforces unique ids for the other two.
FILE_ENTITIES = ("orders", "order_items")
DATABASE_ENTITIES = ("customers", "products")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_FIELDS = dict(
    order_id=ID, customer_id=ID, order_date=TEXT, status=TEXT, total_amount=PRICE
)
_ITEM_FIELDS = dict(
    item_id=ID, order_id=ID, product_id=ID, quantity=UNITS, unit_price=PRICE
)
_CUSTOMER_FIELDS = dict(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    country=TEXT,
    created_at=TIMESTAMP,
)
_PRODUCT_FIELDS = dict(
    product_id=ID, name=TEXT, category=TEXT, unit_price=PRICE, stock=UNITS
)

ENTITY_SCHEMAS = {
    "orders": _build_schema(**_ORDER_FIELDS),
    "order_items": _build_schema(**_ITEM_FIELDS),
    "customers": _build_schema(**_CUSTOMER_FIELDS),
    "products": _build_schema(**_PRODUCT_FIELDS),
}

TABLE_SCHEMAS = {
    **{f"raw_{entity}": schema for entity, schema in ENTITY_SCHEMAS.items()},
    "order_updates": _build_schema(
        update_id=ID, **_ORDER_FIELDS, changed_at=TIMESTAMP, exported_at=TIMESTAMP
    ),
    "order_item_updates": _build_schema(
        update_id=ID,
        **_ITEM_FIELDS,
        is_deleted=BooleanType(),
        changed_at=TIMESTAMP,
        exported_at=TIMESTAMP,
    ),
    "customer_extracts": _build_schema(**_CUSTOMER_FIELDS, extracted_on=DateType()),
    "product_extracts": _build_schema(**_PRODUCT_FIELDS, extracted_on=DateType()),
    "csv_lines": _build_schema(file_name=TEXT, line_no=LongType(), line_text=TEXT),
    "quality_rules": _build_schema(
        rule_id=ID,
        check_name=TEXT,
        dataset=TEXT,
        metric=TEXT,
        column_names=ArrayType(TEXT),
        comparison=TEXT,
        threshold=DoubleType(),
        valid_values=ArrayType(TEXT),
        severity=TEXT,
    ),
}
