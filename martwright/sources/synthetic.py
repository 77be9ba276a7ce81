"""Generate synthetic shop data of any size for demos and load tests.

Random values are derived from a hash of the seed, a per-column salt and the row ID. The output is therefore
deterministic for a given seed, regardless of partitioning or task retries.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    element_at,
    format_string,
    lit,
    pmod,
    when,
    xxhash64,
)

from martwright.functions.money import line_amount
from martwright.schemas import TIMESTAMP, PRICE, Tables

# Value domains for the generated columns.
COUNTRIES = ("FR", "DE", "US", "UK", "ES")
SEGMENTS = ("retail", "enterprise", "vip")
CATEGORIES = ("electronics", "clothing", "sports", "home")
STATUSES = ("pending", "shipped", "cancelled")
FIRST_SIGNUP = date(2023, 1, 1)
FIRST_ORDER = date(2024, 1, 1)
ANOMALOUS_PRICE = Decimal("-99.99")

# Dates advance one day per row and wrap around after this many days, so large tables stay in a valid date range.
CALENDAR_DAYS = 730


@dataclass(frozen=True)
class SyntheticShop:
    customers: int = 50
    products: int = 30
    orders: int = 200
    order_items: int = 500
    seed: int = 0
    with_anomaly: bool = True

    @property
    def anomalous_item_id(self) -> int | None:
        """The ID of the item given a negative price to verify that the data quality jobs detect it."""
        return (
            random.Random(self.seed).randint(1, self.order_items)
            if self.with_anomaly and self.order_items
            else None
        )

    def tables(self, spark: SparkSession) -> Tables:
        """Generate the four base tables, without customer names, emails, stock or order totals."""
        anomalous_price = when(
            col("id") == lit(self.anomalous_item_id), lit(ANOMALOUS_PRICE)
        )
        return {
            "customers": _generate(
                spark,
                self.customers,
                customer_id=col("id"),
                country=self._choice("country", COUNTRIES),
                signup_date=_cyclic_date_from(FIRST_SIGNUP),
                segment=self._choice("segment", SEGMENTS),
            ),
            "products": _generate(
                spark,
                self.products,
                product_id=col("id"),
                name=format_string("Product_%d", "id"),
                category=self._choice("category", CATEGORIES),
                cost=self._euros("cost", 5, 200),
            ),
            "orders": _generate(
                spark,
                self.orders,
                order_id=col("id"),
                customer_id=self._between("buyer", 1, self.customers),
                store_id=self._between("store", 1, 9).cast("int"),
                order_date=_cyclic_date_from(FIRST_ORDER),
                status=self._choice("status", STATUSES),
            ),
            "order_items": _generate(
                spark,
                self.order_items,
                item_id=col("id"),
                order_id=self._between("order", 1, self.orders),
                product_id=self._between("product", 1, self.products),
                quantity=self._between("quantity", 1, 4).cast("int"),
                unit_price=anomalous_price.otherwise(self._euros("price", 10, 300)),
            ),
        }

    def source_tables(self, spark: SparkSession) -> Tables:
        """Generate the base tables with the additional columns required by a refresh."""
        tables = self.tables(spark)
        totals_df = (
            tables["order_items"]
            .groupBy("order_id")
            .agg(F.sum(line_amount()).alias("total_amount"))
        )
        customer_columns = {
            "first_name": lit("Customer"),
            "last_name": col("customer_id").cast("string"),
            "email": format_string("customer%d@shop.example", "customer_id"),
            "created_at": col("signup_date").cast(TIMESTAMP),
        }
        product_columns = {
            "unit_price": (col("cost") * 1.5).cast(PRICE),
            "stock": lit(100),
        }
        order_columns = {
            "order_date": col("order_date").cast("string"),
            "total_amount": coalesce("total_amount", lit(0)).cast(PRICE),
        }
        return {
            "orders": tables["orders"]
            .join(totals_df, "order_id", "left")
            .withColumns(order_columns),
            "order_items": tables["order_items"],
            "customers": tables["customers"].withColumns(customer_columns),
            "products": tables["products"].withColumns(product_columns),
        }

    def _between(self, salt: str, low: int, high: int) -> Column:
        return (
            pmod(xxhash64(lit(self.seed), lit(salt), "id"), lit(high - low + 1)) + low
        )

    def _choice(self, salt: str, values: Sequence[str]) -> Column:
        return element_at(
            lit(list(values)), self._between(salt, 1, len(values)).cast("int")
        )

    def _euros(self, salt: str, low: int, high: int) -> Column:
        return (self._between(salt, low * 100, high * 100) / 100).cast(PRICE)


def _generate(spark: SparkSession, num_rows: int, **columns: Column) -> DataFrame:
    return spark.range(1, num_rows + 1).select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _cyclic_date_from(start_date: date) -> Column:
    return date_add(lit(start_date), ((col("id") - 1) % CALENDAR_DAYS).cast("int"))
