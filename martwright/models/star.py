"""Sales star schema, where each fact references the customer and product versions valid on its order date.

The marts report all history under current countries and categories. Here the dimensions are SCD Type 2, so a change
to a customer's country or a product's category does not restate historical revenue.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martwright.functions.money import sum_or_zero
from martwright.incremental.history import TRACKED_COLUMNS, build_scd2_history
from martwright.models.lines import order_lines
from martwright.models.staging import STAGING_MODELS
from martwright.operators.differences import compare_row_frequencies
from martwright.operators.joins import as_of_join, skew_join
from martwright.plans.ingest import LoadError
from martwright.schemas import ENTITY_ID_COLUMNS, Tables
from martwright.session import map_concurrently
from martwright.sources.warehouse import Layer

FACT_TABLE = "fact_sales"
_MIN_DATE = "DATE '0001-01-01'"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension. Version 0 holds current values with no validity period; the rest come from extracts."""

    entity: str
    version: str
    tracked: tuple[str, ...]

    @property
    def key(self) -> list[str]:
        return [ENTITY_ID_COLUMNS[self.entity], self.version]


DIMENSIONS = {
    "dim_customer": Dimension("customers", "customer_version", TRACKED_COLUMNS),
    "dim_product": Dimension(
        "products", "product_version", ("product_name", "category")
    ),
}


def build_star(staged: Tables, extracts: Tables, layer: Layer) -> None:
    """Atomically replace the dimension and fact tables if every fact matches exactly one row in each dimension."""

    def write_dimension(name: str):
        return layer.write(
            name, _build_dimension_versions(DIMENSIONS[name], staged, extracts)
        )

    def check_references(name: str) -> None:
        stored_facts, versions = (
            layer.open(table, written_files[table]) for table in (FACT_TABLE, name)
        )
        if invalid_count := _count_invalid_references(
            stored_facts, versions, DIMENSIONS[name].key
        ):
            raise LoadError(
                f"{invalid_count} facts do not find exactly one row in {name}"
            )

    written_files = map_concurrently(layer.spark, DIMENSIONS, write_dimension)
    facts = _build_facts(
        staged, *(layer.open(name, written_files[name]) for name in DIMENSIONS)
    )
    written_files[FACT_TABLE] = layer.write(FACT_TABLE, facts)
    map_concurrently(layer.spark, DIMENSIONS, check_references)
    layer.commit(written_files)


def read_point_in_time_sales(layer: Layer) -> DataFrame:
    """Return the stored facts with the customer's country and product's category as of the order date."""
    snapshot = layer.snapshot()
    sales = snapshot.read(FACT_TABLE)
    for name, dimension in DIMENSIONS.items():
        sales = skew_join(sales, snapshot.read(name), dimension.key)
    customer_key, product_key = (dimension.key for dimension in DIMENSIONS.values())
    line_columns = "order_id", "item_id", "order_date", "status"
    return sales.select(
        *line_columns,
        *customer_key,
        "country",
        *product_key,
        "category",
        "quantity",
        "line_total",
    )


def _build_dimension_versions(
    dimension: Dimension, staged: Tables, extracts: Tables
) -> DataFrame:
    id_col = dimension.key[0]
    entity = dimension.entity
    history = build_scd2_history(
        STAGING_MODELS[entity](extracts[entity], keep=["extracted_on"]),
        id_col,
        dimension.tracked,
    )
    current = staged[entity].select(id_col, lit(0).alias("version"), *dimension.tracked)
    return history.unionByName(current, allowMissingColumns=True).withColumnRenamed(
        "version", dimension.version
    )


def _build_facts(
    staged: Tables, customer_versions: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return the order lines with their customer and product versions.

    The customer version is looked up once per order. The product version lookup shuffles the order lines, so it
    runs only for products that have changed at least once.
    """
    customer_dim, product_dim = DIMENSIONS.values()
    orders = _with_version(staged["orders"], customer_versions, customer_dim)
    latest_versions = product_versions.groupBy("product_id").agg(
        F.max(product_dim.version).alias("latest")
    )
    products = staged["products"].join(latest_versions, "product_id")

    def build_lines(product_filter: str) -> DataFrame:
        tables = {
            **staged,
            "orders": orders,
            "products": products.filter(product_filter),
        }
        return order_lines(tables, keep=[customer_dim.version, "latest"])

    unchanged = build_lines("latest <= 1").withColumn(
        product_dim.version, expr(f"IF(order_date >= {_MIN_DATE}, latest, 0)")
    )
    changed = _with_version(build_lines("latest > 1"), product_versions, product_dim)
    return changed.unionByName(unchanged).drop(
        "customer_name", "country", "product_name", "category", "latest"
    )


def _with_version(
    facts: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the version valid on the order date. Version 1 also covers all earlier dates; unmatched facts get 0."""
    id_col, version_col = dimension.key
    effective_from = when(col(version_col) == 1, expr(_MIN_DATE)).otherwise(
        col("valid_from")
    )
    history = versions.filter(col(version_col) > 0).select(
        id_col, version_col, effective_from.alias("since")
    )
    return (
        as_of_join(facts, history, id_col, "order_date", "since")
        .drop("since")
        .fillna(0, [version_col])
    )


def _count_invalid_references(
    facts: DataFrame, versions: DataFrame, keys: list[str]
) -> int:
    """Count facts that match zero or multiple dimension rows. Comparing key counts on both sides avoids a join."""
    counts = compare_row_frequencies(facts.select(keys), versions.select(keys))
    return counts.filter("right_copies != 1").agg(sum_or_zero("left_copies")).first()[0]
