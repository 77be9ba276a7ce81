"""Quarantine invalid source rows with a rejection reason so the remaining rows can pass the quality gates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from martwright.functions.logic import any_null, first_matching_label
from martwright.functions.text import normal_email
from martwright.operators.cleaning import (
    deduplicate_and_flag_conflicts,
    find_duplicate_keys,
)
from martwright.operators.joins import skew_join
from martwright.schemas import ENTITY_SCHEMAS, ORDER_STATUSES, ENTITY_ID_COLUMNS, Tables
from martwright.session import map_concurrently
from martwright.sources.warehouse import Warehouse


def _flag_duplicates(df: DataFrame, key_expr: Column, flag_column: str) -> DataFrame:
    """Set `flag_column` on rows with a duplicate `key_expr`. Only the duplicate keys are joined back."""
    keyed_df = df.withColumn("_value", key_expr)
    duplicate_keys = find_duplicate_keys(keyed_df, "_value").withColumn(
        flag_column, lit(True)
    )
    return skew_join(keyed_df, duplicate_keys, "_value", "left").drop("_value")


def with_rejection_reason(entity: str, source_df: DataFrame) -> DataFrame:
    """Deduplicate a source and add `reason`: the first validation rule a row fails, or null if it is valid."""
    required_columns = [
        name for name in ENTITY_SCHEMAS[entity].names if name != "created_at"
    ]
    df = deduplicate_and_flag_conflicts(
        source_df, ENTITY_ID_COLUMNS[entity], "_shares_id"
    )
    reasons = {
        "missing_value": any_null(required_columns),
        "duplicate_id": col("_shares_id"),
    }
    match entity:
        case "customers":
            df = _flag_duplicates(df, normal_email("email"), "_shares_email")
            reasons["duplicate_email"] = col("_shares_email")
        case "orders":
            reasons["invalid_status"] = ~col("status").isin(*ORDER_STATUSES)
        case "order_items":
            reasons["out_of_range"] = expr("quantity <= 0 OR unit_price <= 0")
        case "products":
            reasons["out_of_range"] = expr("unit_price <= 0 OR stock < 0")
    return df.select(*source_df.columns, first_matching_label(reasons).alias("reason"))


def quarantine_sources(sources: Tables, warehouse: Warehouse) -> tuple[Tables, Tables]:
    """Write each source's valid and rejected rows to the quarantine layer and return (valid, rejected).

    Both are partitions of the same table, so each source is validated and written only once.
    """

    def validate_and_write(entity: str) -> DataFrame:
        verdict = when(isnull("reason"), "kept").otherwise("rejected")
        validated_df = with_rejection_reason(entity, sources[entity]).withColumn(
            "verdict", verdict
        )
        return warehouse.quarantine.replace(
            entity,
            validated_df,
            partition_by="verdict",
            sort_by=[ENTITY_ID_COLUMNS[entity]],
            rebalance=False,
        )

    stored = map_concurrently(warehouse.spark, sources, validate_and_write)
    valid = {
        entity: df.filter("verdict = 'kept'").drop("verdict", "reason")
        for entity, df in stored.items()
    }
    rejected = {
        entity: df.filter("verdict = 'rejected'").drop("verdict")
        for entity, df in stored.items()
    }
    return valid, rejected
