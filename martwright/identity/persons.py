"""Identity resolution: merge each person's accounts into a golden record.

Neither name nor email is a sufficient match key: different people share names, and emails get reassigned. Two
accounts match if, at any time in their histories, they had

- the same name, and emails that are equal or one edit apart, or
- the same email and country, and names one edit apart.

Matching ignores case, accents, punctuation and the order of first and last name. Emails with different digits
never match, because mail providers use numbers to distinguish people with the same name.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    regexp_replace,
    struct,
    translate,
    when,
)

from martwright.functions.money import total
from martwright.functions.text import lower_case, null_if_empty
from martwright.models.staging import stage_customers
from martwright.operators.components import connected_components, build_star_edges
from martwright.operators.joins import skew_join
from martwright.operators.similarity import find_pairs_within_one_edit
from martwright.sources.scratch import materialize

ATTRIBUTES = ("first_name", "last_name", "email", "country")

# Translation table from accented Latin letters to their unaccented equivalents.
_ACCENTED_CHARS = "".join(
    c
    for c in map(chr, range(0xE0, 0x180))
    if c.islower() and len(unicodedata.normalize("NFD", c)) > 1
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def build_account_versions(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return every known version of each account. `extracted_on` is null for the current version."""
    versions = customers.unionByName(extracts, allowMissingColumns=True)
    staged = stage_customers(versions, keep=["created_at", "extracted_on"])
    return staged.withColumns({name: null_if_empty(col(name)) for name in ATTRIBUTES})


def _normalize_for_matching(column: str) -> Column:
    return null_if_empty(
        regexp_replace(
            translate(lower_case(column), _ACCENTED_CHARS, _UNACCENTED_CHARS),
            r"[^\p{L}\p{N}]",
            "",
        )
    )


def assign_persons(versions: DataFrame) -> DataFrame:
    """Map each `customer_id` to a `person_id`, the smallest id among that person's accounts."""
    distinct_versions = versions.select("customer_id", *ATTRIBUTES).distinct()
    normalized = distinct_versions.withColumns(
        {
            name: _normalize_for_matching(name)
            for name in ("first_name", "last_name", "country")
        }
    )
    match_keys = materialize(
        normalized.dropna(subset=["first_name", "last_name", "email"])
        .withColumn(
            "name",
            expr(
                "least(first_name, last_name) || ' ' || greatest(first_name, last_name)"
            ),
        )
        .selectExpr(
            "customer_id",
            "stack(2, 'name:' || name || ':' || regexp_replace(email, '[^0-9]', ''), email,"
            " 'email:' || country || ':' || email, name) AS (exact, similar)",
        )
        .dropna()
    )
    shared_blocks = (
        match_keys.groupBy("exact")
        .agg(expr("min(customer_id) < max(customer_id) AS shared"))
        .filter("shared")
    )
    match_keys = materialize(skew_join(match_keys, shared_blocks, "exact", "left_semi"))
    variants = match_keys.groupBy("exact", "similar").agg(
        F.min("customer_id").alias("customer_id")
    )
    fuzzy_edges = find_pairs_within_one_edit(
        variants, "similar", same=["exact"]
    ).select("a.customer_id", "b.customer_id")
    edges = build_star_edges(match_keys, "customer_id", ["exact", "similar"]).union(
        fuzzy_edges
    )
    return (
        versions.select("customer_id")
        .distinct()
        .join(
            connected_components(edges).toDF("customer_id", "person_id"),
            "customer_id",
            "left",
        )
        .withColumn("person_id", coalesce("person_id", "customer_id"))
    )


def build_golden_records(versions: DataFrame, person_mapping: DataFrame) -> DataFrame:
    """Build one row per person from the latest non-null value of each attribute. Ties go to the oldest account."""
    is_current = isnull("extracted_on")
    precedence = struct(is_current, "extracted_on", bitwise_not("customer_id"))
    return (
        versions.join(person_mapping, "customer_id")
        .groupBy("person_id")
        .agg(
            *[
                max_by(name, when(isnotnull(name), precedence)).alias(name)
                for name in ATTRIBUTES
            ],
            F.min("created_at").alias("created_at"),
            count_distinct("customer_id").alias("accounts"),
            count_if(is_current).alias("current_accounts"),
        )
    )


def build_person_mart(
    sales: DataFrame, person_mapping: DataFrame, golden_records: DataFrame
) -> DataFrame:
    """Aggregate sales per person, with golden record name and country. Order ids count once across their accounts."""
    totals = (
        skew_join(sales, person_mapping, "customer_id")
        .groupBy("person_id")
        .agg(
            count_distinct("customer_id").alias("buying_accounts"),
            count_distinct("order_id").alias("total_orders"),
            total("line_total").alias("total_revenue"),
        )
    )
    person_attributes = golden_records.selectExpr(
        "person_id", "first_name || ' ' || last_name AS name", "country"
    )
    return person_attributes.join(totals, "person_id")
