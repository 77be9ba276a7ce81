"""Predict a product's category from the words in its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    mode,
    regexp_extract_all,
    struct,
)

from martwright.functions.text import lower_case, null_if_empty, trim_spaces
from martwright.operators.joins import skew_join
from martwright.sources.warehouse import Layer


def prepare_named_products(products: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return named products, marking categorized ones absent from the first extract as `held_out` from training."""
    first_extract_date = extracts.agg(F.min("extracted_on")).first()[0]
    first_extract = extracts.filter(col("extracted_on") == first_extract_date).select(
        "product_id", "extracted_on"
    )
    return (
        products.select(
            "product_id",
            *[
                null_if_empty(trim_spaces(name)).alias(name)
                for name in ("name", "category")
            ]
        )
        .filter("name IS NOT NULL")
        .join(first_extract, "product_id", "left")
        .selectExpr(
            "product_id",
            "name",
            "category",
            "category IS NOT NULL AND extracted_on IS NULL AS held_out",
        )
    )


def train(products: DataFrame, layer: Layer) -> None:
    """Store a vote weight per word and category: the squared share of that category among names with the word.

    Squaring lets one discriminative word outweigh several common ones, such as colours. Each word's total count
    is smoothed by adding one, so that a word seen only once does not get full confidence.
    """
    counts = (
        products.select(_explode_name_words(), "category")
        .groupBy("word", "category")
        .count()
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("names"))
    votes = skew_join(counts, word_totals, "word").selectExpr(
        "word", "category", "CAST(pow(count / (names + 1), 2) AS decimal(8,7)) AS vote"
    )
    layer.replace(
        "votes", votes, commonest=products.agg(mode("category", True)).first()[0]
    )


def suggest_categories(products: DataFrame, layer: Layer) -> DataFrame:
    """Add `suggested_category`: the top-voted category, or the most frequent if all words are out of vocabulary."""
    model = layer.snapshot()
    predictions = (
        skew_join(
            products.select("name").distinct().select("name", _explode_name_words()),
            model.read("votes"),
            "word",
        )
        .groupBy("name", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("name")
        .agg(
            min_by("category", struct(-col("votes"), "category")).alias(
                "suggested_category"
            )
        )
    )
    category_or_default = coalesce(
        "suggested_category", lit(model.files("votes").notes["commonest"])
    )
    return skew_join(products, predictions, "name", "left").withColumn(
        "suggested_category", category_or_default
    )


def _explode_name_words() -> Column:
    words = regexp_extract_all(lower_case("name"), lit(r"[\p{L}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")
