"""Logistic regression with the fitted model stored as a small table of feature weights."""

from collections.abc import Mapping
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from martwright.sources.scratch import materialize
from martwright.sources.tables import literal_table


def fit_weights(
    examples: DataFrame, features: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Fit an intercept and one `weight` per `feature`. If either class has no examples, fit only the base rate."""
    feature_array = array([feature.cast("double") for feature in features.values()])
    training_df = materialize(
        examples.select(
            feature_array.alias("features"),
            col(label_col).cast("double").alias("label"),
        )
    )
    positives, negatives = training_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if positives and negatives:
        vectorized_df = training_df.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(vectorized_df)
        weights = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients, strict=True)),
        }
    else:
        weights = {"intercept": log((positives + 1) / (negatives + 1))}
    return literal_table(
        examples.sparkSession, weights.items(), "feature string, weight double"
    )


def probability(weights: DataFrame, features: Mapping[str, Column]) -> Column:
    inputs = {"intercept": lit(1), **features}
    margin = sum(
        inputs[row.feature].cast("double") * row.weight
        for row in sorted(weights.collect())
    )
    return 1 / (1 + exp(-margin))
