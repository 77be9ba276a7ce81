"""Interpretable text quality classifier based on an additive model of lookup tables."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from martwright.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from martwright.llm.execution import Columns, stored, with_computed_columns
from martwright.llm.labels import MAX_LABELLED_ROWS, bottom_k_prefilter
from martwright.llm.text_measures import extract_text_features
from martwright.sources.scratch import release_materialized

# Below 0.5, because dropping a good document costs more than keeping a borderline one.
ACCEPT_THRESHOLD = 0.3


def fit_quality_model(
    examples: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    boosting_params: BoostingParams | None = None,
) -> AdditiveModel:
    """Fit a model on `text` and `label` (1 for good, 0 for bad). Rows with a null or any other label are ignored.

    Features are extracted on the executors. Only the features of at most `max_rows` distinct examples, sampled by
    hash, are collected for boosting, so duplicates count once and the model does not depend on partitioning. With
    no examples, every text scores 0.5.
    """
    feature_names = list(extract_text_features([]))
    valid_examples = examples.select("text", col("label").cast("double")).filter(
        col("label").isin(0, 1)
    )
    schema = ", ".join(f"{name} double" for name in feature_names)
    features = with_computed_columns(
        valid_examples,
        lambda texts: list(extract_text_features(texts).values()),
        schema,
    ).drop("text")
    distinct_features = stored(
        features.distinct().withColumn("draw", xxhash64(*feature_names))
    )
    candidates = distinct_features.filter(
        bottom_k_prefilter(col("draw"), distinct_features.count(), max_rows)
    )
    sample = candidates.orderBy("draw", "label").limit(max_rows).toArrow()
    release_materialized(distinct_features)
    return fit_additive_model(
        {name: sample[name].to_numpy() for name in feature_names},
        sample["label"].to_numpy(),
        boosting_params,
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add a quality `score` from 0 to 1, and `predicted`: 1 if the score is at least `threshold`, else 0.

    `weakest_term` is the feature or feature pair with the lowest contribution; ties go to the first. A null or
    empty text is scored as usual, with all features 0. Does not trigger a shuffle.
    """
    term_names = np.array([" & ".join(term.features) for term in model.terms], object)

    def score_batch(texts: list[bytes]) -> Columns:
        contributions = model.contributions(extract_text_features(texts))
        scores = model.probability(contributions)
        return (
            scores,
            (scores >= threshold).astype(np.int32),
            term_names[contributions.argmin(axis=0)],
        )

    return with_computed_columns(
        docs, score_batch, "score double, predicted int, weakest_term string"
    )
