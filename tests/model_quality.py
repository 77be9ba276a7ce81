"""Model quality metrics, computed outside Spark on holdout data."""

import numpy as np
import pandas as pd
import pyarrow as pa

from martwright.plain_sql import read_plain_sql

CUTOFF = pd.Timestamp("2025-10-01")


def read_dated_sales(connection) -> pd.DataFrame:
    sales = (
        pa.table(connection.sql(read_plain_sql("sales")))
        .to_pandas()
        .dropna(subset="order_date")
    )
    return sales.assign(order_date=pd.to_datetime(sales.order_date))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def evaluate_segments(segments: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of customers assigned to their nearest centroid and the unexplained variance ratio."""
    features = np.log1p(
        segments[["recency_days", "total_orders", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assigned_sq_dist = (
        (features - features.groupby(segments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    centroids = features.groupby(segments.segment).mean().to_numpy()
    nearest_sq_dist = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    return (
        assigned_sq_dist <= nearest_sq_dist + 1e-9
    ).mean(), assigned_sq_dist.sum() / (features**2).to_numpy().sum()


def count_recommendation_hits(
    result: pd.DataFrame, sales: pd.DataFrame
) -> tuple[int, int]:
    """Count recommendations purchased in the holdout period, for the model and for a popularity baseline."""
    train_sales = sales[sales.order_date < CUTOFF]
    holdout = set(
        sales[sales.order_date >= CUTOFF][["customer_id", "product_id"]].itertuples(
            index=False, name=None
        )
    )
    buyer_counts = train_sales.groupby("product_id").customer_id.nunique()
    popular_products = buyer_counts.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()
    baseline = {
        (customer, product)
        for customer, purchased in train_sales.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [
            product
            for product in popular_products[: len(purchased) + 10]
            if product not in purchased
        ][:10]
    }
    return len(
        holdout & set(zip(result.customer_id, result.product_id, strict=True))
    ), len(holdout & baseline)


def forecast_error_ratio(result: pd.DataFrame, sales: pd.DataFrame) -> float:
    """Return the forecast's absolute error relative to a baseline of each category's prior-year daily mean."""
    prior_year_sales = sales[
        sales.order_date.between(
            CUTOFF - pd.Timedelta(days=364), CUTOFF, inclusive="left"
        )
    ]
    daily_means = (
        prior_year_sales.groupby(
            prior_year_sales.category.fillna("none")
        ).quantity.sum()
        / 364
    )
    baseline = result.category.fillna("none").map(daily_means).fillna(0)
    return (result.forecast_units - result.actual_units).abs().sum() / (
        baseline - result.actual_units
    ).abs().sum()
