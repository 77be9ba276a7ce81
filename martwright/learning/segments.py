"""Customer segmentation using k-means on recency, order count and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Layer

MEASURES = ("recency_days", "total_orders", "revenue")


def train(
    profiles: DataFrame, layer: Layer, n_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means and save the scaling statistics and centroids. Segments are numbered by ascending revenue."""
    spark = layer.spark
    means, stddevs = (
        [agg_func(_log_scale(name)) for name in MEASURES]
        for agg_func in (avg, stddev_pop)
    )
    scaling = profiles.agg(
        array(means).alias("means"), array(stddevs).alias("deviations")
    ).first()
    centroids = []
    if scaling.means[0] is not None:
        features_df = profiles.select(
            array_to_vector(array(_standardize_features(scaling))).alias("features")
        )
        fitted_centroids = (
            KMeans(k=n_segments, seed=seed, maxIter=100, tol=5e-3)
            .fit(features_df)
            .clusterCenters()
        )
        centroids = sorted(
            (centroid.tolist() for centroid in fitted_centroids),
            key=lambda centroid: centroid[::-1],
        )
    tables = {
        "scaling": literal_table(
            spark, [scaling], "means array<double>, deviations array<double>"
        ),
        "centres": literal_table(
            spark, enumerate(centroids), "segment int, centre array<double>"
        ),
    }
    layer.commit({name: layer.write(name, df) for name, df in tables.items()})


def assign(profiles: DataFrame, layer: Layer) -> DataFrame:
    """Add a `segment` column with the index of the nearest saved centroid."""
    model = layer.snapshot()
    features = _standardize_features(model.read("scaling").first())
    distances = [
        sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, row.centre, strict=True)
        )
        for row in sorted(model.read("centres").collect())
    ]
    distance_array = array(distances).cast("array<double>")
    return profiles.withColumn(
        "segment",
        array_position(distance_array, array_min(distance_array)).cast("int") - 1,
    )


def _log_scale(measure: str) -> Column:
    """Log-transform a measure so that a few very large accounts do not form their own segments."""
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))


def _standardize_features(scaling: Row) -> list[Column]:
    return [
        (_log_scale(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            MEASURES, scaling.means, scaling.deviations, strict=True
        )
    ]
