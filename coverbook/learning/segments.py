"""Customer segmentation using k-means on contract count, coverage days and earned premium."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    when,
)

from coverbook.sources.workspace import checkpoint_summary

FEATURE_COLUMNS = ("contracts", "active_days", "earned_premium")


def with_segments(customers: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add `segment`, numbered from 0 by ascending premium. Materialize `customers` first, as it is read three times.

    Customers with identical features are aggregated into one weighted point, and the fit uses every distinct point.
    """
    if num_segments < 2:
        raise ValueError("there must be at least two segments")
    features = _standardize_features(customers)
    grouped = customers.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("customers"))
    points = checkpoint_summary(
        grouped.select(array_to_vector(array(*features)).alias("features"), "customers")
    )
    if points.count() < 2:
        # All customers have identical features, and Spark's k-means cannot initialize from a single point.
        return customers.withColumn("segment", lit(0).cast("bigint"))

    # Spark's default initialization ignores weights and favours isolated outliers, so also try random initialization.
    kmeans = KMeans(
        k=num_segments, weightCol="customers", seed=seed, maxIter=100, tol=0.01
    )
    models = [
        kmeans.fit(points, {kmeans.initMode: init_mode})
        for init_mode in ("k-means||", "random")
    ]
    best_model = min(
        models,
        key=lambda m: (-sum(map(bool, m.summary.clusterSizes)), m.summary.trainingCost),
    )
    centroids = sorted(
        (c.tolist() for c in best_model.clusterCenters()), key=lambda c: c[::-1]
    )
    distances = array(
        *(
            sum((f - c) ** 2 for f, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return customers.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Log-transform each feature and scale it to zero mean and unit variance. Constant features become 0."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stddev_exprs = [
        when(F.min(col) < F.max(col), stddev_pop(col)) for col in log_features
    ]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*stddev_exprs)
    ).first()
    return [
        (col - mean) / stddev if stddev else col * 0
        for col, mean, stddev in zip(log_features, means, stddevs)
    ]
