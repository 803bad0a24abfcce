"""K-means clustering over the full dataset, using one aggregation per iteration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]

# Differences up to this size are floating-point error from computing a mean.
_EPSILON = 1e-12
# Each iteration reduces inertia, so only numerical noise could prevent convergence by this limit.
_MAX_PASSES = 1000


def standardize_features(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance, or as 0 if it is constant.

    NaN and infinity, which sort above all numbers, are replaced with the maximum finite value.
    """
    finite_features = {
        name: F.when(F.abs(value) < float("inf"), value)
        for name, value in features.items()
    }
    stats = rows.agg(
        *[
            F.array(F.avg(value), F.stddev_pop(value), F.max(value))
            for value in finite_features.values()
        ]
    ).first()
    scaled_features = {
        name: (
            (F.coalesce(value, F.lit(max_value)) - mean) / stddev
            if stddev and stddev > _EPSILON
            else F.lit(0.0)
        )
        for (name, value), (mean, stddev, max_value) in zip(
            finite_features.items(), stats
        )
    }
    return rows.withColumns(scaled_features)


def fit_k_means(
    points: DataFrame,
    features: Sequence[str],
    start: Column,
    k: int,
    tolerance: float = 0.02,
) -> Column:
    """Fit k-means from the initial labels in ``start`` and return the cluster label expression.

    Inertia never increases between iterations. Fitting stops when the fraction of points closer to
    another cluster's centroid than to their own is at most ``tolerance``. Only the centroids and
    their counts are collected to the driver.
    """
    labels = start
    means, _ = _compute_centroids(points, features, labels, labels)
    for _ in range(_MAX_PASSES):
        if not means:
            return labels
        centroids = _reseed_empty_clusters(points, features, means, k)
        next_labels = _nearest_centroid(features, centroids)["label"]
        next_means, reassigned_fraction = _compute_centroids(
            points, features, next_labels, labels
        )
        if reassigned_fraction <= tolerance and len(centroids) == len(means) == len(
            next_means
        ):
            return labels
        labels, means = next_labels, next_means
    raise ArithmeticError(f"the segments did not settle in {_MAX_PASSES} passes")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], labels: Column, previous_labels: Column
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of points whose label changed."""
    clusters = (
        points.select(
            *features, labels.alias("label"), previous_labels.alias("earlier")
        )
        .groupBy("label")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("points"),
            F.count_if(F.col("label") != F.col("earlier")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(c.moved for c in clusters) / max(
        1, sum(c.points for c in clusters)
    )
    return {cluster.label: cluster.mean for cluster in clusters}, reassigned_fraction


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], means: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from all centroids.

    Stops early once every point coincides with a centroid.
    """
    centroids = dict(means)
    for label in sorted(set(range(k)) - set(means)):
        nearest_distance = _nearest_centroid(features, centroids)["distance"]
        max_distance, farthest_point = points.agg(
            F.max(F.struct(nearest_distance, F.array(*features)))
        ).first()[0]
        if max_distance <= _EPSILON**2:
            break
        centroids[label] = farthest_point
    return centroids


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``label``."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    ]
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]
