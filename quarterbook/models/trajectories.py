"""K-means clustering of organisations by FTE growth and volatility."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    struct,
)

from quarterbook.operators.histories import neighbour
from quarterbook.operators.vintages import BODY_COLUMNS, filter_positive_fte
from quarterbook.workspace import materialize

# Clip quarterly ratios to this range so that one merger or typo cannot dominate a body's features.
RATIO_LIMITS = (0.9, 1.1)
MIN_RATIOS = 8

# Clipping bounds the feature space to a grid of at most 201 by 101 cells of this width.
CELL_WIDTH = 0.001
RESTARTS = 10


def trajectory_features(ledger_df: DataFrame) -> DataFrame:
    """Compute each body's mean quarterly FTE ratio and mean absolute deviation from 1."""
    lower, upper = map(lit, RATIO_LIMITS)
    ratio = least(greatest(col("fte") / col("previous_fte"), lower), upper)
    return (
        filter_positive_fte(ledger_df)
        .withColumn("previous_fte", neighbour("fte", -1))
        .filter(isnotnull("previous_fte"))
        .groupBy(*BODY_COLUMNS)
        .agg(
            avg(ratio).alias("growth"),
            avg(F.abs(ratio - 1)).alias("movement"),
            count("*").alias("ratios"),
        )
        .filter(col("ratios") >= MIN_RATIOS)
        .drop("ratios")
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    initial_indices = np.random.default_rng(seed).choice(
        len(points), k, False, weights / weights.sum()
    )
    centroids = points[initial_indices]
    visited = set()
    while centroids.tobytes() not in visited:
        visited.add(centroids.tobytes())
        labels = _squared_distances(points, centroids).argmin(axis=1)
        new_centroids = centroids.copy()
        for cluster_id in np.unique(labels):
            mask = labels == cluster_id
            new_centroids[cluster_id] = np.average(
                points[mask], axis=0, weights=weights[mask]
            )
        centroids = new_centroids
    return centroids


def _fit_centroids(features_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means to count-weighted grid cells and return the best centroids, sorted by growth."""
    cell_columns = (F.round(col(name) / CELL_WIDTH) for name in ("growth", "movement"))
    grid = np.array(
        sorted(features_df.groupBy(*cell_columns).count().collect())
    ).reshape(-1, 3)
    points = grid[:, :2] * CELL_WIDTH
    weights = grid[:, 2]
    if len(points) <= num_clusters:
        return points.tolist() or [[1.0, 0.0]]
    fits = (
        _fit_k_means(points, weights, num_clusters, seed) for seed in range(RESTARTS)
    )
    best_fit = min(
        fits,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )
    return sorted(best_fit.tolist())


def cluster_trajectories(ledger_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each body with enough history a `cluster_id`, numbered from 0 by ascending growth."""
    features_df = materialize(trajectory_features(ledger_df))
    distances = (
        struct(
            hypot(col("growth") - growth, col("movement") - movement).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, (growth, movement) in enumerate(
            _fit_centroids(features_df, num_clusters)
        )
    )
    return features_df.withColumn(
        "cluster_id", array_min(array(*distances))["cluster_id"]
    )
