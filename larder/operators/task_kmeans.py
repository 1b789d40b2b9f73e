"""In-memory k-means on a bounded number of points within a single task."""

from __future__ import annotations

import numpy as np

from larder.operators.blocks import squared_distances
from larder.operators.kmeans import MAX_ITERATIONS, TOLERANCE


def fit_best_labels(
    points: np.ndarray, weights: np.ndarray, random_draws: np.ndarray
) -> np.ndarray:
    """Return the cluster labels of the lowest-cost run; ``weights`` are the point frequencies.

    ``random_draws`` holds an exponential random number per run, initial centroid and point.
    """
    points = np.asfortranarray(points)
    runs = [
        _run_lloyd(points, weights, _init_kmeans_plus_plus(points, weights, run_draws))
        for run_draws in random_draws
    ]
    return min(runs, key=lambda run: run[0])[1]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, random_draws: np.ndarray
) -> np.ndarray:
    """Choose distinct initial centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Taking the minimum draw-to-weight ratio samples each point in proportion to its weight.
    """
    centroid_indices, sampling_weights = [], weights
    for draw in random_draws:
        if len(eligible := np.flatnonzero(sampling_weights)):
            centroid_indices.append(
                eligible[(draw[eligible] / sampling_weights[eligible]).argmin()]
            )
            sampling_weights = weights * squared_distances(
                points, points[centroid_indices]
            ).min(axis=1)
    return points[centroid_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(MAX_ITERATIONS):
        sq_distances = squared_distances(points, centroids)
        labels = sq_distances.argmin(axis=1)
        membership = weights * (labels == np.arange(len(centroids))[:, None])
        sizes = membership.sum(axis=1, keepdims=True)
        new_centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
        if np.linalg.norm(new_centroids - centroids, axis=1).max() <= TOLERANCE:
            break
        centroids = new_centroids
    return weights @ sq_distances.min(axis=1), labels
