"""Brute-force NumPy reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd

from tests.support import FEATURES


def read_pandas_table(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def filter_valid_rows(pdf, spec):
    in_range_masks = [
        pdf[feature].between(*spec.ranges[feature]) for feature in spec.features
    ]
    return pdf[np.logical_and.reduce(in_range_masks)]


def fit_standardizer(values):
    """Return a function that scales by the mean and sample standard deviation of ``values``."""
    values = np.asarray(values, float)
    stds = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0, ddof=1), np.inf)
    return lambda x: (np.asarray(x, float) - values.mean(axis=0)) / stds


def standardize(values):
    return fit_standardizer(values)(values)


def scale_with_latest_model(data_dir, pdf):
    """Return the features scaled by the latest saved model, its centroids and its table row."""
    model = (
        read_pandas_table(data_dir, "kmeans_models").sort_values("model_id").iloc[-1]
    )
    stds = np.where(model.feature_stds > 0, model.feature_stds, np.inf)
    return (
        (pdf[FEATURES].to_numpy() - model.feature_means) / stds,
        np.stack(model.centres),
        model,
    )


def squared_distances(points, targets):
    return sum(
        (points[:, None, i] - targets[None, :, i]) ** 2 for i in range(points.shape[1])
    )


def cost(points, centroids):
    return squared_distances(points, centroids).min(axis=1).sum()


def wcss_from_labels(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def wcss_from_profile(points, means, counts):
    """Derive the within-cluster sum of squares from the total and the cluster means and sizes."""
    return (points**2).sum() - (np.asarray(counts) * (means**2).sum(axis=1)).sum()


def run_lloyd_kmeans(points, centroids):
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 21):
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = centroids.copy()
        for label in np.unique(labels):
            updated[label] = points[labels == label].mean(axis=0)
        max_shift = np.linalg.norm(updated - centroids, axis=1).max()
        centroids = updated
        if max_shift <= 1e-4:
            break
    return centroids, iteration


def best_kmeans_cost(points, k):
    rng = np.random.default_rng(1)
    costs = []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (sq_dists := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        costs.append(cost(points, run_lloyd_kmeans(points, centroids)[0]))
    return min(costs)


def silhouette_scores(distances, labels):
    """Compute each row's silhouette coefficient from the full pairwise distance matrix."""
    cluster_masks = {label: labels == label for label in np.unique(labels)}
    scores = []
    for row, label in zip(distances, labels):
        n_peers = cluster_masks[label].sum() - 1
        a = row[cluster_masks[label]].sum() / max(n_peers, 1)
        b = min(
            row[mask].mean() for other, mask in cluster_masks.items() if other != label
        )
        scores.append((b - a) / max(a, b) if n_peers and a != b else 0.0)
    return np.array(scores)


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index by comparing every pair of rows."""
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        (labels[:, None] == labels)[pairs] for labels in (labels_a, labels_b)
    )
    expected_index = same_in_a.mean() * same_in_b.mean()
    max_index = (same_in_a.mean() + same_in_b.mean()) / 2
    return ((same_in_a & same_in_b).mean() - expected_index) / (
        max_index - expected_index
    )


def neighbours(ids, points, k):
    """Return each point's ``k`` nearest neighbours as (id, rank, neighbour id, distance) rows."""
    ids = np.asarray(ids, object)
    id_ranks = np.argsort(np.argsort(ids))
    rows = []
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        order = np.lexsort((id_ranks, distances))
        for rank, neighbour in enumerate(order[order != index][:k], start=1):
            rows.append((ids[index], rank, ids[neighbour], float(distances[neighbour])))
    return rows


def within_rank_error(values, estimate, quantile, relative_error):
    values = np.asarray(values)
    return (
        estimate in values
        and (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
        and (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1
    )
