"""Evaluation of multiple clustering models on one dataset, sharing each pass across all models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from larder.operators.blocks import squared_distances, sum_over_blocks
from larder.operators.model import SegmentModel
from larder.operators.silhouette import block_silhouettes


@dataclass(frozen=True)
class ModelScore:
    """Evaluation metrics for one model on a dataset.

    Attributes:
        rows: The number of rows.
        clusters_used: The number of non-empty clusters.
        cost: The sum of squared distances from the scaled rows to their nearest centres.
        silhouette: The mean squared-distance silhouette, or None with fewer than two clusters.
    """

    rows: int
    clusters_used: int
    cost: float
    silhouette: float | None


def score_models(df: DataFrame, models: Sequence[SegmentModel]) -> list[ModelScore]:
    """Score models over the same features in two passes: cluster moments, then silhouettes."""
    if not models:
        return []
    points = df.select(*models[0].scaler.features)
    model_moments = _compute_moments(points, models)

    def sum_silhouettes(block: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(models))
        for index, (model, moments) in enumerate(zip(models, model_moments)):
            if moments.used > 1:
                scaled, labels, _ = _assign_clusters(model, block)
                mean_sq_distances = (
                    squared_distances(scaled, moments.centroids) + moments.spreads
                )
                sums[index] = block_silhouettes(
                    mean_sq_distances, labels, moments.counts
                ).sum()
        return sums

    totals = sum_over_blocks(points, sum_silhouettes, (len(models),)).tolist()
    row_count = int(model_moments[0].counts.sum())
    return [
        ModelScore(
            row_count,
            moments.used,
            moments.cost,
            total / row_count if moments.used > 1 else None,
        )
        for moments, total in zip(model_moments, totals)
    ]


def best_by_silhouette(scores: Sequence[ModelScore]) -> int | None:
    """Return the index of the highest silhouette (first on ties), or None if none is defined."""
    scored_indices = [
        index for index, score in enumerate(scores) if score.silhouette is not None
    ]
    return max(scored_indices, key=lambda index: scores[index].silhouette, default=None)


@dataclass(frozen=True)
class ClusterAgreement:
    """Agreement between a model's cluster assignments and those of a baseline model.

    Attributes:
        rows: The number of rows.
        cost: The sum of squared distances from the scaled rows to this model's nearest centres.
        adjusted_rand_index: 1 for identical clusterings up to relabelling, about 0 for random ones.
    """

    rows: int
    cost: float
    adjusted_rand_index: float


def compare_with_baseline(
    df: DataFrame, models: Sequence[SegmentModel]
) -> list[ClusterAgreement]:
    """Compare each model with the first, building all contingency tables in a single pass."""
    max_k = max(len(model.centres) for model in models)

    def build_contingency_tables(block: np.ndarray) -> np.ndarray:
        assignments = [_assign_clusters(model, block)[1:] for model in models]
        baseline_offsets = assignments[0][0] * max_k
        tables = [
            [
                np.bincount(baseline_offsets + labels, weights, max_k * max_k)
                for weights in (None, sq_distances)
            ]
            for labels, sq_distances in assignments
        ]
        return np.reshape(tables, shape)

    shape = (len(models), 2, max_k, max_k)
    totals = sum_over_blocks(
        df.select(*models[0].scaler.features), build_contingency_tables, shape
    )
    return [
        ClusterAgreement(
            int(counts.sum()), float(costs.sum()), adjusted_rand_index(counts)
        )
        for counts, costs in totals
    ]


def adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) using exact arithmetic."""

    def count_pairs(sizes: np.ndarray) -> int:
        return sum(math.comb(int(size), 2) for size in np.ravel(sizes))

    row_pairs = count_pairs(contingency.sum(axis=1))
    column_pairs = count_pairs(contingency.sum(axis=0))
    expected_index = Fraction(
        row_pairs * column_pairs, max(count_pairs(contingency.sum()), 1)
    )
    max_index = Fraction(row_pairs + column_pairs, 2)
    if max_index == expected_index:
        return 1.0
    return float(
        (count_pairs(contingency) - expected_index) / (max_index - expected_index)
    )


@dataclass(frozen=True)
class _Moments:
    """One model's per-cluster row count, centroid and mean squared distance to the centroid."""

    counts: np.ndarray
    centroids: np.ndarray
    spreads: np.ndarray
    cost: float

    @property
    def used(self) -> int:
        return int(np.count_nonzero(self.counts))


def _compute_moments(
    points: DataFrame, models: Sequence[SegmentModel]
) -> list[_Moments]:
    max_k = max(len(model.centres) for model in models)

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        sums = []
        for model in models:
            scaled, labels, sq_distances = _assign_clusters(model, block)
            residuals = scaled - np.array(model.centres)[labels]
            sums.append(
                [
                    np.bincount(labels, w, max_k)
                    for w in (None, sq_distances, *residuals.T)
                ]
            )
        return np.array(sums)

    totals = sum_over_blocks(
        points, aggregate_block, (len(models), 2 + len(points.columns), max_k)
    )
    model_moments = []
    for model, sums in zip(models, totals):
        counts, costs, *residual_sums = sums[:, : len(model.centres)]
        mean_residuals = np.array(residual_sums) / np.maximum(counts, 1)
        variances = np.maximum(
            costs / np.maximum(counts, 1) - np.square(mean_residuals).sum(axis=0), 0
        )
        model_moments.append(
            _Moments(
                counts, model.centres + mean_residuals.T, variances, float(costs.sum())
            )
        )
    return model_moments


def _assign_clusters(
    model: SegmentModel, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled block, cluster labels and squared distances to the nearest centre."""
    scaled = model.scaler.scale(block)
    sq_distances = squared_distances(scaled, np.array(model.centres))
    return scaled, sq_distances.argmin(axis=1), sq_distances.min(axis=1)
