"""K-means model fitting and cluster summary statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.errors import TrainingDataError
from larder.functions.sql_text import array_sql, quote_identifier
from larder.operators.model import Scaler, SegmentModel, fit_scaler
from larder.workspace import run_concurrently

MAX_ITERATIONS = 20

# A fit has converged when no centre moves farther than this.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters: the number of clusters and the random seed."""

    k: int = 5
    random_state: int = 42

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError(f"k must be at least 2, but is {self.k}")


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True)
class ClusterSummary:
    """Summary statistics for the rows assigned to one cluster.

    Attributes:
        cluster_id: Index of the cluster's centre in the model.
        count: Number of rows in the cluster.
        means: Feature means, in original units.
        centroid: Feature means, in scaled units.
        spread: Mean squared distance to the centroid, in scaled units.
        cost: Sum of squared distances to the model's centre, in scaled units.
    """

    cluster_id: int
    count: int
    means: Sequence[float]
    centroid: Sequence[float]
    spread: float
    cost: float


def fit_kmeans(
    rows: DataFrame, scaler: Scaler, settings: KMeansSettings
) -> SegmentModel:
    """Fit MLlib k-means on the scaled rows. Fewer than k distinct points yield fewer centres."""
    vectors_df = scaler.transform(rows).select(
        array_to_vector(expr(array_sql(map(quote_identifier, scaler.columns)))).alias(
            "features"
        )
    )
    # The block solver, which MLlib would pick, fails when initialisation finds fewer than k centres.
    estimator = KMeans(
        k=settings.k,
        seed=settings.random_state,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        solver="row",
    )
    return SegmentModel.of(scaler, estimator.fit(vectors_df).clusterCenters())


def fit_models(
    rows: DataFrame, features: Sequence[str], candidates: Sequence[KMeansSettings]
) -> list[SegmentModel]:
    """Fit each candidate independently with a shared scaler. Cache ``rows`` if fitting several."""
    scaler, row_count = fit_scaler(rows, features)
    if not row_count:
        raise TrainingDataError("There are no rows to train on")
    fit_tasks = [partial(fit_kmeans, rows, scaler, settings) for settings in candidates]
    return run_concurrently(rows.sparkSession, fit_tasks)


def describe_clusters(rows: DataFrame, model: SegmentModel) -> list[ClusterSummary]:
    """Summarise the non-empty clusters of ``rows`` under ``model`` in one pass, ordered by id."""
    scaled_columns = [quote_identifier(column) for column in model.scaler.columns]
    summaries_df = (
        model.assign(rows)
        .groupBy("cluster_id")
        .agg(
            expr("count(*)"),
            expr(
                array_sql(
                    f"avg({quote_identifier(feature)})"
                    for feature in model.scaler.features
                )
            ),
            expr(array_sql(f"avg({column})" for column in scaled_columns)),
            expr(" + ".join(f"var_pop({column})" for column in scaled_columns)),
            expr("sum(distance * distance)"),
        )
    )
    return [ClusterSummary(*summary) for summary in sorted(summaries_df.collect())]


def refine_model(rows: DataFrame, model: SegmentModel) -> tuple[SegmentModel, int]:
    """Warm-start Lloyd's algorithm from ``model``; return the new model and the iteration count.

    MLlib's estimator does not accept initial centres. A warm start preserves cluster ids, and the
    centre of an empty cluster is left unchanged. Cache ``rows``: each iteration is one pass.
    """
    centroid = expr(
        array_sql(f"avg({quote_identifier(column)})" for column in model.scaler.columns)
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        centroids_by_id = dict(
            model.assign(rows).groupBy("cluster_id").agg(centroid).collect()
        )
        centres = [
            centroids_by_id.get(index, old) for index, old in enumerate(model.centres)
        ]
        max_shift = max(map(math.dist, centres, model.centres))
        model = SegmentModel.of(model.scaler, centres)
        if max_shift <= TOLERANCE:
            break
    return model, iteration
