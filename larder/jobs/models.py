"""Model management jobs: k selection, stability checks, refinement, inference and export."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, posexplode

from larder.jobs.run import Run, require_distinct_tables
from larder.operators.columns import require_columns
from larder.operators.comparison import (
    best_by_silhouette,
    compare_with_baseline,
    score_models,
)
from larder.operators.kmeans import (
    KMeansSettings,
    describe_clusters,
    fit_models,
    refine_model,
)
from larder.operators.mart import prepare_training_data
from larder.operators.model import SegmentModel
from larder.sources.mllib import VECTOR_COLUMNS, export_model, from_pipeline
from larder.sources.models import (
    load_model,
    iter_model_batches,
    load_latest_model,
    register_model,
    save_model,
)
from larder.sources.tables import Table
from larder.spec import NUTRITION, DatasetSpec
from larder.workspace import cache_temporarily, run_concurrently, create_small_dataframe

_MODELS_PER_PASS = 16
_FIT_SCHEMA = "rows_for_training BIGINT, centres ARRAY<ARRAY<DOUBLE>>, cost DOUBLE"


def choose_k(
    mart: Table,
    model_path: str,
    k_values: Iterable[int],
    *,
    random_state: int = KMeansSettings.random_state,
    n_init: int = 3,
    spec: DatasetSpec = NUTRITION,
) -> DataFrame:
    """Fit and score a model for each k, and save the one with the highest silhouette score.

    Each k uses the lowest-cost of ``n_init`` fits, all initialised from the full dataset, to avoid
    poor local optima. Returns one row per k. Ties go to the smallest k; if all rows are identical,
    no model is selected.
    """
    k_values = sorted(set(k_values))
    with cache_temporarily(_read_training_features(mart, spec)) as features_df:
        candidates = [
            KMeansSettings(k, random_state + n) for k in k_values for n in range(n_init)
        ]
        fitted_models = fit_models(features_df, spec.features, candidates)
        fits_by_k = batched(
            zip(fitted_models, score_models(features_df, fitted_models)), n_init
        )
    models, scores = zip(
        *[min(fits, key=lambda fit: fit[1].cost) for fits in fits_by_k]
    )
    best_index = best_by_silhouette(scores)
    if best_index is not None:
        save_model(mart.spark, models[best_index], model_path)
    rows = [
        (
            k,
            score.rows,
            model.centres,
            score.cost,
            score.silhouette,
            index == best_index,
        )
        for index, (k, model, score) in enumerate(zip(k_values, models, scores))
    ]
    return create_small_dataframe(
        mart.spark, rows, f"k INT, {_FIT_SCHEMA}, silhouette DOUBLE, chosen BOOLEAN"
    )


def check_stability(
    mart: Table,
    random_states: Iterable[int],
    *,
    k: int = KMeansSettings.k,
    spec: DatasetSpec = NUTRITION,
) -> DataFrame:
    """Fit once per random state and return each fit's adjusted Rand index against the first.

    Clusters that vary with the seed reflect initialisation rather than structure in the data.
    """
    candidates = [KMeansSettings(k, random_state) for random_state in random_states]
    with cache_temporarily(_read_training_features(mart, spec)) as features_df:
        models = fit_models(features_df, spec.features, candidates)
        results = compare_with_baseline(features_df, models)
    rows = [
        (
            settings.random_state,
            result.rows,
            model.centres,
            result.cost,
            result.adjusted_rand_index,
        )
        for settings, model, result in zip(candidates, models, results)
    ]
    return create_small_dataframe(
        mart.spark, rows, f"random_state INT, {_FIT_SCHEMA}, agreement DOUBLE"
    )


def refine_latest_model(
    mart: Table, registry: Table, *, spec: DatasetSpec = NUTRITION
) -> DataFrame:
    """Warm-start from the latest model, refit on ``mart`` and add the result to ``registry``.

    Returns one row per centre. Cluster ids are preserved, and earlier models are unchanged.
    """
    latest_model = load_latest_model(registry.read(), spec.features)
    with cache_temporarily(_read_training_features(mart, spec)) as features_df:
        model, iterations = refine_model(features_df, latest_model)
        clusters = describe_clusters(features_df, model)
    register_model(registry, model, Run.start().started_at)
    cluster_stats = [(0, 0.0, iterations)] * len(model.centres)
    for cluster in clusters:
        cluster_stats[cluster.cluster_id] = (cluster.count, cluster.cost, iterations)
    return model.centre_table(
        mart.spark, cluster_stats, "cluster_count BIGINT, cost DOUBLE, rounds INT"
    )


def store_assignments(
    mart: Table, model_path: str, assignments: Table, columns: Sequence[str]
) -> None:
    """Overwrite ``assignments`` with the mart's ``columns`` and cluster ids from a saved model."""
    require_distinct_tables(mart, assignments)
    model = load_model(mart.spark, model_path)
    mart_df = mart.read()
    require_columns(mart_df, [*columns, *model.scaler.features], mart.name)
    assignments.replace(model.assign(mart_df).select(*columns, "cluster_id"))


def export_models(
    registry: Table, mart: Table, output_dir: str, *, spec: DatasetSpec = NUTRITION
) -> DataFrame:
    """Export each model to ``<output_dir>/model-<id>`` in MLlib format and test it on ``mart``.

    Returns each reloaded centre in original units, with the number of rows MLlib assigns to it.
    """
    spark, rows = mart.spark, []

    def export_and_load(model_id: int, model: SegmentModel) -> PipelineModel:
        export_model(spark, model, f"{output_dir}/model-{model_id}")
        return PipelineModel.load(f"{output_dir}/model-{model_id}")

    for models in iter_model_batches(registry.read(), spec.features, _MODELS_PER_PASS):
        pipelines = run_concurrently(
            spark, [partial(export_and_load, *item) for item in models.items()]
        )
        sizes = _cluster_sizes(_read_training_features(mart, spec), pipelines)
        for index, (model_id, model) in enumerate(
            zip(models, map(from_pipeline, pipelines))
        ):
            rows += [
                (
                    model_id,
                    cluster_id,
                    *model.scaler.unscale(centre),
                    sizes.get((index, cluster_id), 0),
                )
                for cluster_id, centre in enumerate(model.centres)
            ]
    centre_fields = ", ".join(f"centre_{feature} DOUBLE" for feature in spec.features)
    schema = f"model_id BIGINT, cluster_id INT, {centre_fields}, cluster_count BIGINT"
    return create_small_dataframe(spark, rows, schema)


def _cluster_sizes(
    features_df: DataFrame, pipelines: Sequence[PipelineModel]
) -> dict[tuple[int, int], int]:
    """Count rows per (pipeline index, cluster id) in a single pass."""
    prediction_columns = [f"_cluster{index}" for index in range(len(pipelines))]
    for column, pipeline in zip(prediction_columns, pipelines):
        predictions_df = pipeline.transform(features_df).drop(*VECTOR_COLUMNS)
        features_df = predictions_df.withColumnRenamed("cluster_id", column)
    counts_df = (
        features_df.select(posexplode(array(*prediction_columns)))
        .groupBy("pos", "col")
        .count()
    )
    return {
        (index, cluster_id): count for index, cluster_id, count in counts_df.collect()
    }


def _read_training_features(mart: Table, spec: DatasetSpec) -> DataFrame:
    return prepare_training_data(mart.read(), spec, mart.name).select(*spec.features)
