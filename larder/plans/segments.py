"""Queries that apply saved models without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.text import has_text
from larder.jobs.cluster import PROFILE_FILE
from larder.jobs.models import export_models
from larder.operators import segments, silhouette
from larder.operators.comparison import score_models
from larder.operators.ingest import valid_typed_rows
from larder.operators.kmeans import describe_clusters
from larder.operators.lookup import lookup_join
from larder.operators.mart import conform_to_spec
from larder.operators.model import SegmentModel
from larder.sources import models, names
from larder.sources.artefacts import write_profile
from larder.sources.line_archive import archive_records
from larder.sources.tables import ParquetTable, read_table
from larder.spec import NUTRITION
from larder.workspace import checkpoint_rows, new_work_folder, create_small_dataframe

_MODELS_PER_PASS = 1000


def load_current_model(spark: SparkSession, data_dir: str) -> SegmentModel:
    """Load the latest saved model."""
    return models.load_latest_model(
        read_table(spark, data_dir, names.MODELS), NUTRITION.features
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each mart row's cluster assignment and distance to the centroid."""
    assigned_df = _assign_mart_clusters(spark, data_dir)
    output_table = ParquetTable(
        spark, new_work_folder(spark, "assign"), names.ASSIGNMENTS
    )
    output_table.replace(
        assigned_df.select(*NUTRITION.text_columns, "cluster_id", "distance")
    )
    return output_table.read()


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes and feature means for the current mart, and write them to CSV."""
    assigned_df = _assign_mart_clusters(spark, data_dir)
    profile_df = checkpoint_rows(
        segments.compute_cluster_profile(assigned_df, NUTRITION.features)
    )
    write_profile(profile_df, f"{new_work_folder(spark, 'profile')}/{PROFILE_FILE}")
    return profile_df.orderBy("cluster_id")


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and silhouette score of every saved model on the current mart."""
    mart_df, registry_df = (
        read_table(spark, data_dir, name) for name in (names.MART, names.MODELS)
    )
    rows = [
        (model_id, score.clusters_used, score.cost, score.silhouette)
        for model_batch in models.iter_model_batches(
            registry_df, NUTRITION.features, _MODELS_PER_PASS
        )
        for model_id, score in zip(
            model_batch, score_models(mart_df, list(model_batch.values()))
        )
    ]
    schema = "model_id BIGINT, clusters_used INT, cost DOUBLE, silhouette DOUBLE"
    return create_small_dataframe(spark, rows, schema)


def export_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export saved models for plain Spark and return the exports' centroids and cluster sizes."""
    registry, mart = (
        ParquetTable(spark, data_dir, name) for name in (names.MODELS, names.MART)
    )
    return export_models(registry, mart, new_work_folder(spark, "export"))


def product_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart row's silhouette score and nearest neighbouring cluster."""
    mart_df = read_table(spark, data_dir, names.MART)
    model = load_current_model(spark, data_dir)
    scored_df = silhouette.with_silhouette(
        mart_df, model, describe_clusters(mart_df, model)
    )
    return scored_df.select(
        NUTRITION.key, "cluster_id", "neighbour_cluster_id", "silhouette"
    )


def approx_plain_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's silhouette with unsquared Euclidean distance, as other tools use."""
    mart_df = read_table(spark, data_dir, names.MART)
    return silhouette.approx_plain_silhouettes(
        mart_df, load_current_model(spark, data_dir)
    )


def brand_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's segment distribution and its lift relative to the whole mart."""
    mix_df = segments.compute_segment_mix(
        _assign_mart_clusters(spark, data_dir), "brands"
    )
    return mix_df.withColumnRenamed("share", "brand_share")


def segment_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products closest to each centroid, to help label the segments."""
    return segments.find_exemplars(
        _assign_mart_clusters(spark, data_dir), NUTRITION.text_columns
    )


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products unusually far from their centroid, which often indicates data entry errors."""
    return segments.find_outliers(
        _assign_mart_clusters(spark, data_dir), NUTRITION.text_columns
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between segments from the previous model to the latest."""
    latest_models = models.load_latest_models(
        read_table(spark, data_dir, names.MODELS), NUTRITION.features, 2
    )
    if len(latest_models) < 2:
        schema = "old_cluster_id INT, new_cluster_id INT, products BIGINT, share_of_old DOUBLE"
        return create_small_dataframe(spark, [], schema)
    new_model, old_model = latest_models.values()
    return segments.compute_cluster_migration(
        read_table(spark, data_dir, names.MART), old_model, new_model
    )


def segment_new_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments to valid products in the export that are not yet in the mart."""
    records_df = archive_records(read_table(spark, data_dir, names.EXPORT_LINES))
    valid_df = checkpoint_rows(
        valid_typed_rows(records_df, NUTRITION).filter(has_text(NUTRITION.key))
    )
    existing_keys_df = (
        read_table(spark, data_dir, names.MART).select(NUTRITION.key).distinct()
    )
    new_products_df = lookup_join(
        valid_df, existing_keys_df, [NUTRITION.key], "left_anti"
    )
    assigned_df = load_current_model(spark, data_dir).assign(new_products_df)
    return assigned_df.select(*NUTRITION.text_columns, "cluster_id", "distance")


def impute_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values for source rows that are missing one feature but are otherwise valid."""
    source_df = conform_to_spec(
        read_table(spark, data_dir, names.SOURCE), NUTRITION, names.SOURCE
    )
    return segments.impute_single_missing_feature(
        source_df, load_current_model(spark, data_dir), NUTRITION
    )


def _assign_mart_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current_model(spark, data_dir).assign(
        read_table(spark, data_dir, names.MART)
    )
