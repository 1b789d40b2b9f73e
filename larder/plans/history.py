"""Queries on the history of mart refreshes and clustering runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import history
from larder.sources import names
from larder.sources.tables import read_table
from larder.spec import NUTRITION


def verify_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the source, mart and cluster history tables, as a deployment check."""
    tables = (names.SOURCE, names.MART, names.CLUSTER_HISTORY)
    return history.table_sizes(*[read_table(spark, data_dir, name) for name in tables])


def latest_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recent refreshes and their row counts."""
    return history.get_latest_refreshes(read_table(spark, data_dir, names.REFRESH_LOG))


def latest_cluster_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent cluster rows, with their sizes and their run's silhouette."""
    return history.get_latest_clusters(
        read_table(spark, data_dir, names.CLUSTER_HISTORY)
    )


def refresh_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive refreshes to detect shrinking sources and rising drop rates."""
    return history.compare_consecutive_refreshes(
        read_table(spark, data_dir, names.REFRESH_LOG)
    )


def best_cluster_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run per mart and k, and flag each mart's best k."""
    return history.select_best_runs(read_table(spark, data_dir, names.CLUSTER_HISTORY))


def audit_cluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check published runs for completeness, distinguishing empty clusters from partial writes."""
    return history.audit_runs(read_table(spark, data_dir, names.CLUSTER_HISTORY))


def cluster_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh each run was trained on, and when a later refresh made the run stale."""
    runs = read_table(spark, data_dir, names.CLUSTER_HISTORY)
    return history.build_run_lineage(
        runs, read_table(spark, data_dir, names.REFRESH_LOG)
    )


def match_clusters_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match clusters across consecutive runs by profile, since cluster IDs are arbitrary."""
    return history.match_clusters(
        read_table(spark, data_dir, names.CLUSTER_HISTORY), NUTRITION
    )
