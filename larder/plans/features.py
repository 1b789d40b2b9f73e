"""Queries that describe the nutrition features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import statistics
from larder.operators.mart import filter_valid_rows
from larder.operators.model import fit_scaler
from larder.operators.neighbours import find_similar_items
from larder.sources import names
from larder.sources.tables import read_table
from larder.spec import NUTRITION

_QUANTILES_PER_MILLE = (1, 10, 250, 500, 750, 990, 999)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart feature's min, max, mean, standard deviation and exact median."""
    mart = read_table(spark, data_dir, names.MART)
    return statistics.summarize_features(mart, NUTRITION.features)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mart feature correlations; correlated features are double-counted in distances."""
    return statistics.compute_correlations(
        read_table(spark, data_dir, names.MART), NUTRITION.features
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the current mart and the next, as a signal to retrain."""
    next_mart = filter_valid_rows(
        read_table(spark, data_dir, names.SOURCE), NUTRITION, names.SOURCE
    )
    return statistics.compute_drift(
        read_table(spark, data_dir, names.MART), next_mart, NUTRITION.features
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of the source features, for choosing valid ranges."""
    source = read_table(spark, data_dir, names.SOURCE)
    return statistics.approx_quantiles(source, NUTRITION.features, _QUANTILES_PER_MILLE)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each mart row's features to the z-scores used for clustering."""
    mart = read_table(spark, data_dir, names.MART)
    scaler, _ = fit_scaler(mart, NUTRITION.features)
    return scaler.transform(mart).select(NUTRITION.key, *scaler.columns)


def map_products_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each mart row onto the first two principal components, for plotting."""
    mart = read_table(spark, data_dir, names.MART)
    projected = statistics.with_principal_components(mart, NUTRITION.features)
    return projected.select(NUTRITION.key, "pc1", "pc2")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mart product's five nearest neighbours by nutrition, excluding itself."""
    neighbours = find_similar_items(
        read_table(spark, data_dir, names.MART), NUTRITION, count=5
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_code")
