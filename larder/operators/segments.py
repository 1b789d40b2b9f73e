"""Reports on cluster assignments; see :meth:`SegmentModel.assign`.

A cluster holds a large share of all rows, so its rows are never shuffled into a single task: they
are aggregated first, and only summaries with one row per cluster are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    row_number,
)

from larder.functions.sql_text import array_sql, stddev_sql, double, quote_identifier
from larder.functions.validity import validation_error, has_missing_features
from larder.operators.model import SegmentModel
from larder.spec import DatasetSpec


def compute_cluster_profile(
    assigned_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each non-empty cluster's size and feature means. Supports streaming DataFrames."""
    means = [
        expr(f"avg({quote_identifier(name)}) AS {quote_identifier(f'avg_{name}')}")
        for name in features
    ]
    return assigned_df.groupBy("cluster_id").agg(
        expr("count(*) AS cluster_count"), *means
    )


def compute_segment_mix(assigned_df: DataFrame, group_column: str) -> DataFrame:
    """Compute each group's cluster distribution and its lift over the overall distribution."""
    counts_df = assigned_df.groupBy(group_column, "cluster_id").agg(
        expr("count(*) AS products")
    )
    cluster_shares_df = (
        counts_df.groupBy("cluster_id")
        .agg(expr("sum(products) AS size"))
        .selectExpr(
            "collect_list(struct(cluster_id, size)) AS sizes", "sum(size) AS total"
        )
        .selectExpr("inline(sizes)", "total")
        .selectExpr("cluster_id", "size / total AS usual_share")
    )
    share_sql = (
        f"products / sum(products) OVER (PARTITION BY {quote_identifier(group_column)})"
    )
    return (
        counts_df.withColumn("share", expr(share_sql))
        .join(broadcast(cluster_shares_df), "cluster_id")
        .selectExpr(
            quote_identifier(group_column),
            "cluster_id",
            "products",
            "share",
            "share / usual_share AS lift",
        )
    )


def find_exemplars(
    assigned_df: DataFrame, text_columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the ``limit`` rows nearest to each centre. Each task shuffles only its local top k."""
    distance_window = Window.partitionBy("cluster_id").orderBy(
        "distance", *map(asc_nulls_last, text_columns)
    )
    rank = row_number().over(distance_window).alias("place")
    ranked_df = assigned_df.select("cluster_id", rank, *text_columns, "distance")
    return ranked_df.filter(f"place <= {limit}")


def find_outliers(
    assigned_df: DataFrame, text_columns: Sequence[str], num_stddevs: float = 3
) -> DataFrame:
    """Return rows more than ``num_stddevs`` standard deviations above their cluster's mean distance."""
    thresholds_df = (
        assigned_df.groupBy("cluster_id")
        .agg(expr("avg(distance) AS mean"), expr(f"{stddev_sql('distance')} AS std"))
        .filter("std > 0")
        .selectExpr("cluster_id", f"mean + {double(num_stddevs)} * std AS threshold")
    )
    return (
        assigned_df.join(broadcast(thresholds_df), "cluster_id")
        .filter("distance > threshold")
        .select(*text_columns, "cluster_id", "distance", "threshold")
    )


def compute_cluster_migration(
    df: DataFrame, old_model: SegmentModel, new_model: SegmentModel
) -> DataFrame:
    """Count the rows that move from each cluster of ``old_model`` to each of ``new_model``."""
    old_assigned_df = old_model.assign(df).selectExpr(
        *map(quote_identifier, df.columns), "cluster_id AS old_cluster_id"
    )
    share_sql = (
        "products / sum(products) OVER (PARTITION BY old_cluster_id) AS share_of_old"
    )
    return (
        new_model.assign(old_assigned_df)
        .groupBy("old_cluster_id", expr("cluster_id AS new_cluster_id"))
        .agg(expr("count(*) AS products"))
        .selectExpr("*", share_sql)
    )


def impute_single_missing_feature(
    df: DataFrame, model: SegmentModel, spec: DatasetSpec
) -> DataFrame:
    """Impute from the nearest centre for rows whose only validation error is one missing feature.

    The estimate is clamped to the feature's valid range, so that the imputed row is valid.
    """
    features = model.scaler.features
    validation_errors = array(
        *[validation_error(spec, feature) for feature in features]
    )
    imputable_df = (
        df.filter(has_missing_features(features))
        .withColumn("_faults", validation_errors)
        .filter("array_join(_faults, '') = 'missing'")
        .withColumn("_gap", expr("CAST(array_position(_faults, 'missing') - 1 AS INT)"))
    )
    ranges = [spec.ranges[feature] for feature in features]
    estimates_sql = array_sql(
        array_sql(
            double(min(max(value, low), high))
            for value, (low, high) in zip(centre, ranges)
        )
        for centre in map(model.scaler.unscale, model.centres)
    )
    return model.assign(imputable_df).select(
        spec.key,
        lit(list(features))[col("_gap")].alias("feature"),
        "cluster_id",
        expr(f"{estimates_sql}[cluster_id][_gap] AS estimate"),
    )
