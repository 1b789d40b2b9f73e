"""Descriptive statistics of features.

Exact order statistics use counts per distinct value, partially aggregated before the shuffle, and
a cumulative sum of those counts over a sliced window. No task ever holds all values of a feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from larder.functions.numbers import all_finite
from larder.functions.sql_text import array_sql, stddev_sql, double, quote_identifier
from larder.operators.columns import add_missing_feature_rows
from larder.operators.model import Scaler
from larder.operators.sliced_window import (
    aggregate_preceding,
    aggregate_partition,
    apply_sliced_window,
)
from larder.workspace import checkpoint_rows, create_small_dataframe

_RANK_ERROR = 1e-4


def compute_exact_percentile(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentile: int,
    output_col: str,
) -> DataFrame:
    """Compute the nearest-rank ``percentile`` (0-100) of ``value_col`` per key, as ``output_col``.

    ``value_counts`` must be checkpointed, with the row count per key and value in ``copies``.
    """
    frequency = col("copies")
    ranked = apply_sliced_window(
        value_counts.select(*keys, value_col, frequency),
        keys,
        [value_col],
        below=aggregate_preceding(F.sum, frequency),
        total=aggregate_partition(F.sum, frequency),
    )
    candidates = ranked.filter(
        f"100 * (coalesce(below, 0) + copies) >= {percentile} * total"
    )
    return candidates.groupBy(*keys).agg(F.min(value_col).alias(output_col))


def summarize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's counts, min, max, mean, sample stddev and exact median in one scan."""
    value_counts = (
        df.unpivot([], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(expr("count(*) AS copies"))
    )
    ranked = apply_sliced_window(
        checkpoint_rows(value_counts),
        ["feature"],
        ["value"],
        below=aggregate_preceding(F.sum, col("copies")),
        total=aggregate_partition(F.sum, col("copies")),
        summed=aggregate_partition(F.sum, expr("value * copies")),
    )
    doubled_rank = "2 * (coalesce(below, 0) + copies)"
    summary = ranked.groupBy("feature").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(copies) FILTER (WHERE value = 0) AS zero_rows"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("max(summed / total) AS mean_value"),
        expr(f"{_weighted_stddev_sql('copies', 'summed / total')} AS std_value"),
        expr(
            f"""(min(value) FILTER (WHERE {doubled_rank} >= total)
                 + min(value) FILTER (WHERE {doubled_rank} > total)) / 2 AS median_value"""
        ),
    )
    return add_missing_feature_rows(summary, features).fillna(
        0, ["row_count", "zero_rows"]
    )


def compute_drift(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's standardised mean shift and exact Kolmogorov-Smirnov distance."""
    feature_cols = [quote_identifier(feature) for feature in features]
    value_counts = (
        old_df.selectExpr(*feature_cols, "true AS is_old")
        .union(new_df.selectExpr(*feature_cols, "false"))
        .unpivot("is_old", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(expr("count_if(is_old) AS old"), expr("count_if(NOT is_old) AS new"))
    )
    window_exprs, derived_cols = {}, []
    for side in ("old", "new"):
        window_exprs[f"{side}_below"] = aggregate_preceding(F.sum, col(side))
        window_exprs[f"{side}_total"] = aggregate_partition(F.sum, col(side))
        window_exprs[f"{side}_sum"] = aggregate_partition(
            F.sum, expr(f"value * {side}")
        )
        derived_cols += [
            f"try_divide({side}_sum, {side}_total) AS {side}_mean",
            f"try_divide(coalesce({side}_below, 0) + {side}, {side}_total) AS {side}_share",
        ]
    mean_shift = f"try_divide(max(new_mean - old_mean), {_weighted_stddev_sql('old', 'old_mean')})"
    summary = (
        apply_sliced_window(
            checkpoint_rows(value_counts), ["feature"], ["value"], **window_exprs
        )
        .selectExpr("*", *derived_cols)
        .groupBy("feature")
        .agg(
            expr("max(old_mean) AS old_mean"),
            expr("max(new_mean) AS new_mean"),
            expr(f"{mean_shift} AS mean_shift"),
            expr("max(abs(old_share - new_share)) AS max_cdf_gap"),
        )
    )
    return add_missing_feature_rows(summary, features)


def approx_quantiles(
    df: DataFrame, features: Sequence[str], per_mille: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles and an exact count of each feature's finite values.

    ``approxQuantile`` merges the tasks' sketches by tree aggregation; the SQL aggregate would send
    them all to one task.
    """
    finite_df = df.select(
        *[when(all_finite(name), df[name]).alias(name) for name in features]
    )
    counts = finite_df.selectExpr(
        *[f"count({quote_identifier(name)})" for name in features]
    ).first()
    probabilities = [level / 1000 for level in per_mille]
    estimates = finite_df.approxQuantile(list(features), probabilities, _RANK_ERROR)
    results = [
        (feature, level, count, estimate)
        for feature, count, values in zip(features, counts, estimates)
        for level, estimate in zip_longest(per_mille, values)
    ]
    schema = "feature STRING, per_mille INT, finite_values BIGINT, estimate DOUBLE"
    return create_small_dataframe(df.sparkSession, results, schema)


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of features; null if either is constant."""
    pairs = array_sql(
        f"struct('{first}' AS feature_a, '{second}' AS feature_b, pairs[{index}] AS correlation)"
        for index, (first, second) in enumerate(combinations(features, 2))
    )
    return _compute_joint_moments(df, features).selectExpr(f"inline({pairs})")


def with_principal_components(
    df: DataFrame, features: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add ``pc1``, ``pc2`` and so on: the PCA projection of the standardised features.

    One pass computes the correlation matrix, whose eigenvectors are the principal axes. Each is
    signed so that its largest-magnitude entry is positive, making the output reproducible.
    """
    moments = _compute_joint_moments(df, features).first()
    means, stds, correlations = (
        [value or 0.0 for value in values] for values in moments
    )
    corr_matrix = np.diag(np.sign(stds))
    corr_matrix[np.triu_indices(len(features), 1)] = correlations
    axes = np.linalg.eigh(corr_matrix, UPLO="U").eigenvectors.T[::-1][:num_components]

    scaler = Scaler(tuple(features), tuple(means), tuple(stds))
    components = []
    for index, axis in enumerate(axes, start=1):
        weights = axis * np.sign(axis[np.abs(axis).round(12).argmax()])
        terms = [
            f"{double(w)} * {quote_identifier(column)}"
            for w, column in zip(weights, scaler.columns)
        ]
        components.append(f"{' + '.join(terms)} AS pc{index}")
    return scaler.transform(df).selectExpr(
        *map(quote_identifier, df.columns), *components
    )


def _compute_joint_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row of means, standard deviations and pairwise correlations, in feature order."""
    correlations = [
        f"""try_divide(covar_samp({quote_identifier(first)}, {quote_identifier(second)}),
                       {stddev_sql(first)} * {stddev_sql(second)})"""
        for first, second in combinations(features, 2)
    ]
    return df.selectExpr(
        f"{array_sql(f'sum({quote_identifier(feature)}) / count(*)' for feature in features)} AS means",
        f"{array_sql(map(stddev_sql, features))} AS stds",
        f"{array_sql(correlations)} AS pairs",
    )


def _weighted_stddev_sql(weight: str, mean: str) -> str:
    """Build SQL for the sample standard deviation of ``value``, with ``weight`` as frequency."""
    return f"""CASE WHEN count_if({weight} > 0) = 1 THEN 0D
                    ELSE sqrt(sum({weight} * pow(value - {mean}, 2)) / (sum({weight}) - 1)) END"""
