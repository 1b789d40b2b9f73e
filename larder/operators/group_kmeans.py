"""Per-group k-means, such as one model per brand.

There are too many groups to run a Spark job for each, and a few are too large for a single task.
Small groups are therefore each fitted locally within a task, while large groups are fitted together
using joins and aggregations. Both paths sample the same initial centres from all of a group's rows
and use the same stopping criterion, so they produce the same clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.functions.sql_text import array_sql, hash_sql, quote_identifier
from larder.functions.text import has_text
from larder.operators.blocks import to_matrix
from larder.operators.kmeans import MAX_ITERATIONS, TOLERANCE, KMeansSettings
from larder.operators.lookup import HotKeys, JoinType, broadcast_if_small
from larder.operators.model import Scaler, fit_scaler
from larder.operators.task_kmeans import fit_best_labels
from larder.workspace import cache_temporarily, checkpoint_rows

_N_RESTARTS = 3

GroupJoin = Callable[[DataFrame, DataFrame, JoinType], DataFrame]


def cluster_groups(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    settings: KMeansSettings,
    min_rows: int,
    task_rows: int = 100_000,
) -> DataFrame:
    """Return cluster profiles for each group with a non-blank key and at least ``min_rows`` rows.

    Features are standardised globally, so distances are comparable across groups. Groups with more
    than ``task_rows`` rows are never loaded into a single task. The result contains ``group_col``,
    ``cluster_id``, ``group_rows``, ``cluster_count`` and the feature means.
    """
    scaler, _ = fit_scaler(df, features)
    points = df.filter(has_text(group_col)).select(
        df[group_col].alias("_group"), *features
    )
    group_sizes = points.groupBy("_group").agg(expr("count(*) AS group_rows"))
    large_groups = checkpoint_rows(group_sizes.filter(f"group_rows > {task_rows}"))
    if large_groups.isEmpty():
        profiles = _fit_local(points, scaler, settings, min_rows)
    else:
        join = _choose_group_join(
            points, large_groups, _N_RESTARTS * settings.k * len(features)
        )
        small_group_points = join(points, large_groups, "left_anti")
        eligible_groups = large_groups.filter(f"group_rows >= {min_rows}")
        profiles = _fit_distributed(
            join(points, eligible_groups, "inner"), join, scaler, settings
        )
        profiles = profiles.unionByName(
            _fit_local(small_group_points, scaler, settings, min_rows)
        )

    mean_exprs = [
        f"own.means[{axis}] AS {quote_identifier(f'avg_{name}')}"
        for axis, name in enumerate(features)
    ]
    explode_sql = "posexplode(sort_array(clusters)) AS (cluster_id, own)"
    return profiles.selectExpr("_group", "group_rows", explode_sql).selectExpr(
        f"_group AS {quote_identifier(group_col)}",
        "cluster_id",
        "group_rows",
        "own.cluster_count",
        *mean_exprs,
    )


def _choose_group_join(
    points: DataFrame, groups: DataFrame, values_per_group: int
) -> GroupJoin:
    """Return a join function for per-group tables: broadcast if small, otherwise salted."""
    hot_keys = HotKeys.of(points, ["_group"])
    estimated_bytes = groups.selectExpr(
        f"sum(octet_length(_group) + {16 * values_per_group})"
    ).first()[0]
    return lambda df, lookup_df, how: hot_keys.join(
        df, broadcast_if_small(lookup_df, estimated_bytes), how
    )


def _exponential_draw_sql(
    scaler: Scaler, settings: KMeansSettings, run: int | str, centre_index: int
) -> str:
    """Build SQL for a deterministic exponential draw keyed by point, seed, run and centre index."""
    hash_expr = f"xxhash64({hash_sql(scaler.features)}, {settings.random_state}L, {run}, {centre_index})"
    return f"-ln((shiftrightunsigned({hash_expr}, 11) + 1) / {2**53}D)"


def _fit_local(
    df: DataFrame, scaler: Scaler, settings: KMeansSettings, min_rows: int
) -> DataFrame:
    """Fit each group with at least ``min_rows`` rows within a single task.

    Returns one row per group, with its non-empty ``clusters``.
    """
    cluster_type = pa.struct(
        {"means": pa.list_(pa.float64()), "cluster_count": pa.int64()}
    )

    def fit_group(table: pa.Table) -> pa.Table:
        feature_matrix = to_matrix([table[feature] for feature in scaler.features])
        unique_points, first_indices, counts = np.unique(
            feature_matrix, axis=0, return_index=True, return_counts=True
        )
        draws = table["draws"].take(first_indices).combine_chunks().flatten().to_numpy()
        draws_by_run = draws.reshape(-1, _N_RESTARTS, settings.k).transpose(1, 2, 0)
        labels = fit_best_labels(scaler.scale(unique_points), counts, draws_by_run)
        clusters = [
            {
                "means": weights @ unique_points / weights.sum(),
                "cluster_count": weights.sum(),
            }
            for weights in counts * (labels == np.unique(labels)[:, None])
        ]
        group_metadata = table.select(["_group", "group_rows"]).slice(0, 1)
        return group_metadata.append_column(
            "clusters", pa.array([clusters], pa.list_(cluster_type))
        )

    draws_sql = array_sql(
        _exponential_draw_sql(scaler, settings, *indices)
        for indices in np.ndindex(_N_RESTARTS, settings.k)
    )
    with_group_sizes = df.withColumn(
        "group_rows", expr("count(*) OVER (PARTITION BY _group)")
    )
    eligible_points = with_group_sizes.filter(f"group_rows >= {min_rows}").withColumn(
        "draws", expr(draws_sql)
    )
    return eligible_points.groupBy("_group").applyInArrow(
        fit_group,
        """_group STRING, group_rows BIGINT,
           clusters ARRAY<STRUCT<means ARRAY<DOUBLE>, cluster_count BIGINT>>""",
    )


def _fit_distributed(
    df: DataFrame, join: GroupJoin, scaler: Scaler, settings: KMeansSettings
) -> DataFrame:
    """Fit groups across tasks, returning the same output as :func:`_fit_local`.

    Each pass over the points is shared by all groups and runs.
    """
    unique_points = df.groupBy(*map(quote_identifier, df.columns)).agg(
        expr("count(*) AS _copies")
    )
    with cache_temporarily(scaler.transform(unique_points)) as points:
        active_runs, converged_runs = (
            _init_kmeans_plus_plus(points, join, scaler, settings),
            [],
        )
        for _ in range(MAX_ITERATIONS):
            centres = active_runs.select("_group", "run", "centres")
            updated_runs = checkpoint_rows(
                _lloyd_step(join(points, centres, "inner"), scaler, settings.k)
            )
            converged_runs.append(updated_runs.filter(f"farthest_move <= {TOLERANCE}"))
            active_runs = updated_runs.filter(f"farthest_move > {TOLERANCE}")
            if active_runs.isEmpty():
                break
    all_runs = reduce(DataFrame.union, converged_runs, active_runs)
    return all_runs.groupBy("_group", "group_rows").agg(
        expr("min_by(clusters, cost) AS clusters")
    )


def _init_kmeans_plus_plus(
    points: DataFrame, join: GroupJoin, scaler: Scaler, settings: KMeansSettings
) -> DataFrame:
    """Choose initial ``centres`` per group and run, using k-means++ over all the group's points."""
    point_sql = array_sql(map(quote_identifier, scaler.columns))
    weighted_points = points.selectExpr(
        "*",
        f"explode({array_sql(range(_N_RESTARTS))}) AS run",
        "CAST(array() AS ARRAY<ARRAY<DOUBLE>>) AS centres",
        "_copies AS _weight",
    )
    for centre_index in range(settings.k):
        next_centre_sql = f"min_by({point_sql}, try_divide({_exponential_draw_sql(scaler, settings, 'run', centre_index)}, _weight))"
        centres_col = expr(
            f"array_compact(array_append(first(centres), {next_centre_sql})) AS centres"
        )
        initial_centres = checkpoint_rows(
            weighted_points.groupBy("_group", "run").agg(centres_col)
        )
        weight_sql = f"_copies * array_min({_squared_distances_sql(scaler, centre_index + 1)}) AS _weight"
        weighted_points = join(points, initial_centres, "inner").selectExpr(
            "*", weight_sql
        )
    return initial_centres


def _lloyd_step(points: DataFrame, scaler: Scaler, k: int) -> DataFrame:
    """Perform one Lloyd iteration and return each run's clusters, cost and updated ``centres``."""

    def weighted_means_sql(columns: Sequence[str]) -> str:
        return array_sql(
            f"sum(_copies * {quote_identifier(name)}) / sum(_copies)"
            for name in columns
        )

    distance_sql = "sqrt(aggregate(zip_with(old, new, (a, b) -> pow(a - b, 2)), 0D, (sum, x) -> sum + x))"
    centre_shifts_sql = f"zip_with(before, centres, (old, new) -> {distance_sql})"
    return (
        points.selectExpr("*", f"{_squared_distances_sql(scaler, k)} AS squares")
        .selectExpr(
            "*", "int(array_position(squares, array_min(squares)) - 1) AS label"
        )
        .groupBy("_group", "group_rows", "run", "centres", "label")
        .agg(
            expr("sum(_copies) AS cluster_count"),
            expr(f"{weighted_means_sql(scaler.features)} AS means"),
            expr(f"{weighted_means_sql(scaler.columns)} AS centroid"),
            expr("sum(_copies * array_min(squares)) AS cost"),
        )
        .groupBy("_group", "group_rows", "run", col("centres").alias("before"))
        .agg(
            expr("collect_list(struct(means, cluster_count)) AS clusters"),
            expr(
                "map_from_entries(collect_list(struct(label, centroid))) AS centroids"
            ),
            expr("sum(cost) AS cost"),
        )
        .withColumn(
            "centres", expr("transform(before, (old, at) -> nvl(centroids[at], old))")
        )
        .withColumn("farthest_move", expr(f"array_max({centre_shifts_sql})"))
    )


def _squared_distances_sql(scaler: Scaler, k: int) -> str:
    """Build SQL for a point's squared distances to the first k ``centres`` (null where missing)."""
    scaled_cols = [quote_identifier(column) for column in scaler.columns]
    return array_sql(
        " + ".join(
            f"pow({z} - get(centres, {index})[{axis}], 2)"
            for axis, z in enumerate(scaled_cols)
        )
        for index in range(k)
    )
