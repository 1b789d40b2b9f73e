"""Reports on the refresh log and the cluster history.

Either table may be skewed towards one mart, so per-mart ordering uses sliced windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, row_number, when

from larder.functions.numbers import all_finite
from larder.functions.sql_text import array_sql, double, quote_identifier
from larder.operators.lookup import lookup_join
from larder.operators.sliced_window import (
    aggregate_preceding,
    aggregate_following,
    lag_struct,
    apply_sliced_window,
)
from larder.spec import DatasetSpec
from larder.workspace import checkpoint_rows

_RUN_ORDER = ("created_at", "run_id")
_IDS_PER_ARRAY = 256


def table_sizes(
    source_df: DataFrame, mart_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the row counts of the three tables as a single row, without reading any columns."""
    tables = {
        "source_rows": source_df,
        "mart_rows": mart_df,
        "cluster_rows": history_df,
    }
    count_dfs = [
        df.selectExpr(f"'{name}' AS name", "count(*) AS size")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs).selectExpr(
        *[f"sum(size) FILTER (WHERE name = '{name}') AS {name}" for name in tables]
    )


def get_latest_refreshes(log_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most recent refreshes across all marts, with their rank in ``place``."""
    latest_df = _rank_top_k(log_df, [desc("created_at"), desc("run_id")], limit)
    return latest_df.select(
        "place", "run_id", "rows_in_source", "rows_in_mart", "dropped_rows"
    )


def get_latest_clusters(history_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent cluster rows, ranked in ``place``. The limit may truncate a run."""
    order_by = [desc("created_at"), asc("cluster_id"), desc("run_id")]
    return _rank_top_k(history_df, order_by, limit).selectExpr(
        "place",
        "run_id",
        "cluster_id",
        "cluster_count",
        "round(silhouette, 4) AS silhouette",
    )


def compare_consecutive_refreshes(log_df: DataFrame) -> DataFrame:
    """Compare each refresh with the previous refresh of the same mart."""
    refreshes_df = log_df.selectExpr(
        "*", "try_divide(dropped_rows, rows_in_source) AS drop_share"
    )
    previous = lag_struct("run_id", "rows_in_source", "rows_in_mart", "drop_share")
    return apply_sliced_window(
        refreshes_df, ["mart_table"], _RUN_ORDER, before=previous
    ).selectExpr(
        "run_id",
        "mart_table",
        "created_at",
        "before.run_id AS previous_run_id",
        "rows_in_source - before.rows_in_source AS source_change",
        "rows_in_mart - before.rows_in_mart AS mart_change",
        "drop_share",
        "before.drop_share AS previous_drop_share",
    )


def aggregate_runs(
    history_df: DataFrame, *run_columns: str, **aggregates: str
) -> DataFrame:
    """Return one row per run: ``run_columns`` from its lowest cluster id, plus SQL aggregates."""
    first_row_sql = f"min_by(struct({', '.join(run_columns)}), cluster_id) AS facts"
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    runs_df = history_df.groupBy("run_id").agg(expr(first_row_sql), *agg_exprs)
    return runs_df.select("run_id", "facts.*", *aggregates)


def audit_runs(history_df: DataFrame) -> DataFrame:
    """Classify each run as 'complete', 'empty_clusters' or 'broken' (partially written)."""
    return aggregate_runs(
        history_df,
        "k",
        "rows_for_training",
        cluster_rows="count(*)",
        counted_rows="sum(cluster_count)",
        lowest="min(cluster_id)",
        highest="max(cluster_id)",
    ).selectExpr(
        "* EXCEPT (lowest, highest)",
        """CASE WHEN counted_rows != rows_for_training OR lowest < 0 OR highest >= k THEN 'broken'
                WHEN cluster_rows < k THEN 'empty_clusters' ELSE 'complete' END AS status""",
    )


def select_best_runs(history_df: DataFrame) -> DataFrame:
    """Select the run with the highest silhouette per mart and k, and flag each mart's best k."""
    return (
        aggregate_runs(history_df, "source_table", "k", "silhouette", "created_at")
        .groupBy("source_table", "k")
        .agg(
            expr("count(*) AS runs"),
            expr("avg(silhouette) AS mean_silhouette"),
            expr("max(struct(silhouette, created_at, run_id)).run_id AS best_run_id"),
            expr("max(silhouette) AS best_silhouette"),
        )
        .selectExpr(
            "*",
            """row_number() OVER (PARTITION BY source_table ORDER BY best_silhouette DESC, k) = 1
               AS is_best_k""",
        )
    )


def build_run_lineage(history_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Link each clustering run to the refresh it was trained on and the next refresh's timestamp.

    This as-of join unions runs and refreshes into one timeline per mart, which avoids joining
    each run to every refresh of its mart.
    """
    refreshes_df = log_df.selectExpr(
        "mart_table", *_RUN_ORDER, "rows_in_mart AS size", "false AS is_run"
    )
    runs_df = checkpoint_rows(
        aggregate_runs(history_df, "source_table", "rows_from_mart", "created_at")
    )
    run_events_df = runs_df.selectExpr(
        "source_table", *_RUN_ORDER, "rows_from_mart", "true"
    )
    timeline_df = apply_sliced_window(
        refreshes_df.union(run_events_df),
        ["mart_table"],
        ["created_at", "is_run", "run_id"],
        refresh=aggregate_preceding(
            F.max, expr("if(is_run, NULL, struct(created_at, run_id, size))")
        ),
        stale_since=aggregate_following(F.min, expr("if(is_run, NULL, created_at)")),
    )
    return timeline_df.filter("is_run").selectExpr(
        "run_id",
        "refresh.run_id AS refresh_run_id",
        "(unix_micros(created_at) - unix_micros(refresh.created_at)) DIV 1000000 AS age_seconds",
        "refresh.size = size AS rows_match",
        "stale_since",
    )


def match_clusters(history_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Match each cluster to the most similar cluster in the previous run on the same mart.

    Means are normalised by the width of their valid range so that no feature dominates. The
    previous run's profiles are collected into bounded-size arrays; a typical k needs only one.
    """
    mean_columns = [f"avg_{feature}" for feature in spec.features]
    widths = [high - low for low, high in map(spec.ranges.get, spec.features)]
    normalised_sql = array_sql(
        f"{quote_identifier(name)} / {double(width or 1)}"
        for name, width in zip(mean_columns, widths)
    )
    profile = when(all_finite(*mean_columns), expr(normalised_sql)).alias("profile")
    clusters_df = history_df.select("run_id", "cluster_id", "cluster_count", profile)
    candidates_df = (
        clusters_df.filter("profile IS NOT NULL")
        .groupBy(
            expr("run_id AS previous_run_id"), expr(f"cluster_id DIV {_IDS_PER_ARRAY}")
        )
        .agg(
            expr(
                "collect_list(struct(cluster_id, cluster_count, profile)) AS candidates"
            )
        )
    )
    run_candidates_df = _get_previous_run_ids(history_df).join(
        candidates_df, "previous_run_id", "left"
    )

    sq_distance_sql = " + ".join(
        f"pow(profile[{i}] - old.profile[{i}], 2)" for i in range(len(mean_columns))
    )
    match_sql = f"struct(sqrt({sq_distance_sql}) AS distance, old.cluster_id, old.cluster_count)"
    nearest_sql = f"min(array_min(transform(candidates, old -> {match_sql})))"
    return (
        lookup_join(clusters_df, run_candidates_df, ["run_id"])
        .groupBy("run_id", "cluster_id", "previous_run_id", "cluster_count")
        .agg(expr(f"{nearest_sql} FILTER (WHERE profile IS NOT NULL) AS nearest"))
        .selectExpr(
            "run_id",
            "cluster_id",
            "previous_run_id",
            "nearest.cluster_id AS previous_cluster_id",
            "nearest.distance AS distance",
            "cluster_count - nearest.cluster_count AS count_change",
        )
    )


def _get_previous_run_ids(history_df: DataFrame) -> DataFrame:
    runs_df = checkpoint_rows(aggregate_runs(history_df, "source_table", "created_at"))
    lagged_df = apply_sliced_window(
        runs_df, ["source_table"], _RUN_ORDER, before=lag_struct("run_id")
    )
    with_previous_df = lagged_df.filter("before IS NOT NULL")
    return with_previous_df.selectExpr("run_id", "before.run_id AS previous_run_id")


def _rank_top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Rank the top k rows. Each task emits only its local top k; the window sees just k rows."""
    top_df = df.orderBy(order_by).limit(k)
    return top_df.withColumn(
        "place", row_number().over(Window.orderBy(order_by))
    ).orderBy("place")
