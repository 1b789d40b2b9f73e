"""Pod and cluster capacity reports built from raw readings. See :mod:`usage` for terminology."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from larder.functions.quantities import BYTES_PER_MIB
from larder.functions.sql_text import array_sql, double
from larder.functions.times import MINUTE, period_start, utc_date
from larder.operators.kmeans import KMeansSettings, fit_models
from larder.operators.statistics import compute_exact_percentile
from larder.operators.usage import (
    GAP_SECONDS,
    IS_ALLOCATED,
    POD_KEY,
    TIME_ORDER,
    compute_usage_samples,
    with_allocations,
    with_utilisation,
)
from larder.workspace import checkpoint_rows

# The relative rank error of percentile_approx is 1 / accuracy.
_PERCENTILE_ACCURACY = 2500

# Recommended requests are rounded up to multiples of these steps.
_MILLICORE_STEP = 25
_MIB_STEP = 32


def request_sizing(readings: DataFrame) -> DataFrame:
    """Compute mean and exact p95 CPU, peak memory and the latest requests per app and role."""
    request_struct = f"struct({', '.join(TIME_ORDER)}, cpu_request, memory_request)"
    group_cols = ["app", "role"]
    cpu_counts = checkpoint_rows(
        compute_usage_samples(readings)
        .groupBy(*group_cols, "cpu_millicores")
        .agg(
            expr("count(*) AS copies"),
            expr("max(memory_mib) AS memory_mib"),
            expr(f"max({request_struct}) AS newest"),
        )
    )
    usage_stats = cpu_counts.groupBy(group_cols).agg(
        expr("sum(copies) AS samples"),
        expr("sum(cpu_millicores * copies) / sum(copies) AS cpu_mean_millicores"),
        expr("max(memory_mib) AS memory_peak_mib"),
        expr("max(newest).cpu_request AS cpu_request"),
        expr("max(newest).memory_request AS memory_request"),
    )
    cpu_p95 = compute_exact_percentile(
        cpu_counts, group_cols, "cpu_millicores", 95, "cpu_p95_millicores"
    )
    return with_allocations(usage_stats.join(cpu_p95, group_cols)).selectExpr(
        *group_cols,
        "samples",
        "cpu_mean_millicores",
        "cpu_p95_millicores",
        "memory_peak_mib",
        "cpu_alloc_millicores",
        "memory_alloc_mib",
    )


def recommend_requests(
    sizing: DataFrame,
    target_cpu_utilisation: float = 0.75,
    target_memory_utilisation: float = 0.8,
) -> DataFrame:
    """Recommend pod requests from :func:`request_sizing`, with deltas from the current requests.

    CPU is sized for mean usage, since a CPU-starved pod only slows down. Memory is sized for peak
    usage, since a pod that runs out of memory is killed.
    """

    def min_request_sql(usage_col: str, target_utilisation: float, step: int) -> str:
        return f"greatest(ceil(round({usage_col} / {double(target_utilisation)} / {step}, 8)), 1) * {step}"

    cpu_sql = min_request_sql(
        "cpu_mean_millicores", target_cpu_utilisation, _MILLICORE_STEP
    )
    memory_sql = min_request_sql(
        "memory_peak_mib", target_memory_utilisation, _MIB_STEP
    )
    return sizing.selectExpr(
        "app",
        "role",
        "samples",
        f"concat({cpu_sql}, 'm') AS cpu_request",
        f"concat({memory_sql}, 'Mi') AS memory_request",
        f"{cpu_sql} - cpu_alloc_millicores AS cpu_change_millicores",
        f"{memory_sql} - memory_alloc_mib AS memory_change_mib",
    )


def daily_usage(readings: DataFrame) -> DataFrame:
    """Sum the core-seconds and MiB-seconds used and requested per app and UTC day.

    Samples that span a monitoring gap are excluded because usage during the gap is unknown.
    """
    return (
        with_allocations(compute_usage_samples(readings))
        .filter(f"{IS_ALLOCATED} AND elapsed_ns <= {GAP_SECONDS * 10**9}")
        .withColumns(
            {"usage_date": utc_date("polled_at"), "seconds": expr("elapsed_ns / 1e9")}
        )
        .groupBy("app", "usage_date")
        .agg(
            expr("count(*) AS samples"),
            expr("sum(cpu_ns / 1e9) AS core_seconds_used"),
            expr(
                "sum(seconds * cpu_alloc_millicores) / 1000 AS core_seconds_requested"
            ),
            expr(f"sum(seconds * memory_bytes) / {BYTES_PER_MIB} AS mib_seconds_used"),
            expr("sum(seconds * memory_alloc_mib) AS mib_seconds_requested"),
        )
    )


def overload_episodes(readings: DataFrame, min_samples: int = 3) -> DataFrame:
    """Find runs of consecutive samples in which a pod's CPU usage exceeded its request.

    Runs are first detected within each slice of a pod's samples, reusing the existing partitioning.
    Only a slice's first and last runs can cross its boundaries, so only those are merged per pod.
    """

    def is_continuation_sql(start_col: str, end_col: str, window: str) -> str:
        gap_sql = f"unix_seconds({start_col}) - unix_seconds(lag({end_col}) {window})"
        return f"is_over = lag(is_over) {window} AND {gap_sql} <= {GAP_SECONDS}"

    partition_cols = (*POD_KEY, "slice")
    slice_window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(TIME_ORDER)})"
    runs = (
        with_utilisation(compute_usage_samples(readings))
        .selectExpr(
            *partition_cols,
            *TIME_ORDER,
            "cpu_pct",
            "(cpu_pct > 100) IS TRUE AS is_over",
        )
        .selectExpr(
            "*",
            f"({is_continuation_sql('polled_at', 'polled_at', slice_window)}) IS NOT TRUE AS opens",
            f"lead(reading_id) {slice_window} IS NULL AS is_last",
        )
        .selectExpr("*", f"count_if(opens) {slice_window} AS stretch")
        .groupBy(*partition_cols, "stretch", "is_over")
        .agg(
            expr("max(reading_id) FILTER (WHERE opens) AS first_reading_id"),
            expr("min(polled_at) AS started_at"),
            expr("max(polled_at) AS ended_at"),
            expr("count(*) AS samples"),
            expr("max(cpu_pct) AS peak_cpu_pct"),
            expr("if(stretch = 1 OR bool_or(is_last), NULL, slice) AS enclosing_slice"),
        )
        .filter("is_over OR enclosing_slice IS NULL")
    )
    merge_window = (
        "OVER (PARTITION BY app, pod, enclosing_slice ORDER BY slice, stretch)"
    )
    merge_condition = (
        f"stretch = 1 AND {is_continuation_sql('started_at', 'ended_at', merge_window)}"
    )
    return (
        runs.selectExpr("*", f"({merge_condition}) IS NOT TRUE AS opens")
        .selectExpr("*", f"count_if(opens) {merge_window} AS episode")
        .filter("is_over")
        .groupBy(*POD_KEY, "enclosing_slice", "episode")
        .agg(
            expr("max(first_reading_id) FILTER (WHERE opens) AS first_reading_id"),
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(samples) AS samples"),
            expr("max(peak_cpu_pct) AS peak_cpu_pct"),
        )
        .filter(f"samples >= {min_samples}")
        .selectExpr(
            "first_reading_id",
            *POD_KEY,
            "started_at",
            "ended_at",
            "samples",
            "peak_cpu_pct",
        )
    )


def executor_cpu_skew(readings: DataFrame) -> DataFrame:
    """Summarise CPU skew per app as max / mean executor usage at each poll (1 means no skew)."""
    return (
        compute_usage_samples(readings)
        .filter("role = 'executor'")
        .groupBy("app", "polled_at")
        .agg(
            expr("min(pod) != max(pod) AS has_several_pods"),
            expr("try_divide(max(cpu_millicores), avg(cpu_millicores)) AS imbalance"),
        )
        .filter("has_several_pods AND imbalance IS NOT NULL")
        .groupBy("app")
        .agg(
            expr("count(*) AS polls"),
            expr("avg(imbalance) AS mean_imbalance"),
            expr("max(imbalance) AS max_imbalance"),
        )
    )


def daily_peak_requests(readings: DataFrame) -> DataFrame:
    """Return the minute with the highest total CPU requests per UTC day (earliest on ties)."""
    allocation_cols = ("cpu_alloc_millicores", "memory_alloc_mib")
    # A pod repeats its requests at every poll, so deduplicate before parsing them.
    minute = period_start("polled_at", MINUTE).alias("peak_minute")
    requests = readings.select(
        minute, *POD_KEY, "cpu_request", "memory_request"
    ).distinct()
    rank_window = (
        "PARTITION BY usage_date ORDER BY cpu_alloc_millicores DESC, peak_minute"
    )
    return (
        with_allocations(requests)
        .groupBy("peak_minute", *POD_KEY)
        .agg(*[expr(f"coalesce(max({name}), 0) AS {name}") for name in allocation_cols])
        .groupBy("peak_minute")
        .agg(
            expr("count(DISTINCT app) AS apps"),
            expr("count(*) AS pods"),
            *[expr(f"sum({name}) AS {name}") for name in allocation_cols],
        )
        .select(utc_date("peak_minute").alias("usage_date"), "*")
        .withColumn("rank", expr(f"row_number() OVER ({rank_window})"))
        .filter("rank = 1")
        .drop("rank")
    )


def approx_daily_percentiles(
    readings: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of CPU and memory utilisation per UTC day and role."""
    metrics = ("cpu_pct", "memory_pct")
    quantiles_sql = array_sql(double(percentile / 100) for percentile in percentiles)
    return (
        with_utilisation(compute_usage_samples(readings))
        .filter("cpu_alloc_millicores != 0 AND memory_alloc_mib != 0")
        .groupBy(utc_date("polled_at").alias("usage_date"), "role")
        .agg(
            expr("count(*) AS samples"),
            *[
                expr(
                    f"percentile_approx({name}, {quantiles_sql}, {_PERCENTILE_ACCURACY}) AS {name}"
                )
                for name in metrics
            ],
        )
        .selectExpr(
            "*", f"posexplode({array_sql(percentiles)}) AS (position, per_cent)"
        )
        .selectExpr(
            "usage_date",
            "role",
            "per_cent",
            "samples",
            *[f"{name}[position] AS {name}" for name in metrics],
        )
    )


def pod_size_classes(readings: DataFrame, settings: KMeansSettings) -> DataFrame:
    """Compute mean and peak CPU and memory usage per pod, then cluster on them with k-means."""
    feature_exprs = {
        "cpu_mean_millicores": "avg(cpu_millicores)",
        "cpu_peak_millicores": "max(cpu_millicores)",
        "memory_mean_mib": "avg(memory_mib)",
        "memory_peak_mib": "max(memory_mib)",
    }
    aggregates = [expr(f"{sql} AS {name}") for name, sql in feature_exprs.items()]
    pods = checkpoint_rows(
        compute_usage_samples(readings).groupBy(*POD_KEY).agg(*aggregates)
    )
    if pods.isEmpty():
        return pods.withColumn("cluster_id", lit(0))
    (model,) = fit_models(pods, list(feature_exprs), [settings])
    return model.assign(pods).select(*pods.columns, "cluster_id")
