"""Derive utilisation per sample, poll and app from cumulative pod counter readings.

A *reading* holds a pod's cumulative CPU time. A *sample* is the rate between two consecutive
readings. A *poll* is all samples of an app at one timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larder.functions.quantities import BYTES_PER_MIB, parse_mebibytes, parse_millicores
from larder.functions.sql_text import round_sql
from larder.functions.times import period_index
from larder.operators.columns import projection_barrier
from larder.operators.sliced_window import (
    HotKeyStats,
    SlicedWindow,
    aggregate_preceding,
    lag_struct,
)

POD_KEY = ("app", "pod")
TIME_ORDER = ("polled_at", "now_ns", "reading_id")
READING_SCHEMA = """reading_id BIGINT, polled_at TIMESTAMP, app STRING, pod STRING, role STRING,
    now_ns BIGINT, cpu_usage_ns BIGINT, memory_bytes BIGINT, cpu_request STRING,
    memory_request STRING"""
SAMPLE_COLUMNS = {
    "reading_id": "BIGINT",
    "polled_at": "TIMESTAMP",
    "app": "STRING",
    "pod": "STRING",
    "role": "STRING",
    "cpu_millicores": "DOUBLE",
    "memory_mib": "DOUBLE",
    "cpu_alloc_millicores": "BIGINT",
    "memory_alloc_mib": "BIGINT",
    "cpu_pct": "DOUBLE",
    "memory_pct": "DOUBLE",
}
AMOUNTS = ("cpu_millicores", "memory_mib", "cpu_alloc_millicores", "memory_alloc_mib")

# A longer gap between polls means that monitoring had stopped.
GAP_SECONDS = 600

IS_USABLE = """cpu_usage_ns IS NOT NULL AND memory_bytes IS NOT NULL
               AND role IS NOT NULL AND role != ''"""
IS_ALLOCATED = "cpu_alloc_millicores IS NOT NULL AND memory_alloc_mib IS NOT NULL"
MEMORY_PCT = f"try_divide(1e2 * memory_bytes / {BYTES_PER_MIB}, memory_alloc_mib)"


def with_allocations(readings: DataFrame) -> DataFrame:
    """Add the CPU and memory requests as whole millicores and MiB."""
    return readings.select(
        "*",
        projection_barrier(
            parse_millicores("cpu_request").alias("cpu_alloc_millicores"),
            parse_mebibytes("memory_request").alias("memory_alloc_mib"),
        ),
    )


def with_baselines(
    readings: DataFrame, key_stats: HotKeyStats | None = None
) -> DataFrame:
    """Keep usable readings and add the counters of the pod's previous one as ``baseline``."""
    usable = readings.filter(IS_USABLE)
    window = SlicedWindow.fit(
        usable, key_stats or HotKeyStats.of(readings, POD_KEY), TIME_ORDER
    )
    return window.apply(usable, baseline=lag_struct("now_ns", "cpu_usage_ns"))


def with_usage(paired_readings: DataFrame) -> DataFrame:
    """Keep the readings that yield a sample against their ``baseline``, and add resource usage.

    There is no sample without a baseline, when the clock did not advance, or when the counter
    was reset. The added columns are ``elapsed_ns``, ``cpu_ns`` and, rounded to 3 decimals,
    ``cpu_millicores`` and ``memory_mib``.
    """
    return (
        paired_readings.filter(
            "now_ns > baseline.now_ns AND cpu_usage_ns >= baseline.cpu_usage_ns"
        )
        .selectExpr(
            "*",
            "now_ns - baseline.now_ns AS elapsed_ns",
            "cpu_usage_ns - baseline.cpu_usage_ns AS cpu_ns",
        )
        .selectExpr(
            "*",
            f"{round_sql('1e3 * cpu_ns / elapsed_ns', 3)} AS cpu_millicores",
            f"{round_sql(f'memory_bytes / {BYTES_PER_MIB}', 3)} AS memory_mib",
        )
    )


def with_utilisation(usage_df: DataFrame) -> DataFrame:
    """Add allocations and utilisation percentages (2 decimals, computed from unrounded usage)."""
    cpu_pct = "try_divide(1e5 * cpu_ns, double(elapsed_ns) * cpu_alloc_millicores)"
    return with_allocations(usage_df).selectExpr(
        "*",
        f"{round_sql(cpu_pct, 2)} AS cpu_pct",
        f"{round_sql(MEMORY_PCT, 2)} AS memory_pct",
    )


def compute_usage_samples(readings: DataFrame) -> DataFrame:
    """Return the readings that yield a sample, with their resource usage."""
    return with_usage(with_baselines(readings))


def samples(readings: DataFrame) -> DataFrame:
    """Return one row per sample, ordering late readings by event time and ignoring duplicates."""
    return with_utilisation(compute_usage_samples(readings)).selectExpr(*SAMPLE_COLUMNS)


def aggregate_polls(pod_samples: DataFrame) -> DataFrame:
    """Sum usage and requests over an app's pods per poll, and compute utilisation from the sums."""
    return (
        pod_samples.filter(IS_ALLOCATED)
        .groupBy("app", "polled_at")
        .agg(
            expr("count(*) AS samples"),
            *[expr(f"sum({name}) AS {name}") for name in AMOUNTS],
        )
        .filter("cpu_alloc_millicores != 0 AND memory_alloc_mib != 0")
        .selectExpr(
            "*",
            "100 * cpu_millicores / cpu_alloc_millicores AS cpu_pct",
            "100 * memory_mib / memory_alloc_mib AS memory_pct",
        )
    )


def summarize_apps(app_polls: DataFrame) -> DataFrame:
    """Compute each app's average and peak utilisation over its polls, to 2 decimals."""
    # Round to 8 decimals first so that floating-point summation order cannot affect rounding ties.
    metrics = [
        expr(
            f"round(round({statistic}({resource}_pct), 8), 2) AS {resource}_{statistic}_pct"
        )
        for resource in ("cpu", "memory")
        for statistic in ("avg", "max")
    ]
    return app_polls.groupBy("app").agg(expr("count(*) AS polls"), *metrics)


def summarize_app_runs(app_polls: DataFrame) -> DataFrame:
    """Sessionise polls into runs and compute unrounded :func:`summarize_apps` metrics per run.

    A gap longer than ``GAP_SECONDS`` ends a run and cannot fit inside a time bucket of that size.
    Polls are therefore pre-aggregated per bucket, so only one row per bucket has to be sorted.
    """
    buckets = app_polls.groupBy("app", period_index("polled_at", GAP_SECONDS)).agg(
        expr("min(polled_at) AS started_at"),
        expr("max(polled_at) AS ended_at"),
        expr("count(*) AS polls"),
        expr("sum(cpu_pct) AS cpu_sum"),
        expr("max(cpu_pct) AS cpu_max"),
        expr("sum(memory_pct) AS memory_sum"),
        expr("max(memory_pct) AS memory_max"),
    )
    window_sql = "OVER (PARTITION BY app ORDER BY started_at)"
    is_same_run = f"unix_seconds(started_at) - unix_seconds(lag(ended_at) {window_sql}) <= {GAP_SECONDS}"
    return (
        buckets.selectExpr("*", f"if({is_same_run}, 0, 1) AS starts_run")
        .selectExpr("*", f"CAST(sum(starts_run) {window_sql} AS INT) AS run_no")
        .groupBy("app", "run_no")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(polls) AS polls"),
            expr("sum(cpu_sum) / sum(polls) AS cpu_avg_pct"),
            expr("max(cpu_max) AS cpu_max_pct"),
            expr("sum(memory_sum) / sum(polls) AS memory_avg_pct"),
            expr("max(memory_max) AS memory_max_pct"),
        )
    )


def audit_readings(readings: DataFrame) -> DataFrame:
    """Count each app's readings by outcome, and those that arrived out of order for their pod."""
    key_stats = HotKeyStats.of(readings, POD_KEY)
    by_event_time = with_baselines(readings, key_stats).selectExpr(
        "app",
        """CASE WHEN baseline IS NULL THEN 'first_readings'
                WHEN now_ns <= baseline.now_ns THEN 'no_elapsed'
                WHEN cpu_usage_ns < baseline.cpu_usage_ns THEN 'counter_resets'
                ELSE 'samples' END AS finding""",
    )
    high_watermark = aggregate_preceding(
        F.max, expr(f"if({IS_USABLE}, polled_at, NULL)")
    )
    by_arrival = (
        SlicedWindow.fit(readings, key_stats, ["reading_id"])
        .apply(readings, newest=high_watermark)
        .filter(f"polled_at < newest OR NOT ({IS_USABLE})")
        .selectExpr("app", f"if({IS_USABLE}, 'late', 'unusable')")
    )
    findings = (
        "unusable",
        "first_readings",
        "no_elapsed",
        "counter_resets",
        "samples",
        "late",
    )
    return (
        by_event_time.union(by_arrival)
        .groupBy("app")
        .agg(
            expr("count_if(finding != 'late') AS readings"),
            *[
                expr(f"count_if(finding = '{finding}') AS {finding}")
                for finding in findings
            ],
        )
    )
