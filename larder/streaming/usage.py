"""Live utilisation metrics from a stream of pod readings.

Unlike the batch reports, which reorder late readings, these jobs drop any reading older than the
pod's last accepted one, because the sample it would affect has already been emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.times import HOUR, MINUTE, period_index, period_start
from larder.jobs.usage import report_collected_usage
from larder.operators.sample_lines import SAMPLE_FIELDS, format_sample_lines
from larder.operators.sliced_window import aggregate_preceding, apply_sliced_window
from larder.operators.usage import (
    AMOUNTS,
    IS_ALLOCATED,
    IS_USABLE,
    POD_KEY,
    SAMPLE_COLUMNS,
    with_usage,
    with_utilisation,
)
from larder.sources import filesystem
from larder.sources.delimited import write_lines
from larder.streaming.pod_memory import (
    ARRIVAL_ORDER,
    StateUpdateResult,
    process_with_pod_state,
)
from larder.streaming.sinks import (
    PartitionedTable,
    append_batch,
    get_batch_folder,
    read_batches,
)
from larder.workspace import cache_temporarily

WINDOW_SECONDS = 5 * MINUTE

_WINDOW_SCHEMA = """app STRING, window_start TIMESTAMP, samples BIGINT, cpu_millicores DOUBLE,
                    memory_mib DOUBLE, cpu_alloc_millicores BIGINT, memory_alloc_mib BIGINT,
                    peak_pod_memory_mib DOUBLE"""


def monitor_usage(
    readings: DataFrame,
    samples_path: str,
    state_dir: str,
    *,
    forget_after: timedelta | None = None,
) -> DataStreamWriter:
    """Compute utilisation samples for each batch and append them to ``samples_path``."""
    write_batch = partial(append_batch, samples_path)
    return process_with_pod_state(
        readings.filter(IS_USABLE),
        _compute_batch_samples,
        write_batch,
        state_dir,
        forget_after,
    )


def read_samples(spark: SparkSession, samples_path: str) -> DataFrame:
    """Read all samples written by :func:`monitor_usage`."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SAMPLE_COLUMNS.items()
    )
    return read_batches(spark, samples_path, schema)


def monitor_usage_to_csv(
    readings: DataFrame,
    samples_path: str,
    state_dir: str,
    *,
    forget_after: timedelta | None = None,
) -> DataStreamWriter:
    """Like :func:`monitor_usage`, but write the ten-field CSV files read by the usage summary."""

    def write_batch(samples_df: DataFrame, batch_id: int) -> None:
        batch_dir = get_batch_folder(samples_df.sparkSession, samples_path, batch_id)
        write_lines(
            format_sample_lines(samples_df),
            ",".join(SAMPLE_FIELDS),
            batch_dir,
            "overwrite",
        )

    filesystem.make_folder(readings.sparkSession, samples_path)
    return process_with_pod_state(
        readings.filter(IS_USABLE),
        _compute_batch_samples,
        write_batch,
        state_dir,
        forget_after,
    )


def monitor_and_report(
    readings: DataFrame, samples_path: str, state_dir: str
) -> DataFrame:
    """Process the readings that arrived since the last call, then summarise all sample files."""
    writer = monitor_usage_to_csv(readings, samples_path, state_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return report_collected_usage(readings.sparkSession, samples_path)


def maintain_usage_windows(
    readings: DataFrame,
    windows_path: str,
    state_dir: str,
    *,
    forget_after: timedelta | None = None,
) -> DataStreamWriter:
    """Maintain one row of totals per app and five-minute tumbling window at ``windows_path``.

    Totals are stored in the table itself, partitioned by hour. No watermark is needed to drop old
    samples, no window state is held in memory, and a late sample rewrites only its own partition.
    """

    def upsert_window_totals(samples_df: DataFrame, batch_id: int) -> None:
        windowed_df = samples_df.filter(IS_ALLOCATED).withColumns(
            {
                "hour": period_index("polled_at", HOUR),
                "window_start": period_start("polled_at", WINDOW_SECONDS),
                "samples": lit(1),
                "peak_pod_memory_mib": col("memory_mib"),
            }
        )
        with cache_temporarily(
            _aggregate_window_totals(windowed_df)
        ) as batch_totals_df:
            _get_windows_table(samples_df.sparkSession, windows_path).merge(
                batch_totals_df,
                lambda existing_df: _aggregate_window_totals(
                    existing_df.unionByName(batch_totals_df)
                ),
                f"{state_dir}/staging",
                batch_id,
            )

    return process_with_pod_state(
        readings.filter(IS_USABLE),
        _compute_batch_samples,
        upsert_window_totals,
        state_dir,
        forget_after,
    )


def read_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """Read usage relative to requests, per app and window, from :func:`maintain_usage_windows`."""
    totals_df = _get_windows_table(spark, windows_path).read()
    return totals_df.selectExpr(
        "app",
        "window_start",
        "samples",
        "try_divide(100 * cpu_millicores, cpu_alloc_millicores) AS cpu_pct",
        "try_divide(100 * memory_mib, memory_alloc_mib) AS memory_pct",
        "peak_pod_memory_mib",
    )


@contextmanager
def _compute_batch_samples(rows: DataFrame) -> Iterator[StateUpdateResult]:
    """Yield the batch's utilisation samples and the updated pod state.

    A pod's last accepted reading is always its latest so far, so a running maximum gives the
    baseline for each new reading.
    """
    counters = expr("struct(polled_at, reading_id, now_ns, cpu_usage_ns)")
    with_baseline_df = apply_sliced_window(
        rows, POD_KEY, ARRIVAL_ORDER, baseline=aggregate_preceding(F.max, counters)
    )
    samples_df = with_utilisation(
        with_usage(with_baseline_df.filter("polled_at >= baseline.polled_at"))
    )
    state_df = rows.groupBy(*POD_KEY).agg(F.max(counters).alias("newest"))
    yield samples_df.selectExpr(*SAMPLE_COLUMNS), state_df.selectExpr(
        *POD_KEY, "newest.*"
    )


def _get_windows_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _WINDOW_SCHEMA, "hour")


def _aggregate_window_totals(partial_totals_df: DataFrame) -> DataFrame:
    return partial_totals_df.groupBy("hour", "app", "window_start").agg(
        *[expr(f"sum({name}) AS {name}") for name in ("samples", *AMOUNTS)],
        expr("max(peak_pod_memory_mib) AS peak_pod_memory_mib"),
    )
