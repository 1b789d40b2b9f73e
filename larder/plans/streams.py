"""Backfills that replay a table through a streaming job and return the job's stored output."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.jobs.cluster import MODEL_FILE
from larder.jobs.usage import report_collected_usage
from larder.operators.mart import build_mart_schema
from larder.operators.segments import compute_cluster_profile
from larder.plans.marts import working_copy
from larder.plans.segments import load_current_model
from larder.sources import names
from larder.sources.delimited import stream_delimited
from larder.sources.line_archive import archive_header
from larder.sources.models import load_model, save_model
from larder.sources.tables import ParquetTable, read_table
from larder.spec import NUTRITION
from larder.streaming.alerts import raise_memory_alerts, read_alerts
from larder.streaming.mart import MergeOnReadMart, append_exports, apply_edit_stream
from larder.streaming.replay import replay_files, replay_rows
from larder.streaming.segments import (
    StreamingKMeansState,
    load_latest_centres,
    train_streaming_kmeans,
    publish_profile,
)
from larder.streaming.sinks import read_batches
from larder.streaming.usage import (
    maintain_usage_windows,
    monitor_usage_to_csv,
    monitor_usage,
    read_samples,
    read_windows,
)
from larder.workspace import new_work_folder


def stream_files_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files one batch at a time and return the resulting mart."""
    work_dir = new_work_folder(spark, "exports")
    lines_df = read_table(spark, data_dir, names.EXPORT_LINES)
    header = archive_header(lines_df)
    mart_path = f"{work_dir}/{names.MART}"
    log_path = f"{work_dir}/{names.REFRESH_LOG}"

    def build_writer(input_dir: str) -> DataStreamWriter:
        return append_exports(
            stream_delimited(spark, input_dir, header), mart_path, log_path, work_dir
        )

    replay_files(lines_df, work_dir, build_writer)
    return read_batches(spark, mart_path, build_mart_schema(NUTRITION))


def stream_mart_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all product edits in arrival order and return the resulting mart."""
    work_dir = new_work_folder(spark, "edits")
    mart = MergeOnReadMart(
        working_copy(spark, data_dir, names.MART, work_dir), f"{work_dir}/winners"
    )
    edits_df = read_table(spark, data_dir, names.EDITS)
    replay_rows(
        edits_df,
        work_dir,
        lambda stream_df: apply_edit_stream(stream_df, mart, work_dir),
        "edit_id",
    )
    return mart.read()


def stream_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all source rows and return the published segment profile for the latest model."""
    work_dir = new_work_folder(spark, "profile")
    model = load_current_model(spark, data_dir)
    profile_table = ParquetTable(spark, work_dir, names.SEGMENT_PROFILE)
    source_df = read_table(spark, data_dir, names.SOURCE)
    replay_rows(
        source_df,
        work_dir,
        lambda stream_df: publish_profile(stream_df, model, profile_table, work_dir),
    )
    if not profile_table.exists():
        return compute_cluster_profile(
            model.assign(source_df.limit(0)), NUTRITION.features
        )
    return profile_table.read()


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest model on all source rows and return its centroids and their drift.

    The centroids are saved as a model that can be loaded for cluster assignment. They are returned
    in original units, while ``distance_moved`` is in scaled units.
    """
    work_dir = new_work_folder(spark, "centres")
    initial_state = StreamingKMeansState.starting_from(
        load_current_model(spark, data_dir)
    )
    source_df = read_table(spark, data_dir, names.SOURCE)
    replay_rows(
        source_df,
        work_dir,
        lambda stream_df: train_streaming_kmeans(stream_df, initial_state, work_dir),
    )
    final_state = load_latest_centres(spark, initial_state, work_dir)
    save_model(spark, final_state.model, f"{work_dir}/{MODEL_FILE}")
    saved_model = load_model(spark, f"{work_dir}/{MODEL_FILE}")
    cluster_stats = zip(
        final_state.rows_seen,
        map(math.dist, initial_state.model.centres, saved_model.centres),
    )
    return saved_model.centre_table(
        spark, cluster_stats, "cluster_count BIGINT, distance_moved DOUBLE"
    )


def monitor_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming monitor's samples. Unlike the batch job, it drops late readings."""
    return read_samples(spark, _replay_readings(spark, data_dir, monitor_usage))


def report_live_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream usage samples to CSV and report per-app usage from those files alone."""
    return report_collected_usage(
        spark, _replay_readings(spark, data_dir, monitor_usage_to_csv)
    )


def stream_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings and return per-app usage against requests in five-minute windows."""
    return read_windows(
        spark, _replay_readings(spark, data_dir, maintain_usage_windows)
    )


def stream_memory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time a pod's memory usage rose to 90 percent of its request."""
    return read_alerts(spark, _replay_readings(spark, data_dir, raise_memory_alerts))


def _replay_readings(
    spark: SparkSession, data_dir: str, job: Callable[..., DataStreamWriter]
) -> str:
    """Replay all readings through ``job`` in arrival order and return its output path."""
    work_dir = new_work_folder(spark, "pods")
    output_path = f"{work_dir}/output"

    def build_writer(stream_df: DataFrame) -> DataStreamWriter:
        return job(stream_df, output_path, work_dir)

    replay_rows(
        read_table(spark, data_dir, names.POD_READINGS),
        work_dir,
        build_writer,
        "reading_id",
    )
    return output_path
