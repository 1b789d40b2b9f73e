"""Queries on the CPU and memory usage of the pods that run the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.usage import report_collected_usage, report_usage
from larder.operators import capacity, usage
from larder.operators.kmeans import DEFAULT_SETTINGS
from larder.operators.sample_lines import audit_sample_files
from larder.sources import names
from larder.sources.line_archive import write_as_files
from larder.sources.tables import read_table
from larder.workspace import new_work_folder


def normalize_pod_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's CPU and memory requests to millicores and MiB."""
    allocations_df = usage.with_allocations(_read_pod_readings(spark, data_dir))
    return allocations_df.select(
        "reading_id", "cpu_alloc_millicores", "memory_alloc_mib"
    )


def pod_usage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU rate, memory usage and percent of request from consecutive readings per pod."""
    return usage.samples(_read_pod_readings(spark, data_dir))


def poll_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's utilisation per poll by summing usage and requests across its pods."""
    return usage.aggregate_polls(pod_usage_samples(spark, data_dir))


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples to CSV files and report each app's average and peak usage from them."""
    return report_usage(
        _read_pod_readings(spark, data_dir), new_work_folder(spark, "samples")
    )


def summarize_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's average and peak usage from the archived sample files."""
    work_dir = new_work_folder(spark, "samples")
    write_as_files(read_table(spark, data_dir, names.USAGE_LINES), work_dir)
    return report_collected_usage(spark, work_dir)


def audit_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines the summary skips in each archived sample file, by reason."""
    return audit_sample_files(read_table(spark, data_dir, names.USAGE_LINES))


def usage_by_app_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation per app run to show the effect of resource request changes."""
    return usage.summarize_app_runs(poll_usage(spark, data_dir))


def audit_pod_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's samples, skipped readings by reason, and late readings."""
    return usage.audit_readings(_read_pod_readings(spark, data_dir))


def size_pod_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resource requests with measured pod usage for each app and role."""
    return capacity.request_sizing(_read_pod_readings(spark, data_dir))


def recommend_pod_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend requests targeting 75 percent mean CPU and 80 percent peak memory utilisation."""
    return capacity.recommend_requests(size_pod_requests(spark, data_dir))


def daily_resource_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core-seconds and MiB-seconds each app used and requested per day."""
    return capacity.daily_usage(_read_pod_readings(spark, data_dir))


def cpu_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive samples where a pod exceeded its CPU request."""
    return capacity.overload_episodes(_read_pod_readings(spark, data_dir))


def executor_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CPU imbalance across each app's executors, an indicator of workload skew."""
    return capacity.executor_cpu_skew(_read_pod_readings(spark, data_dir))


def peak_requested_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak minute by requested CPU, for cluster sizing."""
    return capacity.daily_peak_requests(_read_pod_readings(spark, data_dir))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 utilisation for each role across all apps."""
    return capacity.approx_daily_percentiles(
        _read_pod_readings(spark, data_dir), (50, 95, 99)
    )


def cluster_pods_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pods into five size classes by measured usage, as a basis for standard requests."""
    return capacity.pod_size_classes(
        _read_pod_readings(spark, data_dir), DEFAULT_SETTINGS
    )


def _read_pod_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, names.POD_READINGS)
