"""Utilisation reports built from sample files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from larder.operators import usage
from larder.sources import filesystem
from larder.sources.sample_files import (
    append_sample_files,
    read_sample_files,
    read_valid_collector_samples,
)


def report_usage(readings_df: DataFrame, samples_path: str) -> DataFrame:
    """Append samples from ``readings_df`` to ``samples_path`` and summarise the whole directory.

    Samples are written to a hidden staging directory, then moved to a subdirectory named after
    their checksum. This makes reruns on the same readings idempotent.
    """
    spark = readings_df.sparkSession
    observation = Observation()
    checksum = expr(
        "hex(nvl(bit_xor(xxhash64(reading_id, app, pod, polled_at)), 0)) AS checksum"
    )
    staging_path = f"{samples_path}/_draft-{uuid.uuid4().hex}"
    append_sample_files(
        usage.samples(readings_df).observe(observation, checksum), staging_path
    )
    final_path = f"{samples_path}/samples-{observation.get['checksum']}"
    if not filesystem.exists(spark, final_path):
        filesystem.move(spark, staging_path, final_path)
    return usage.summarize_apps(
        usage.aggregate_polls(read_sample_files(spark, samples_path))
    )


def report_collected_usage(spark: SparkSession, samples_path: str) -> DataFrame:
    """Summarise a live collector's sample files, skipping malformed lines."""
    return usage.summarize_apps(
        usage.aggregate_polls(read_valid_collector_samples(spark, samples_path))
    )
