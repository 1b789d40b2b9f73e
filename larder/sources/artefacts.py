"""Write small run artefacts as single files on any file system Spark can access."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.sources import filesystem
from larder.workspace import new_work_folder


def replace_file(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write a small DataFrame to a single file at ``path``, replacing any existing file.

    Spark writes directories, and overwrite mode would delete any directory at a mistyped path.
    To avoid that, write to a new staging directory and copy its single part file to ``path``.
    """
    spark = df.sparkSession
    staging_dir = new_work_folder(spark, "file")
    df.coalesce(1).write.save(staging_dir, file_format, **options)
    (part_file,) = filesystem.glob_paths(spark, f"{staging_dir}/part-*")
    filesystem.copy_file(spark, part_file, path)


def write_metrics(metrics_df: DataFrame, path: str) -> None:
    """Write the single row of ``metrics_df`` as a JSON object with UTC timestamps."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    replace_file(
        metrics_df, path, "json", timeZone="UTC", timestampFormat=timestamp_format
    )


def write_profile(profile_df: DataFrame, path: str) -> None:
    """Write a CSV file with a header and one row per cluster, sorted by ``cluster_id``."""
    sorted_df = profile_df.repartition(1).sortWithinPartitions("cluster_id")
    replace_file(sorted_df, path, "csv", header="true")
