"""Backfills that replay stored data through a streaming job.

Data is moved into the job's input directory in batches. The job is started for each batch and stops
once it has caught up, as it would under a scheduler, so each run resumes from persisted state only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.sql_text import double, quote_identifier
from larder.sources import filesystem
from larder.sources.line_archive import restore_files
from larder.sources.tables import stream_parquet
from larder.streaming.sinks import parse_partition_number

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    df: DataFrame,
    work_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    order_by: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` through ``job``, ordering batches by the numeric column ``order_by`` if set."""
    if order_by:
        boundaries = df.approxQuantile(
            order_by, np.linspace(0, 1, deliveries + 1).tolist(), 0.01
        )[1:-1]
        batch_expr = " + ".join(
            [
                "0",
                *[
                    f"int({quote_identifier(order_by)} > {double(boundary)})"
                    for boundary in boundaries
                ],
            ]
        )
    else:
        batch_expr = f"pmod(xxhash64(*), {deliveries})"
    batched_df = df.withColumn("parcel", expr(batch_expr))
    batched_df.write.parquet(f"{work_dir}/waiting", partitionBy="parcel")

    def build_writer(input_dir: str) -> DataStreamWriter:
        return job(stream_parquet(df.sparkSession, input_dir, df.schema))

    _replay_in_batches(df.sparkSession, work_dir, build_writer, deliveries)


def replay_files(
    lines_df: DataFrame,
    work_dir: str,
    job: Callable[[str], DataStreamWriter],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all files from a line archive into an input directory that is passed to ``job``."""
    restore_files(lines_df, f"{work_dir}/waiting")
    _replay_in_batches(lines_df.sparkSession, work_dir, job, deliveries)


def _replay_in_batches(
    spark: SparkSession,
    work_dir: str,
    job: Callable[[str], DataStreamWriter],
    deliveries: int,
) -> None:
    input_dir = f"{work_dir}/inbox"
    partition_paths = sorted(
        filesystem.glob_paths(spark, f"{work_dir}/waiting/*=*"),
        key=parse_partition_number,
    )
    for batch_paths in np.array_split(partition_paths, deliveries):
        filesystem.move_into(spark, batch_paths.tolist(), input_dir)
        job(input_dir).trigger(availableNow=True).start().awaitTermination()
