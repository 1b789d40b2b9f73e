"""Spark session utilities for checkpointing, staging, caching and running concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's JVM and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint_rows`, but as Parquet to allow column pruning."""
    return _read_back_parquet(df, new_work_folder(df.sparkSession, prefix))


@contextmanager
def stage_temporarily(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` like :func:`stage_as_parquet` and delete the staging directory on exit."""
    spark = df.sparkSession
    path = new_work_folder(spark, "brief")
    # The write fails if the path exists, so once it succeeds the directory is safe to delete.
    staged_df = _read_back_parquet(df, path)
    try:
        yield staged_df
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def stage_and_clean_shuffles(df: DataFrame, prefix: str) -> DataFrame:
    """Stage ``df`` with :func:`stage_as_parquet` and immediately delete its shuffle files.

    Spark would otherwise keep them until a later garbage collection. Using the underlying JVM
    RDD avoids Python workers.
    """
    spark = df.sparkSession
    jvm_rdd = df._jdf.toDF().rdd()
    rdd_df = DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, df._jdf.schema()), spark
    )
    staged_df = stage_as_parquet(rdd_df, prefix)
    jvm_rdd.cleanShuffleDependencies(True)
    return staged_df


@contextmanager
def cache_temporarily(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit, unless the caller had already cached it."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _read_back_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="errorifexists", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
