"""Idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.sources import filesystem
from larder.workspace import get_shuffle_partitions


def foreach_batch(
    stream_df: DataFrame, state_dir: str, process: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``process`` and checkpoints to ``state_dir``."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    return writer.foreachBatch(process)


def get_batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a name for the current batch, stable across retries and unique across queries."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def get_batch_folder(spark: SparkSession, path: str, batch_id: int) -> str:
    """Return the current batch's partition directory under ``path``."""
    return f"{path}/batch={get_batch_name(spark, batch_id)}"


def append_batch(path: str, rows: DataFrame, batch_id: int) -> None:
    """Append a batch to the Parquet table at ``path`` as a partition that a retry overwrites."""
    rows.write.parquet(
        get_batch_folder(rows.sparkSession, path, batch_id), mode="overwrite"
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`. The result is empty before the first batch."""
    return _read_if_exists(spark, path, schema).drop("batch")


def parse_partition_number(folder: str) -> int:
    """Parse the integer partition value from a path such as ``.../bucket=7``."""
    return int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table of aggregates, partitioned by period index and updated in place by a stream.

    Each batch reads and rewrites only the affected partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str

    def read(self) -> DataFrame:
        """Read the table, including its partition column."""
        return _read_if_exists(self.spark, self.path, self._stored_schema)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        staging_path: str,
        batch_id: int,
    ) -> None:
        """Rewrite the partitions in ``updates_df`` by applying ``merge_fn`` to their existing rows.

        New partitions are written once to a per-batch directory under ``staging_path`` and then
        swapped in. A retried batch reuses the staged partitions and only completes the swap, so
        updates are applied exactly once. ``merge_fn`` must not leave a partition empty.
        """
        column = self.partition_column
        batch_dir = f"{staging_path}/batch_id={batch_id}"
        if not filesystem.exists(self.spark, f"{batch_dir}/_WRITTEN"):
            affected_partitions = {
                value for (value,) in updates_df.select(column).distinct().collect()
            }
            reader = self.spark.read.schema(self._stored_schema)
            paths = self._folders(affected_partitions)
            existing_df = (
                reader.option("basePath", self.path) if paths else reader
            ).parquet(*paths)
            merged_df = merge_fn(existing_df).repartition(
                get_shuffle_partitions(self.spark), column
            )
            merged_df.write.parquet(
                f"{batch_dir}/new", mode="overwrite", partitionBy=column
            )
            filesystem.touch(self.spark, f"{batch_dir}/_WRITTEN")
        staged_paths = list(
            filesystem.glob_paths(self.spark, f"{batch_dir}/new/{column}=*")
        )
        superseded_paths = self._folders(set(map(parse_partition_number, staged_paths)))
        filesystem.move_into(self.spark, superseded_paths, f"{batch_dir}/superseded")
        filesystem.move_into(self.spark, staged_paths, self.path)

    def _folders(self, partition_values: set[int]) -> list[str]:
        partition_paths = filesystem.glob_paths(
            self.spark, f"{self.path}/{self.partition_column}=*"
        )
        return [
            path
            for path in partition_paths
            if parse_partition_number(path) in partition_values
        ]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {self.partition_column} BIGINT"


def _read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)
