"""Incremental mart updates from streams of export files or edits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from larder.jobs.refresh import CountedMart
from larder.jobs.run import Run
from larder.operators.edits import apply_edits, get_latest_edits
from larder.operators.ingest import typed_rows
from larder.sources import filesystem, names
from larder.sources.tables import Table
from larder.spec import NUTRITION, DatasetSpec
from larder.streaming.sinks import (
    append_batch,
    get_batch_name,
    foreach_batch,
    parse_partition_number,
)


def append_exports(
    fields_df: DataFrame,
    mart_path: str,
    log_path: str,
    state_dir: str,
    *,
    spec: DatasetSpec = NUTRITION,
    source_name: str = names.EXPORT_LINES,
    mart_name: str = names.MART,
) -> DataStreamWriter:
    """Append valid rows from a stream of export fields to a mart, with an audit row per batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        counted_mart = CountedMart(
            batch_df, spec, source_name, Run.start(get_batch_name(spark, batch_id))
        )
        append_batch(mart_path, counted_mart.rows, batch_id)
        append_batch(log_path, counted_mart.audit(mart_name).to_frame(spark), batch_id)

    return foreach_batch(typed_rows(fields_df, spec), state_dir, write_batch)


@dataclass(frozen=True)
class MergeOnReadMart:
    """A mart stored as a base table plus delta files of recent edits, merged at read time.

    Each batch writes only its latest edit per key, regardless of the mart's size. Every
    ``fold_every`` batches, the deltas are compacted into ``table`` and the next batch starts a new
    delta directory; only the latest directory is read. Applying an edit is idempotent.
    ``fold_every`` must not change once edits have been written.
    """

    table: Table
    edits_path: str
    fold_every: int = 256
    spec: DatasetSpec = NUTRITION
    source_name: str = names.EDITS

    def read(self) -> DataFrame:
        """Read the mart with all stored edits applied."""
        spark = self.table.spark
        delta_dirs = filesystem.glob_paths(spark, f"{self.edits_path}/fold=*")
        latest_dir = max(delta_dirs, key=parse_partition_number, default=None)
        if not latest_dir or not any(
            filesystem.glob_paths(spark, f"{latest_dir}/*/*.parquet")
        ):
            return self.table.read()
        latest_edits_df = get_latest_edits(spark.read.parquet(latest_dir), self.spec)
        return apply_edits(
            self.table.read(), latest_edits_df, self.spec, self.source_name
        )

    def apply(self, latest_edits_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of upserts and deletes, given the latest edit per key."""
        generation, batch_offset = divmod(batch_id, self.fold_every)
        latest_edits_df.write.parquet(
            f"{self.edits_path}/fold={generation}/turn={batch_offset}", mode="overwrite"
        )
        if batch_offset == self.fold_every - 1:
            self.fold()

    def fold(self) -> None:
        """Compact the edits into ``table``, making them visible to readers of the base table."""
        self.table.replace(self.read())


def apply_edit_stream(
    edits: DataFrame, mart: MergeOnReadMart, state_dir: str
) -> DataStreamWriter:
    """Apply a stream of edits to ``mart``.

    The state store retains the latest edit per key, including tombstones for deleted rows, so a
    late-arriving edit never overrides a newer one.
    """
    latest_edits_df = get_latest_edits(edits, mart.spec)
    return foreach_batch(latest_edits_df, state_dir, mart.apply).outputMode("update")
