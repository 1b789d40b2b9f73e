"""Co-locate both sides of each bucket, salting skewed buckets to keep task sizes bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.llm.arrays import run_starts
from larder.operators.lookup import broadcast_if_small
from larder.workspace import checkpoint_rows

# Estimated size of a row of a few integers in a broadcast hash table.
_BROADCAST_ROW_BYTES = 64


def materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of a few integer columns, and broadcast it if it is small enough."""
    df = checkpoint_rows(df)
    return broadcast_if_small(df, df.count() * _BROADCAST_ROW_BYTES)


def assign_cells(df: DataFrame, id_column: str, max_rows_per_side: int) -> DataFrame:
    """Replace ``bucket`` with ``cell``, limiting each side to about ``max_rows_per_side`` rows.

    Each probe row (``is_visitor``) shares exactly one cell with each build (resident) row in its
    bucket. A skewed bucket becomes a grid: each side is salted, then replicated once per salt value
    of the other side.
    """
    skewed_buckets = (
        df.groupBy("bucket")
        .agg(
            expr(f"ceil(count_if(is_visitor) / {max_rows_per_side}) AS visitor_parts"),
            expr(
                f"ceil(count_if(NOT is_visitor) / {max_rows_per_side}) AS resident_parts"
            ),
        )
        .filter("greatest(visitor_parts, resident_parts) > 1")
    )
    salt = f"pmod(xxhash64({id_column}), if(is_visitor, visitor_parts, resident_parts))"
    other_salts = (
        "sequence(0, greatest(if(is_visitor, resident_parts, visitor_parts) - 1, 0))"
    )
    cell = f"xxhash64(bucket, if(is_visitor, {salt}, other), if(is_visitor, other, {salt}))"
    return (
        df.join(materialize_and_maybe_broadcast(skewed_buckets), "bucket", "left")
        .fillna(1, ["visitor_parts", "resident_parts"])
        .selectExpr("*", f"explode({other_salts}) AS other")
        .withColumn("cell", expr(cell))
        .drop("bucket", "visitor_parts", "resident_parts", "other")
    )


def partition_by_cell(df: DataFrame) -> DataFrame:
    """Repartition and sort so that each cell's rows are contiguous, with build rows first."""
    return df.repartition("cell").sortWithinPartitions("cell", "is_visitor")


def align_batches_to_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of :func:`partition_by_cell` so that no cell spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_cell_start = run_starts(combined["cell"].to_numpy())[-1]
        if last_cell_start:
            yield combined[:last_cell_start]
        pending = [combined[last_cell_start:]]
    yield from pending
