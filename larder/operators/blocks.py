"""NumPy inside tasks, for distance work too wide for generated Java to stay fast."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small enough for a block's distance matrix to stay in the processor's cache.
BLOCK_ROWS = 1024


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Arrow columns of doubles as a matrix with one row per point; nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    ).T


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A points-by-centres matrix, summed in the same order as the SQL form so that ties agree."""
    total = np.zeros((len(centres), len(points)))
    for axis in range(points.shape[1]):
        total += np.square(points[:, axis] - centres[:, axis, None])
    return total.T


def sum_over_blocks(
    rows: DataFrame,
    summarize: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum of ``summarize(block)`` over all blocks of ``rows``, whose columns are all numeric.

    Each task adds up its own blocks, and a shuffle adds up the tasks, so only one array of the
    given ``shape`` is ever collected.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            points = to_matrix(batch.columns)
            for start in range(0, len(points), BLOCK_ROWS):
                total += summarize(points[start : start + BLOCK_ROWS])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = rows.mapInArrow(add_up, "cell BIGINT, value DOUBLE")
    result = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").agg(F.sum("value")).collect():
        result.flat[cell] = value
    return result
