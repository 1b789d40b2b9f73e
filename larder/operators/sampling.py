"""Random sampling for model training and for estimating key distributions."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, substring_index, xxhash64

from larder.workspace import checkpoint_rows


def sample_rows(df: DataFrame, fraction: float, random_state: int) -> DataFrame:
    """Sample each row independently with probability ``fraction``; 1 or more keeps all rows.

    Parquet rows are sampled by hashing their table-relative file path and row index. The sample is
    therefore deterministic across cluster sizes and task retries, but changes when the table is
    rewritten. Other sources have no stable row order, so their sample is checkpointed to at least
    keep it consistent across the passes of one job.
    """
    if not fraction >= 0:
        raise ValueError(f"The sample fraction must not be negative, but is {fraction}")
    if fraction >= 1:
        return df
    try:
        metadata = df.metadataColumn("_metadata")
        relative_path = substring_index(
            metadata.file_path, "/", -_get_relative_path_depth(df)
        )
        row_hash = xxhash64(
            lit(random_state), relative_path, metadata.file_size, metadata.row_index
        )
        return df.filter(shiftrightunsigned(row_hash, 11) < int(fraction * 2**53))
    except AnalysisException:
        return checkpoint_rows(df.sample(fraction=float(fraction), seed=random_state))


def take_bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample about ``size`` rows, capped at twice that, for planning work on the full dataset."""
    return df.sample(fraction=size / max(df.count(), size), seed=seed).limit(2 * size)


def _get_relative_path_depth(df: DataFrame) -> int:
    """Return the maximum number of path components below the input files' common directory."""
    files = df.inputFiles()
    common_depth = os.path.commonprefix(files).count("/")
    return max((file.count("/") - common_depth + 1 for file in files), default=1)
