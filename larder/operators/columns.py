"""Column validation and reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, inline, lit, struct

from larder.errors import MissingColumnsError


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise MissingColumnsError, naming the source, if ``df`` lacks any of ``columns``."""
    missing = sorted(set(columns).difference(df.columns))
    if missing:
        raise MissingColumnsError(
            f"'{source_name}' lacks required columns: {', '.join(missing)}"
        )


def projection_barrier(*columns: Column) -> Column:
    """Wrap named expressions to block predicate pushdown through their projection.

    Catalyst pushes a filter below a projection by inlining the projected expressions into every
    predicate, which repeats expensive work such as parsing. A single-row generator prevents this.
    """
    return inline(array(struct(*columns)))


def add_missing_feature_rows(summary: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from a one-row-per-feature summary."""
    feature_col = explode(lit(list(features))).alias("feature")
    all_features = summary.sparkSession.range(1, numPartitions=1).select(feature_col)
    return all_features.join(broadcast(summary), "feature", "left")
