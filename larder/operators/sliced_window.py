"""Window functions for skewed keys that may be too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module scans the key columns
once to detect hot keys. Any hot key is range-partitioned into slices of consecutive rows, using
boundaries sampled from its sort keys, and is processed as a parallel prefix scan:

1. each slice is aggregated to one summary, before any shuffle;
2. a window over a key's summaries computes the values each slice needs from the other slices;
3. those values are added to the slice as one carry row, and a per-slice window computes the result.

The result is exact for any choice of boundaries. Without hot keys the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from larder.functions.sql_text import hash_sql, quote_identifier
from larder.workspace import get_shuffle_partitions

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16

AggregateFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowExpression:
    """A window function over the rows of a key; see the four factory functions below."""

    reach: Literal["previous", "earlier", "later", "overall"]
    value: Column
    combine: AggregateFunction | None = None


def lag_struct(*columns: str) -> WindowExpression:
    """Build a struct of the previous row's ``columns``; null for a key's first row."""
    return WindowExpression("previous", struct(*columns))


def aggregate_preceding(agg_func: AggregateFunction, value: Column) -> WindowExpression:
    """Aggregate ``value`` over all preceding rows with ``F.sum``, ``F.min`` or ``F.max``."""
    return WindowExpression("earlier", value, agg_func)


def aggregate_following(agg_func: AggregateFunction, value: Column) -> WindowExpression:
    """Aggregate ``value`` over all following rows with ``F.sum``, ``F.min`` or ``F.max``."""
    return WindowExpression("later", value, agg_func)


def aggregate_partition(agg_func: AggregateFunction, value: Column) -> WindowExpression:
    """Aggregate ``value`` over all rows of the key with ``F.sum``, ``F.min`` or ``F.max``."""
    return WindowExpression("overall", value, agg_func)


@dataclass(frozen=True)
class HotKeyStats:
    """The target row count per slice, and the hashes of the keys that exceed it."""

    keys: tuple[str, ...]
    hot: tuple[int, ...]
    slice_rows: float

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeyStats:
        """Detect hot keys by row count. There can be no more hot keys than slices."""
        num_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
        )
        counts = df.selectExpr(f"{hash_sql(keys)} AS key").rollup("key").count()
        top_keys = counts.filter(f"count > {_SAMPLES_PER_SLICE}").orderBy(desc("count"))
        key_counts = dict(top_keys.take(num_slices + 1))
        slice_rows = max(key_counts.pop(None, 0) / num_slices, _SAMPLES_PER_SLICE)
        hot_hashes = sorted(
            key for key, count in key_counts.items() if count > slice_rows
        )
        return cls(tuple(keys), tuple(hot_hashes), slice_rows)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        hashes = ", ".join(f"{key}L" for key in self.hot)
        return F.expr(f"{hash_sql(self.keys)} IN ({hashes})" if hashes else "false")


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys``; ``order_by`` must uniquely identify rows within a key.

    ``cuts`` has one row per hot key, holding the sort key values at which its slices begin.
    """

    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    cuts: pa.Table

    @classmethod
    def fit(
        cls, df: DataFrame, key_stats: HotKeyStats, order_by: Sequence[str]
    ) -> SlicedWindow:
        """Sample slice boundaries from ``df``. They are also valid for any subset of its rows."""
        if not key_stats.hot:
            return cls(key_stats.keys, tuple(order_by), pa.table({}))
        indices_sql = (
            f"sequence({_SAMPLES_PER_SLICE}, size(draws), {_SAMPLES_PER_SLICE})"
        )
        boundaries = (
            df.filter(key_stats.is_hot())
            .selectExpr(
                f"{hash_sql(key_stats.keys)} AS _key",
                f"{_sort_key_sql(order_by)} AS position",
            )
            .sample(fraction=_SAMPLES_PER_SLICE / key_stats.slice_rows, seed=0)
            .groupBy("_key")
            .agg(F.expr("sort_array(collect_list(position)) AS draws"))
            .filter(f"size(draws) >= {_SAMPLES_PER_SLICE}")
            .selectExpr(
                "_key",
                f"transform({indices_sql}, step -> element_at(draws, step)) AS _cuts",
            )
        )
        return cls(key_stats.keys, tuple(order_by), boundaries.toArrow())

    def apply(self, df: DataFrame, **exprs: WindowExpression) -> DataFrame:
        """Add a column per keyword, and ``slice``. The result is partitioned by keys and slice."""
        return (
            self._by_slice(df, exprs) if self.cuts.num_rows else self._by_key(df, exprs)
        )

    def _by_key(self, df: DataFrame, exprs: dict[str, WindowExpression]) -> DataFrame:
        window_args = [["_part", *self.keys], [], self.order_by]
        result_cols = {
            name: _to_window_column(expr, expr.value, *window_args)
            for name, expr in exprs.items()
        }
        # Sorting on a leading hash is much faster than comparing strings with a common prefix.
        hashed = df.selectExpr("*", "0 AS slice", f"{hash_sql(self.keys)} AS _part")
        return hashed.repartition(*self.keys).withColumns(result_cols).drop("_part")

    def _by_slice(self, df: DataFrame, exprs: dict[str, WindowExpression]) -> DataFrame:
        partition_cols = ["_part", *self.keys, "slice"]
        sliced = self._with_slice(df).selectExpr(
            "*", f"{hash_sql(partition_cols[1:])} AS _part"
        )
        slice_aggs = []
        carry_cols = {"_is_row": lit(False)}
        result_cols = {}
        for name, expr in exprs.items():
            slice_aggs.append(self._summary(expr).alias(name))
            carry_value = col(name)
            row_value = when(col("_is_row"), expr.value)
            carry_cols[name] = _to_window_column(
                expr, carry_value, self.keys, [], ["slice"]
            )
            window_args = [partition_cols, ["_is_row"], self.order_by]
            if expr.reach == "overall":
                result_cols[name] = coalesce(
                    _to_window_column(expr, carry_value, *window_args),
                    _to_window_column(expr, row_value, *window_args),
                )
            else:
                result_cols[name] = _to_window_column(
                    expr, row_value.otherwise(carry_value), *window_args
                )
        carry_rows = (
            sliced.filter("_is_cut")
            .groupBy(partition_cols)
            .agg(*slice_aggs)
            .withColumns(carry_cols)
        )
        return (
            sliced.selectExpr("*", "true AS _is_row")
            .unionByName(carry_rows, allowMissingColumns=True)
            .repartition(*self.keys, "slice")
            .withColumns(result_cols)
            .filter("_is_row")
            .drop("_part", "_is_cut", "_is_row")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Set ``slice`` to the count of boundaries at or before a row, by unrolled binary search."""
        boundaries = broadcast(df.sparkSession.createDataFrame(self.cuts))
        sliced = df.join(boundaries, F.expr(f"_key = {hash_sql(self.keys)}"), "left")
        sliced = sliced.selectExpr("*", "0 AS slice", "_key IS NOT NULL AS _is_cut")
        for bit in reversed(range(max(map(len, self.cuts["_cuts"])).bit_length())):
            reaches_boundary = (
                f"get(_cuts, slice + {2**bit - 1}) <= {_sort_key_sql(self.order_by)}"
            )
            sliced = sliced.withColumn(
                "slice", F.expr(f"if({reaches_boundary}, slice + {2**bit}, slice)")
            )
        return sliced.drop("_key", "_cuts")

    def _summary(self, expr: WindowExpression) -> Column:
        if expr.reach == "previous":
            return max_by(expr.value, F.expr(_sort_key_sql(self.order_by)))
        return expr.combine(expr.value)


def apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **exprs: WindowExpression,
) -> DataFrame:
    """Fit and apply a window. ``df`` is scanned several times, so checkpoint it if expensive."""
    return SlicedWindow.fit(df, HotKeyStats.of(df, keys), order_by).apply(df, **exprs)


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(map(quote_identifier, order_by))})"


def _to_window_column(
    expr: WindowExpression,
    value: Column,
    keys: Sequence[str],
    sort_prefix: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    """Convert ``expr`` to a native window column; ``sort_prefix`` always sorts first, ascending."""
    direction = desc if expr.reach == "later" else asc
    window = Window.partitionBy(*keys).orderBy(*sort_prefix, *map(direction, order_by))
    if expr.reach == "previous":
        return lag(value).over(window)
    frame_end = Window.unboundedFollowing if expr.reach == "overall" else -1
    return expr.combine(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
