"""Thresholds for pruning a count table to fit a model size budget."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def floor_power_of_two(count_column: str) -> Column:
    """Round a positive count down to a power of two, giving at most 63 distinct values."""
    return expr(f"shiftleft(1L, length(bin({count_column})) - 1)")


def min_count_for_budget(
    entries_by_magnitude: Iterable[tuple[int, int]], max_entries: int
) -> int:
    """Return the lowest power-of-two count threshold that keeps at most ``max_entries`` entries."""
    for power, n_entries in sorted(entries_by_magnitude, reverse=True):
        max_entries -= n_entries
        if max_entries < 0:
            return 2 * power
    return 1
