"""Helpers for building SQL fragments.

Expressions that repeat per feature or per centre are written as SQL, because Spark parses a
whole expression in one call to the JVM while each ``Column`` operator costs several.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a DOUBLE literal that round-trips exactly."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_sql(items: Iterable[object]) -> str:
    """Build a SQL array from the given expressions or integers."""
    return f"array({', '.join(map(str, items))})"


def hash_sql(columns: Iterable[str]) -> str:
    """Build SQL for a 64-bit hash of the given columns."""
    return f"xxhash64({', '.join(map(quote_identifier, columns))})"


def round_sql(expression: str, decimals: int = 0) -> str:
    """Build SQL that rounds a DOUBLE expression half away from zero.

    Spark's ``round`` converts every value to a string, which dominates the cost for narrow rows.
    This instead increases the magnitude by a few ULPs so that ``rint`` sees no tie at exact halves.
    """
    scale = 10**decimals
    return f"(rint(({expression}) * {double(scale * (1 + 2**-50))}) / {double(scale)})"


def stddev_sql(column: str) -> str:
    """Build SQL for the sample standard deviation.

    The result is exactly 0 for a single row or a constant column, and null for no rows. Merging
    partial aggregates can otherwise give a constant column a deviation of 1e-17, and dividing by
    that would amplify floating-point noise into a feature.
    """
    quoted = quote_identifier(column)
    return f"CASE WHEN min({quoted}) = max({quoted}) THEN 0D ELSE stddev_samp({quoted}) END"
