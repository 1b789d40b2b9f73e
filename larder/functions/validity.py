"""Row-level validation rules for the mart.

Spark orders NaN above infinity, so an upper bound already excludes it. Range checks can therefore
be plain comparisons, which allows predicate pushdown to Parquet and JDBC sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, expr, lit

from larder.functions.sql_text import double, quote_identifier
from larder.spec import DatasetSpec


def in_ranges(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Return true where every given column is in range. Reversed or NaN bounds match nothing."""
    conditions = [
        (
            f"{quote_identifier(name)} >= {double(low)} AND {quote_identifier(name)} <= {double(high)}"
            if low <= high
            else "false"
        )
        for name, (low, high) in ranges.items()
    ]
    return expr(" AND ".join(conditions))


def is_valid(spec: DatasetSpec) -> Column:
    """Return true where all features are numbers within range, and false or null otherwise."""
    return in_ranges({feature: spec.ranges[feature] for feature in spec.features})


def has_missing_features(features: Sequence[str]) -> Column:
    """Return true where any feature is null or NaN, and false otherwise."""
    conditions = [
        f"{quoted} IS NULL OR isnan({quoted})"
        for quoted in map(quote_identifier, features)
    ]
    return expr(" OR ".join(conditions))


def validation_error(spec: DatasetSpec, feature: str) -> Column:
    """Return a feature's error code ('missing', 'below' or 'above'), or null if it is valid."""
    quoted = quote_identifier(feature)
    low, high = spec.ranges[feature]
    return expr(f"""CASE WHEN {quoted} IS NULL OR isnan({quoted}) THEN 'missing'
                 WHEN {quoted} < {double(low)} THEN 'below'
                 WHEN {quoted} > {double(high)} THEN 'above' END""")


def validation_errors(spec: DatasetSpec) -> Column:
    """Return a row's errors, such as 'fat:missing,salt:above', or an empty string if valid."""
    errors = [
        concat(lit(f"{feature}:"), validation_error(spec, feature))
        for feature in spec.features
    ]
    return concat_ws(",", *errors)
