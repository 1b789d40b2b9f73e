"""Squared Euclidean distances from every row to a short list of points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from larder.functions.sql_text import array_sql, double, quote_identifier
from larder.operators.blocks import to_matrix

# The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is about 50x slower.
# This many squared-difference terms stay under that limit, even when a query needs two sets.
_MAX_CODEGEN_TERMS = 60

Point = Sequence[float]


def with_squared_distances(
    df: DataFrame,
    feature_cols: Sequence[str],
    points: Sequence[Point],
    output_col: str,
    biases: Sequence[float] | None = None,
) -> DataFrame:
    """Add an array column of squared distances to ``points``, plus optional per-point ``biases``.

    Null or NaN features are excluded from the row's distances.
    """
    biases = biases or [0.0] * len(points)
    if len(points) * len(feature_cols) > _MAX_CODEGEN_TERMS:
        return df.withColumn(
            output_col,
            _squared_distances_udf(feature_cols, np.array(points), np.array(biases)),
        )

    # Pass the points as data rather than inlined constants, so the generated code is independent
    # of their values and is compiled only once across iterations and models.
    fields, distance_exprs = [], []
    for index, point in enumerate(points):
        fields += [
            f"{double(value)} AS p{index}_{axis}" for axis, value in enumerate(point)
        ]
        fields.append(f"{double(biases[index])} AS plus{index}")
        squared_terms = [
            f"_known{axis} * pow(_at{axis} - _points.p{index}_{axis}, 2)"
            for axis in range(len(feature_cols))
        ]
        distance_exprs.append(" + ".join([*squared_terms, f"_points.plus{index}"]))
    feature_exprs = [
        f"nanvl({quote_identifier(column)}, NULL)" for column in feature_cols
    ]
    return df.selectExpr(
        "*",
        *[
            f"coalesce({expr}, 0D) AS _at{axis}"
            for axis, expr in enumerate(feature_exprs)
        ],
        *[
            f"if({expr} IS NULL, 0D, 1D) AS _known{axis}"
            for axis, expr in enumerate(feature_exprs)
        ],
        f"explode(array(struct({', '.join(fields)}))) AS _points",
    ).selectExpr(
        *map(quote_identifier, df.columns),
        f"{array_sql(distance_exprs)} AS {output_col}",
    )


def _squared_distances_udf(
    feature_cols: Sequence[str], points: np.ndarray, biases: np.ndarray
) -> Column:
    def compute_distances(*columns: pa.Array) -> pa.Array:
        block = to_matrix(columns)
        sq_distances = np.array(
            [np.nansum(np.square(block - point), axis=1) for point in points]
        ).T
        offsets = np.arange(len(block) + 1, dtype=np.int32) * len(points)
        return pa.ListArray.from_arrays(offsets, (sq_distances + biases).ravel())

    return arrow_udf(compute_distances, "array<double>")(*feature_cols)
