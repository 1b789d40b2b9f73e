"""Segmentation model: a feature scaler and the cluster centres in the scaled space."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from larder.errors import TrainingDataError
from larder.functions.numbers import all_finite
from larder.functions.sql_text import array_sql, stddev_sql, double, quote_identifier
from larder.operators.columns import projection_barrier
from larder.operators.distances import Point, with_squared_distances
from larder.workspace import create_small_dataframe


@dataclass(frozen=True)
class Scaler:
    """Standardises features to z-scores. A feature with zero standard deviation maps to 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def __post_init__(self) -> None:
        if not len(self.features) == len(self.means) == len(self.stds):
            raise ValueError(
                f"The scaler's numbers don't fit the features {self.features}"
            )

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"z_{feature}" for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns, preserving missing values."""
        z_scores = [
            (
                f"({name} - {double(mean)}) / {double(std)}"
                if std
                else f"{name} - double({name})"
            )
            for name, mean, std in zip(
                map(quote_identifier, self.features), self.means, self.stds
            )
        ]
        aliased_exprs = [
            f"{score} AS {quote_identifier(column)}"
            for score, column in zip(z_scores, self.columns)
        ]
        return df.selectExpr("*", *aliased_exprs)

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Scale a matrix with one column per feature."""
        stds = np.array(self.stds)
        return (values - np.array(self.means)) / np.where(stds > 0, stds, np.inf)

    def unscale(self, point: Point) -> tuple[float, ...]:
        """Convert a scaled point back to original units."""
        return tuple(
            z * std + mean for z, mean, std in zip(point, self.means, self.stds)
        )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> tuple[Scaler, int]:
    """Fit a scaler in one pass and return it with the row count. All values must be finite."""
    row_count, finite_count, means, stds = df.agg(
        expr("count(*)"),
        count_if(all_finite(*features)),
        expr(
            array_sql(
                f"coalesce(avg({quote_identifier(feature)}), 0D)"
                for feature in features
            )
        ),
        expr(array_sql(f"coalesce({stddev_sql(feature)}, 0D)" for feature in features)),
    ).first()
    if finite_count < row_count:
        raise TrainingDataError(
            f"{row_count - finite_count} of {row_count} rows lack a finite feature value"
        )
    return Scaler(tuple(features), tuple(means), tuple(stds)), row_count


@dataclass(frozen=True)
class SegmentModel:
    """A scaler and k-means centres. A centre's index is its ``cluster_id``."""

    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]

    @classmethod
    def of(cls, scaler: Scaler, centres: Iterable[Point]) -> SegmentModel:
        """Create a model from any iterable of centres."""
        return cls(scaler, tuple(tuple(map(float, centre)) for centre in centres))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns, the nearest centre's ``cluster_id`` and the ``distance`` to it.

        Ties go to the lowest id. Missing features are excluded from the distance. No shuffle.
        """
        scaled_df = self.scaler.transform(df)
        distances_df = with_squared_distances(
            scaled_df, self.scaler.columns, self.centres, "_squares"
        )
        position_sql = "array_position(_squares, array_min(_squares))"
        assignment = projection_barrier(
            expr(f"CAST({position_sql} - 1 AS INT) AS cluster_id"),
            expr("sqrt(array_min(_squares)) AS distance"),
        )
        return distances_df.select("*", assignment).drop("_squares")

    def centre_table(
        self, spark: SparkSession, extra_values: Iterable[tuple], extra_schema: str
    ) -> DataFrame:
        """Return one row per centre: its id, coordinates in original units and ``extra_values``."""
        centre_schema = ", ".join(
            f"centre_{feature} DOUBLE" for feature in self.scaler.features
        )
        rows = [
            (cluster_id, *self.scaler.unscale(centre), *values)
            for cluster_id, (centre, values) in enumerate(
                zip(self.centres, extra_values, strict=True)
            )
        ]
        return create_small_dataframe(
            spark, rows, f"cluster_id INT, {centre_schema}, {extra_schema}"
        )
