"""Model persistence. A model's scaler and centres form one row in a file or registry table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from larder.operators.model import Scaler, SegmentModel
from larder.sources.artefacts import replace_file
from larder.sources.tables import Table
from larder.workspace import create_small_dataframe

_MODEL_PARAMS_SCHEMA = "feature_means ARRAY<DOUBLE>, feature_stds ARRAY<DOUBLE>, centres ARRAY<ARRAY<DOUBLE>>"


def save_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    """Save the feature order, scaler and centres to ``path``, overwriting any existing file."""
    row = (model.scaler.features, *_get_model_params(model))
    replace_file(
        create_small_dataframe(
            spark, [row], f"features ARRAY<STRING>, {_MODEL_PARAMS_SCHEMA}"
        ),
        path,
        "parquet",
    )


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load a model written by :func:`save_model`, with no loss of precision."""
    row = spark.read.parquet(path).first()
    return _model_from_row(row, row.features)


def load_latest_models(
    registry_df: DataFrame, features: Sequence[str], count: int
) -> dict[int, SegmentModel]:
    """Load the ``count`` models with the highest ids in the registry, keyed by id, newest first."""
    rows = registry_df.orderBy(desc("model_id")).take(count)
    return {row.model_id: _model_from_row(row, features) for row in rows}


def load_latest_model(registry_df: DataFrame, features: Sequence[str]) -> SegmentModel:
    """Load the model with the highest id in the registry."""
    for model in load_latest_models(registry_df, features, 1).values():
        return model
    raise ValueError("The model table is empty")


def iter_model_batches(
    registry_df: DataFrame, features: Sequence[str], size: int
) -> Iterator[dict[int, SegmentModel]]:
    """Yield all registered models in batches of up to ``size``, keyed by id, newest first."""
    remaining_df = registry_df
    while models := load_latest_models(remaining_df, features, size):
        yield models
        if len(models) < size:
            return
        remaining_df = registry_df.filter(col("model_id") < min(models))


def register_model(registry: Table, model: SegmentModel, saved_at: datetime) -> int:
    """Append ``model`` to the registry as the latest version and return its assigned id."""
    max_id = (
        registry.read().agg(F.max("model_id")).first()[0] if registry.exists() else None
    )
    model_id = (max_id or 0) + 1
    schema = f"model_id BIGINT, saved_at TIMESTAMP, {_MODEL_PARAMS_SCHEMA}"
    registry.append(
        create_small_dataframe(
            registry.spark, [(model_id, saved_at, *_get_model_params(model))], schema
        )
    )
    return model_id


def _get_model_params(model: SegmentModel) -> tuple:
    return model.scaler.means, model.scaler.stds, model.centres


def _model_from_row(row: Row, features: Sequence[str]) -> SegmentModel:
    scaler = Scaler(tuple(features), tuple(row.feature_means), tuple(row.feature_stds))
    return SegmentModel.of(scaler, row.centres)
