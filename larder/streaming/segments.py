"""Streaming segment profiles and incremental k-means training."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.kmeans import ClusterSummary, describe_clusters
from larder.operators.mart import filter_valid_rows
from larder.operators.model import SegmentModel
from larder.operators.segments import compute_cluster_profile
from larder.sources import filesystem
from larder.sources.tables import Table
from larder.spec import NUTRITION, DatasetSpec
from larder.streaming.sinks import foreach_batch, parse_partition_number
from larder.workspace import create_small_dataframe

_STATE_SCHEMA = (
    "centres ARRAY<ARRAY<DOUBLE>>, weights ARRAY<DOUBLE>, rows_seen ARRAY<BIGINT>"
)


def publish_profile(
    rows: DataFrame,
    model: SegmentModel,
    profile: Table,
    state_dir: str,
    *,
    spec: DatasetSpec = NUTRITION,
) -> DataStreamWriter:
    """Overwrite ``profile`` with the cumulative segment sizes and means after each batch."""
    profile_df = compute_cluster_profile(
        model.assign(filter_valid_rows(rows, spec)), spec.features
    )
    writer = foreach_batch(
        profile_df, state_dir, lambda batch_df, _: profile.replace(batch_df)
    )
    return writer.outputMode("complete")


@dataclass(frozen=True)
class StreamingKMeansState:
    """The state of a streaming k-means model, whose centres are running means.

    Attributes:
        model: The fixed scaler and the current centres.
        weights: The effective row count of each centre.
        rows_seen: The number of streamed rows assigned to each centre.
    """

    model: SegmentModel
    weights: tuple[float, ...]
    rows_seen: tuple[int, ...]

    @classmethod
    def starting_from(
        cls, model: SegmentModel, weight: float = 1000.0
    ) -> StreamingKMeansState:
        """Initialise from a saved model, giving each centre a prior weight of ``weight`` rows."""
        return cls(model, (weight,) * len(model.centres), (0,) * len(model.centres))

    def absorb(
        self, clusters: list[ClusterSummary], decay: float, max_pull: float
    ) -> StreamingKMeansState:
        """Scale the weights by ``decay``, then move each centre towards its batch centroid."""
        centres = list(self.model.centres)
        weights = [weight * decay for weight in self.weights]
        rows_seen = list(self.rows_seen)
        for cluster in clusters:
            index = cluster.cluster_id
            weights[index] += cluster.count
            rows_seen[index] += cluster.count
            learning_rate = min(cluster.count / weights[index], max_pull)
            centres[index] = tuple(
                old + learning_rate * (new - old)
                for old, new in zip(centres[index], cluster.centroid)
            )
        model = SegmentModel.of(self.model.scaler, centres)
        return StreamingKMeansState(model, tuple(weights), tuple(rows_seen))


def train_streaming_kmeans(
    rows: DataFrame,
    start: StreamingKMeansState,
    state_dir: str,
    *,
    decay: float = 0.9,
    max_pull: float = 0.25,
    spec: DatasetSpec = NUTRITION,
) -> DataStreamWriter:
    """Train mini-batch k-means on the valid rows. Read the result with :func:`load_latest_centres`.

    A ``decay`` of 1 weights all rows equally; smaller values let the centres adapt to drift.
    ``max_pull`` caps the learning rate: regardless of batch size, a centre moves at most that
    fraction of the distance to its batch centroid.
    """
    if not (0 <= decay <= 1 and 0 <= max_pull <= 1):
        raise ValueError(
            f"Decay and pull must lie between 0 and 1, but are {decay}, {max_pull}"
        )

    def update_centres(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_state = _load_centres_after_batch(
            spark, start, state_dir, batch_id - 1
        )
        new_state = previous_state.absorb(
            describe_clusters(batch_df, previous_state.model), decay, max_pull
        )
        state_row = (new_state.model.centres, new_state.weights, new_state.rows_seen)
        state_df = create_small_dataframe(spark, [state_row], _STATE_SCHEMA)
        state_df.write.parquet(_centres_path(state_dir, batch_id), mode="overwrite")

    return foreach_batch(
        filter_valid_rows(rows, spec).select(*spec.features), state_dir, update_centres
    )


def load_latest_centres(
    spark: SparkSession, start: StreamingKMeansState, state_dir: str
) -> StreamingKMeansState:
    """Return the latest state saved by :func:`train_streaming_kmeans`, or ``start`` if none."""
    files = filesystem.glob_paths(spark, f"{_centres_path(state_dir, '*')}/*.parquet")
    last_batch_id = max(
        (parse_partition_number(posixpath.dirname(path)) for path in files), default=-1
    )
    return _load_centres_after_batch(spark, start, state_dir, last_batch_id)


def _load_centres_after_batch(
    spark: SparkSession, start: StreamingKMeansState, state_dir: str, batch_id: int
) -> StreamingKMeansState:
    if batch_id < 0:
        return start
    state_row = (
        spark.read.schema(_STATE_SCHEMA)
        .parquet(_centres_path(state_dir, batch_id))
        .first()
    )
    model = SegmentModel.of(start.model.scaler, state_row.centres)
    return StreamingKMeansState(
        model, tuple(state_row.weights), tuple(state_row.rows_seen)
    )


def _centres_path(state_dir: str, batch_id: int | str) -> str:
    return f"{state_dir}/centres/batch_id={batch_id}"
