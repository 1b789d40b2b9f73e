"""Stateful streaming with one state row per pod. Readings arrive in ``reading_id`` order.

State is stored in a table rather than managed by a per-key state function, which would process all
of a pod's readings in a single Python task. Here each batch is a regular DataFrame, so a sliced
window runs in the JVM and can parallelise even a single hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.usage import POD_KEY
from larder.streaming.sinks import foreach_batch
from larder.workspace import cache_temporarily, run_concurrently

# Sorts a pod's state row before its rows in the current batch.
ARRIVAL_ORDER = ("is_new", "reading_id")

# Each batch writes state only for the pods it contains; periodic full snapshots include idle pods.
# State files older than the last completed snapshot are never read again.
BATCHES_PER_SNAPSHOT = 32

# A batch's output and the updated state rows for its pods.
StateUpdateResult = tuple[DataFrame, DataFrame]


def process_with_pod_state(
    readings: DataFrame,
    update_state: Callable[[DataFrame], AbstractContextManager[StateUpdateResult]],
    write_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    forget_after: timedelta | None,
) -> DataStreamWriter:
    """Run ``update_state`` on each batch and its pods' state; pass the output to ``write_batch``.

    ``forget_after`` is an optional state TTL: a pod's state expires after that long without a
    reading. The TTL uses processing time, so event timestamps cannot affect it.
    """

    def get_state_path(batch_id: int) -> str:
        return f"{state_dir}/pods/{batch_id}"

    def load_previous_state(spark: SparkSession, batch_id: int) -> DataFrame:
        snapshot_id = (batch_id - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
        state_df = spark.read.parquet(
            *map(get_state_path, range(snapshot_id, batch_id))
        )
        if forget_after is None:
            return state_df
        return state_df.filter(current_timestamp() - col("heard_at") <= forget_after)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            input_df = stack.enter_context(cache_temporarily(batch_df)).selectExpr(
                "*", "true AS is_new"
            )
            if batch_id > 0:
                previous_state_df = load_previous_state(batch_df.sparkSession, batch_id)
                active_state_df = _get_latest_pod_state(
                    previous_state_df.join(
                        batch_df.select(*POD_KEY).distinct(), list(POD_KEY), "left_semi"
                    )
                )
                active_state_df = active_state_df.drop(
                    "batch_id", "heard_at"
                ).selectExpr("*", "false AS is_new")
                cached_state_df = stack.enter_context(
                    cache_temporarily(active_state_df)
                )
                input_df = input_df.unionByName(
                    cached_state_df, allowMissingColumns=True
                )
            output_df, new_state_df = stack.enter_context(update_state(input_df))
            new_state_df = new_state_df.selectExpr(
                "*", f"{batch_id}L AS batch_id", "now() AS heard_at"
            )
            if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
                new_state_df = _get_latest_pod_state(
                    new_state_df.unionByName(previous_state_df)
                )
            write_state = partial(
                new_state_df.write.parquet, get_state_path(batch_id), mode="overwrite"
            )
            run_concurrently(
                batch_df.sparkSession,
                [partial(write_batch, output_df, batch_id), write_state],
            )

    return foreach_batch(readings, state_dir, process_batch)


def _get_latest_pod_state(state_df: DataFrame) -> DataFrame:
    latest_row = expr("max_by(struct(*), batch_id) AS newest")
    return state_df.groupBy(*POD_KEY).agg(latest_row).select("newest.*")
