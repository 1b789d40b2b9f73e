"""Streaming alerts for pods that are close to running out of memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.quantities import parse_mebibytes
from larder.functions.sql_text import double
from larder.operators.columns import projection_barrier
from larder.operators.sliced_window import (
    HotKeyStats,
    SlicedWindow,
    aggregate_preceding,
    lag_struct,
)
from larder.operators.usage import MEMORY_PCT, POD_KEY
from larder.streaming.pod_memory import (
    ARRIVAL_ORDER,
    StateUpdateResult,
    process_with_pod_state,
)
from larder.streaming.sinks import append_batch, read_batches
from larder.workspace import cache_temporarily

_ALERT_SCHEMA = (
    "reading_id BIGINT, app STRING, pod STRING, polled_at TIMESTAMP, memory_pct DOUBLE"
)


def raise_memory_alerts(
    readings: DataFrame,
    alerts_path: str,
    state_dir: str,
    *,
    alert_at_pct: float = 90,
    rearm_below_pct: float = 80,
    forget_after: timedelta | None = None,
) -> DataStreamWriter:
    """Append an alert when a pod's memory usage reaches ``alert_at_pct`` of its request.

    Further alerts for the pod are suppressed until usage drops below ``rearm_below_pct``, which
    prevents flapping around the threshold. Late and duplicate readings are ignored.
    """
    if rearm_below_pct > alert_at_pct:
        raise ValueError("An alert cannot be re-armed above the level that raises it")
    memory_usage_df = (
        readings.filter("memory_bytes IS NOT NULL")
        .select(
            "*",
            projection_barrier(
                parse_mebibytes("memory_request").alias("memory_alloc_mib")
            ),
        )
        .filter("memory_alloc_mib != 0")
        .selectExpr("reading_id", *POD_KEY, "polled_at", f"{MEMORY_PCT} AS memory_pct")
        .selectExpr(
            "*",
            f"""CASE WHEN memory_pct >= {double(alert_at_pct)} THEN true
                     WHEN memory_pct < {double(rearm_below_pct)} THEN false END AS is_high""",
        )
    )
    write_batch = partial(append_batch, alerts_path)
    return process_with_pod_state(
        memory_usage_df, _detect_alerts, write_batch, state_dir, forget_after
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read all alerts written by :func:`raise_memory_alerts`."""
    return read_batches(spark, alerts_path, _ALERT_SCHEMA)


@contextmanager
def _detect_alerts(rows: DataFrame) -> Iterator[StateUpdateResult]:
    """Yield the batch's alerts and the updated pod state.

    A high reading triggers an alert unless the previous reading was also high, ignoring readings
    between the two thresholds.
    """
    window = SlicedWindow.fit(rows, HotKeyStats.of(rows, POD_KEY), ARRIVAL_ORDER)
    running_max_df = window.apply(
        rows, newest=aggregate_preceding(F.max, col("polled_at"))
    )
    in_order_df = running_max_df.filter("newest IS NULL OR polled_at > newest").select(
        rows.columns
    )
    with cache_temporarily(in_order_df) as accepted_df:
        alerts_df = (
            window.apply(
                accepted_df.filter("is_high IS NOT NULL"), before=lag_struct("is_high")
            )
            .filter("is_new AND is_high AND before.is_high IS NOT TRUE")
            .selectExpr("reading_id", *POD_KEY, "polled_at", "memory_pct")
        )
        state_df = accepted_df.groupBy(*POD_KEY).agg(
            expr("max(polled_at) AS polled_at"),
            expr(
                "max_by(is_high, polled_at) FILTER (WHERE is_high IS NOT NULL) AS is_high"
            ),
        )
        yield alerts_df, state_df
