"""Change data capture (CDC) operators that apply an edit log to a mart.

An edit has ``edit_id``, ``edited_at``, ``is_deleted`` and the full new row. Edits may arrive late
or be duplicated; the most recent edit per key takes precedence.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from larder.functions.text import has_text
from larder.functions.validity import is_valid
from larder.operators.lookup import lookup_join
from larder.operators.mart import conform_to_spec, add_lineage_columns
from larder.operators.sliced_window import aggregate_following, apply_sliced_window
from larder.spec import DatasetSpec
from larder.workspace import checkpoint_rows

_EDIT_COLUMNS = ("edited_at", "edit_id", "is_deleted")


def get_latest_edits(edits: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the latest edit per key, by timestamp and then ID. Edits without a key are ignored.

    Using an aggregation means hot keys are partially aggregated before the shuffle. In a streaming
    query, the state store retains the latest edit per key, including deletes.
    """
    return _latest_edits_by(edits, spec, [spec.key])


def apply_edits(
    mart: DataFrame, latest_edits: DataFrame, spec: DatasetSpec, source_table: str
) -> DataFrame:
    """Remove all mart rows for each edited key, then insert its edit if valid and not a delete.

    This operation is idempotent. ``latest_edits`` is read twice.
    """
    unchanged = lookup_join(
        mart, latest_edits.select(spec.key), [spec.key], "left_anti"
    )
    upserts = latest_edits.filter(~col("is_deleted") & is_valid(spec))
    new_rows = add_lineage_columns(upserts, source_table, col("edited_at"))
    return unchanged.select(mart.columns).union(new_rows.select(mart.columns))


def build_version_history(
    mart: DataFrame, edits: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Build an SCD Type 2 history with ``[valid_from, valid_to)`` validity intervals.

    ``valid_to`` is null for open versions. Mart rows are the initial versions, regardless of their
    timestamps. Each edit closes its key's open versions and, if valid and not a delete, opens a
    new one. Edits with the same key and timestamp are deduplicated, keeping the highest ID.
    """
    changes = checkpoint_rows(_latest_edits_by(edits, spec, [spec.key, "edited_at"]))
    first_changes = changes.groupBy(spec.key).agg(F.min("edited_at").alias("valid_to"))
    base_rows = mart.select(*spec.columns, col("refreshed_at").alias("valid_from"))
    initial_versions = lookup_join(base_rows, first_changes, [spec.key], "left")
    next_edited_at = aggregate_following(F.min, col("edited_at"))
    edit_versions = apply_sliced_window(
        changes, [spec.key], ["edited_at"], valid_to=next_edited_at
    )
    upserts = edit_versions.filter(~col("is_deleted") & is_valid(spec))
    return initial_versions.union(
        upserts.select(*spec.columns, "edited_at", "valid_to")
    )


def snapshot_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the mart as of ``timestamp``, given the output of :func:`build_version_history`."""
    is_expired = coalesce(col("valid_to") <= timestamp, lit(False))
    return history.filter((col("valid_from") <= timestamp) & ~is_expired).drop(
        "valid_from", "valid_to"
    )


def _latest_edits_by(
    edits: DataFrame, spec: DatasetSpec, group_cols: list[str]
) -> DataFrame:
    edit_struct = struct(*_EDIT_COLUMNS, *spec.labels, *spec.features)
    return (
        conform_to_spec(edits, spec, "edits", keep=_EDIT_COLUMNS)
        .filter(has_text(spec.key))
        .groupBy(group_cols)
        .agg(F.max(edit_struct).alias("_edit"))
        .select(spec.key, "_edit.*")
    )
