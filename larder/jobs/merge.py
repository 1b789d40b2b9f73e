"""Incremental mart updates from edits, as an alternative to a full refresh."""

from __future__ import annotations

from larder.jobs.run import require_distinct_tables
from larder.operators.edits import apply_edits, get_latest_edits
from larder.sources.tables import Table
from larder.spec import NUTRITION, DatasetSpec
from larder.workspace import checkpoint_rows


def merge_edits(edits: Table, mart: Table, *, spec: DatasetSpec = NUTRITION) -> None:
    """Apply upserts and deletes to ``mart``. A failed merge leaves the mart unchanged."""
    require_distinct_tables(edits, mart)
    latest_edits_df = checkpoint_rows(get_latest_edits(edits.read(), spec))
    mart.replace(apply_edits(mart.read(), latest_edits_df, spec, edits.name))
