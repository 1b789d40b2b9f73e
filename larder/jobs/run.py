"""Job run metadata and precondition checks."""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.errors import DuplicateRunError
from larder.sources.tables import Table


@dataclass(frozen=True)
class Run:
    """A run id and the start timestamp shared by all of the run's outputs."""

    run_id: str
    started_at: datetime

    def __post_init__(self) -> None:
        if self.started_at.tzinfo is None:
            raise ValueError("A run's time needs a time zone")

    @classmethod
    def start(cls, run_id: str | None = None) -> Run:
        """Create a run starting now, generating an id like 20250301T093000Z-1f2e3d4c if omitted."""
        now = datetime.now(UTC)
        return cls(run_id or f"{now:%Y%m%dT%H%M%SZ}-{secrets.token_hex(4)}", now)

    def rows_in(self, table: Table) -> DataFrame:
        """Return this run's rows from a log or history table."""
        return table.read().filter(col("run_id") == self.run_id)

    def is_recorded_in(self, table: Table) -> bool:
        """Return whether a log or history table contains this run."""
        return table.exists() and not self.rows_in(table).isEmpty()

    def refuse_if_recorded_in(self, table: Table) -> None:
        """Raise if this run is already recorded; file-based tables have no unique constraint."""
        if self.is_recorded_in(table):
            raise DuplicateRunError(f"Run '{self.run_id}' is already in '{table.name}'")


def require_distinct_tables(*tables: Table) -> None:
    """Raise if any tables share a location, which would overwrite or corrupt their data."""
    locations = [table.location for table in tables]
    for table, location in zip(tables, locations):
        if locations.count(location) > 1:
            raise ValueError(f"Table '{table.name}' cannot have two roles in one job")
