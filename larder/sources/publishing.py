"""Staged publishing: replace the data at a path without deleting it or exposing partial writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from larder.sources import filesystem

_VERSION_DIGITS = 8


@dataclass(frozen=True)
class PublishedPath:
    """A path that contains only the current version of its data, so any tool can read it.

    New data is staged next to the path and swapped in with two renames. Previous versions are
    archived under ``<path>.versions``. Assumes a single writer.
    """

    spark: SparkSession
    path: str

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then publish its output."""
        staging_path = f"{self.path}.draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        self.settle()
        try:
            if self._exists(self.path):
                filesystem.make_folder(self.spark, f"{self.path}.versions")
                filesystem.move(self.spark, self.path, self._outgoing)
            filesystem.move(self.spark, staging_path, self.path)
        finally:
            self.settle()

    def current(self) -> str:
        """Return ``path``, or the outgoing version's path if a writer crashed between renames."""
        is_interrupted = not self._exists(self.path) and self._exists(self._outgoing)
        return self._outgoing if is_interrupted else self.path

    def settle(self) -> None:
        """Archive the outgoing version, or roll back to it if the swap did not complete."""
        if self._exists(self._outgoing):
            last_version = max(
                (int(path[-_VERSION_DIGITS:]) for path in self.superseded()), default=0
            )
            archive_path = (
                f"{self.path}.versions/v{last_version + 1:0{_VERSION_DIGITS}d}"
            )
            target = archive_path if self._exists(self.path) else self.path
            filesystem.move(self.spark, self._outgoing, target)

    def superseded(self) -> list[str]:
        """Return the paths of archived versions, oldest first."""
        return sorted(
            filesystem.glob_paths(self.spark, f"{self.path}.versions/v[0-9]*")
        )

    @property
    def _outgoing(self) -> str:
        return f"{self.path}.versions/outgoing"

    def _exists(self, path: str) -> bool:
        return filesystem.exists(self.spark, path)
