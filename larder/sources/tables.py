"""The table interface that jobs use to read and write data, and its Parquet implementation."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.sources import filesystem
from larder.sources.delimited import NO_MAX_FILE_AGE_OPTIONS
from larder.sources.publishing import PublishedPath


class Table(Protocol):
    """A named table, independent of its storage backend."""

    spark: SparkSession
    name: str

    @property
    def location(self) -> str:
        """The table's location, without credentials. Equal for all handles to the same table."""

    def exists(self) -> bool:
        """Return whether the table exists and can be read."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, df: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""

    def was_replaced_by(self, run_id: str) -> bool:
        """Return whether the table is known to contain the complete output of ``run_id``."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet file or directory at ``<folder>/<name>.parquet``, readable by any tool.

    Overwrites are staged next to the table and then swapped in, so readers never see partial data
    and a failed write leaves the table unchanged. Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    name: str

    @property
    def path(self) -> str:
        """The path of the table's file or directory."""
        return posixpath.join(self.folder, f"{self.name}.parquet")

    @property
    def location(self) -> str:
        """The table's fully qualified path."""
        return filesystem.qualify_path(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has committed data, ignoring files left by failed writes."""
        current_path = self._published.current()
        return filesystem.is_file(self.spark, current_path) or any(
            filesystem.glob_paths(self.spark, f"{current_path}/{{[^_.]*.parquet,*=*}}")
        )

    def read(self) -> DataFrame:
        """Read the table. An overwrite invalidates the result, so read it again afterwards."""
        return self.spark.read.parquet(self._published.current())

    def replace(self, df: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the table by staging ``df`` and then publishing it."""

        def write_staged(staging_path: str) -> None:
            df.write.parquet(staging_path)
            if run_id is not None:
                filesystem.touch(self.spark, _run_marker_path(staging_path, run_id))

        self._published.replace(write_staged)
        self.spark.catalog.refreshByPath(self.path)

    def was_replaced_by(self, run_id: str) -> bool:
        """Return whether ``run_id`` wrote the currently published version."""
        return filesystem.exists(
            self.spark, _run_marker_path(self._published.current(), run_id)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``. A single-file table is rewritten as a directory."""
        if filesystem.is_file(self.spark, self._published.current()):
            self.replace(self.read().unionByName(df))
        else:
            self._published.settle()
            df.write.parquet(self.path, mode="append")

    def superseded(self) -> list[str]:
        """Return the paths of archived versions, for a retention job to expire."""
        return self._published.superseded()

    @property
    def _published(self) -> PublishedPath:
        return PublishedPath(self.spark, self.path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return ParquetTable(spark, folder, name).read()


def stream_parquet(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive under ``input_dir``, regardless of file age."""
    reader = spark.readStream.schema(schema).options(**NO_MAX_FILE_AGE_OPTIONS)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def _run_marker_path(folder: str, run_id: str) -> str:
    return f"{folder}/_RUN_{quote(run_id, safe='')}"
