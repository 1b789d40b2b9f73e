"""Read and write utilisation samples as CSV, with one record per pod and poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.sample_lines import (
    SAMPLE_FIELDS,
    TIME_FORMAT,
    parse_valid_samples,
)

_LINES_PER_FILE = 1_000_000

# Names are quoted only if they contain a comma, quote or line break, and round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}


def append_sample_files(samples_df: DataFrame, path: str) -> None:
    """Append samples as CSV files under ``path``."""
    output_df = samples_df.withColumnRenamed("polled_at", "timestamp").select(
        *SAMPLE_FIELDS
    )
    output_df.write.options(maxRecordsPerFile=_LINES_PER_FILE, **_CSV_OPTIONS).csv(
        path, mode="append"
    )


def read_sample_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the samples written by :func:`append_sample_files`, failing on malformed records."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SAMPLE_FIELDS.items()
    )
    return (
        spark.read.options(mode="FAILFAST", multiLine="true", **_CSV_OPTIONS)
        .csv(path, schema=schema, recursiveFileLookup=True)
        .withColumnRenamed("timestamp", "polled_at")
        .fillna("", ["app", "pod"])
    )


def read_valid_collector_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read samples from a live collector's unquoted files, skipping malformed lines."""
    return parse_valid_samples(
        spark.read.text(path, recursiveFileLookup=True).toDF("line_text")
    )
