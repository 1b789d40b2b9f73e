"""Formatting, parsing and auditing of the lines in sample files.

A live collector appends to these files, so lines may be truncated or concatenated. A line is valid
if it has exactly ten fields, a valid timestamp, an app and finite amounts. The percentages recorded
in the line are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    size,
    split,
    struct,
    to_csv,
    try_to_timestamp,
    when,
)

from larder.functions.numbers import all_finite, parse_double
from larder.functions.text import has_text, is_blank
from larder.operators.columns import projection_barrier
from larder.operators.usage import AMOUNTS

# Sample file schema, in field order, and timestamp format, e.g. 2025-02-01T09:30:00+0300.
SAMPLE_FIELDS = {
    "timestamp": "TIMESTAMP",
    "app": "STRING",
    "pod": "STRING",
    "role": "STRING",
    "cpu_millicores": "DOUBLE",
    "memory_mib": "DOUBLE",
    "cpu_alloc_millicores": "BIGINT",
    "memory_alloc_mib": "BIGINT",
    "cpu_pct": "DOUBLE",
    "memory_pct": "DOUBLE",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}\z"


def format_sample_lines(samples_df: DataFrame) -> DataFrame:
    """Format each sample as an unquoted CSV line, with a UTC timestamp and nulls left empty."""
    timestamp = to_csv(
        struct("polled_at"), {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"}
    )
    other_fields = [
        expr(f"nvl(string({name}), '')") for name in list(SAMPLE_FIELDS)[1:]
    ]
    return samples_df.select(
        concat_ws(",", timestamp, *other_fields).alias("line_text")
    )


def parse_valid_samples(lines_df: DataFrame) -> DataFrame:
    """Parse the timestamp, app and amounts from each valid ``line_text``."""
    complete_df = _with_fields(lines_df).filter(size("parts") == len(SAMPLE_FIELDS))
    return complete_df.select(projection_barrier(*_parse_value_columns())).filter(
        _rejection_reason().isNull()
    )


def audit_sample_files(lines_df: DataFrame) -> DataFrame:
    """Per archived file, count lines by first failed check and report the valid lines' time range."""
    num_fields = len(SAMPLE_FIELDS)
    status = (
        when(expr("line_no = 1"), "header")
        .when(is_blank("line_text"), "blank")
        .when(size("parts") < num_fields, "short")
        .when(size("parts") > num_fields, "long")
        .otherwise(coalesce(_rejection_reason(), lit("usable")))
    )
    statuses = ("blank", "short", "long", "bad_time", "no_app", "bad_amount", "usable")
    return (
        _with_fields(lines_df)
        .select(*lines_df.columns, "parts", projection_barrier(*_parse_value_columns()))
        .withColumn("kind", status)
        .groupBy("file_name")
        .agg(
            *[expr(f"count_if(kind = '{name}') AS {name}_lines") for name in statuses],
            expr("min(polled_at) FILTER (WHERE kind = 'usable') AS first_poll"),
            expr("max(polled_at) FILTER (WHERE kind = 'usable') AS last_poll"),
        )
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split lines into fields. Anything after the tenth becomes one extra element of ``parts``."""
    parts = split("line_text", ",", len(SAMPLE_FIELDS) + 1).alias("parts")
    fields = [
        f"get(parts, {index}) AS {name}" for index, name in enumerate(SAMPLE_FIELDS)
    ]
    return lines_df.select("*", projection_barrier(parts)).selectExpr("*", *fields)


def _parse_value_columns() -> list[Column]:
    timestamp_text = when(col("timestamp").rlike(_TIME_PATTERN), col("timestamp"))
    return [
        try_to_timestamp(timestamp_text, lit(TIME_FORMAT)).alias("polled_at"),
        col("app"),
        *[parse_double(name).alias(name) for name in AMOUNTS],
    ]


def _rejection_reason() -> Column:
    return (
        when(expr("polled_at IS NULL"), "bad_time")
        .when(~has_text("app"), "no_app")
        .when(all_finite(*AMOUNTS), None)
        .otherwise("bad_amount")
    )
