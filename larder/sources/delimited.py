"""Read and write delimited export files with a header line. All fields are read as strings.

Files are read line by line and split afterwards, because Spark's CSV reader fails on the whole
file when one line has too many fields.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_csv,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    when,
)

from larder.functions.sql_text import quote_identifier
from larder.operators.columns import projection_barrier

TAB = "\t"
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"?'

# By default, a file stream skips files modified over a week before the newest file it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

# A Unicode noncharacter separator makes each line a single field. Spark still skips blank lines
# and each file's header, and with enforceSchema disabled it fails on a mismatched header.
_WHOLE_LINE_OPTIONS = {
    "sep": "\uffff",
    "quote": "",
    "header": "true",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}
_MAX_PARSED_FIELDS = 20_480


def read_delimited(spark: SparkSession, path: str, separator: str = TAB) -> DataFrame:
    """Read all files under ``path``, skipping blank lines and naming columns from the header."""
    return _split_into_columns(
        spark.read.options(**_WHOLE_LINE_OPTIONS).csv(path), separator
    )


def stream_delimited(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    separator: str = TAB,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream files under ``path`` regardless of age, parsing them like :func:`read_delimited`.

    ``header`` must match the column names in the files exactly, including any quotes.
    """
    lines_df = (
        spark.readStream.schema(f"{quote_identifier(separator.join(header))} STRING")
        .options(
            maxFilesPerTrigger=files_per_batch,
            **NO_MAX_FILE_AGE_OPTIONS,
            **_WHOLE_LINE_OPTIONS,
        )
        .csv(path)
    )
    return _split_into_columns(lines_df, separator)


def write_lines(
    lines_df: DataFrame, header: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write a single string column as files that each begin with ``header``, without a shuffle."""
    # Each task writes one file, and the ID's lower 33 bits are the row index within the partition.
    is_first_row = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    with_header_df = lines_df.toDF("line").select(
        concat_ws("\n", when(is_first_row, header), "line")
    )
    with_header_df.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def parse_header(header_line: str, separator: str) -> list[str]:
    """Parse a header line into column names."""
    return next(csv.reader([header_line], delimiter=separator))


def parse_fields(line: Column, field_names: Sequence[str], separator: str) -> Column:
    """Parse a line into a struct of strings. Backslashes and quoted separators are literal.

    Short lines are padded with nulls, and any number of extra fields is ignored.
    """
    separator_pattern = re.escape(separator)
    fields_pattern = f"(?s)^(?>(?:{QUOTED_FIELD})?.*?(?:{separator_pattern}|\\z)){{{len(field_names)}}}"
    may_overflow = octet_length(line) >= _MAX_PARSED_FIELDS
    truncated_line = when(
        may_overflow, regexp_extract(line, fields_pattern, 0)
    ).otherwise(line)
    schema = ", ".join(f"{quote_identifier(name)} STRING" for name in field_names)
    return from_csv(
        truncated_line, schema, {"sep": separator, "quote": '"', "escape": '"'}
    )


def _split_into_columns(lines_df: DataFrame, separator: str) -> DataFrame:
    column_names = parse_header(lines_df.columns[0], separator)
    positional_names = [f"field{index}" for index in range(len(column_names))]
    fields = projection_barrier(
        parse_fields(col("line"), positional_names, separator).alias("fields")
    )
    return lines_df.toDF("line").select(fields).select("fields.*").toDF(*column_names)
