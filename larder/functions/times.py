"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_seconds

from larder.functions.sql_text import quote_identifier

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def period_index(column: str, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return expr(f"floor(unix_seconds({quote_identifier(column)}) / {period_seconds})")


def period_start(column: str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return timestamp_seconds(period_index(column, period_seconds) * period_seconds)


def utc_date(column: str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(column, DAY).cast("int"))
