"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from larder.functions.sql_text import quote_identifier


def trim_spaces(column: str) -> Column:
    """Cast to string and trim surrounding spaces, preserving tabs and non-breaking spaces."""
    return expr(f"trim(CAST({quote_identifier(column)} AS STRING))")


def has_text(column: str) -> Column:
    """Return true where the string is neither null nor empty, and false otherwise."""
    return expr(
        f"{quote_identifier(column)} IS NOT NULL AND {quote_identifier(column)} != ''"
    )


def is_blank(column: str) -> Column:
    """Return true where the string is empty or contains only spaces and tabs."""
    return expr(rf"{quote_identifier(column)} NOT RLIKE r'[^ \t]'")
