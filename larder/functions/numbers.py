"""Numeric string parsing. Non-numeric input yields null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from larder.functions.sql_text import quote_identifier

_NUMBER_PATTERN = (
    r"^ *[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|(?i:nan|inf|infinity)) *\z"
)


def parse_double(column: str) -> Column:
    """Parse a string as a double, accepting dot-decimal notation, NaN and infinity."""
    quoted = quote_identifier(column)
    return expr(
        f"CASE WHEN {quoted} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({quoted} AS DOUBLE) END"
    )


def parse_decimal_comma(column: str) -> Column:
    """Parse an exported field as a double with a dot or comma decimal separator: "1,234" is 1.234.

    Also accepts Java literals such as "2f" and "0x1p3", and ignores leading and trailing spaces
    and control characters.
    """
    return expr(f"try_cast(replace({quote_identifier(column)}, ',', '.') AS DOUBLE)")


def all_finite(*columns: str) -> Column:
    """Return true where no column is NaN or infinite. Nulls propagate, so filters drop them too."""
    return expr(
        " AND ".join(
            f"abs({quote_identifier(name)}) < double('inf')" for name in columns
        )
    )
