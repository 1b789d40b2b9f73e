"""Parse Kubernetes resource quantities, such as "750m" or "1.5Gi", to integer millicores and MiB.

Half-up rounding is exact for any number of digits. Unknown suffixes and results that overflow
64 bits yield null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from larder.functions.sql_text import quote_identifier, round_sql

BYTES_PER_MIB = 2**20

# Defaults for pods that specify no resource request.
DEFAULT_MILLICORES = 1000
DEFAULT_MIB = 1024

# Multiplier per suffix. The empty suffix (a bare number) matches anything, so it must come last.
_MILLICORES_PER_UNIT = {"m": 1, "": 1000}
_BYTES_PER_UNIT = {"Ki": 2**10, "Mi": 2**20, "Gi": 2**30, "Ti": 2**40, "": 1}

# Doubles are precise enough for strings up to this length; longer ones need slower decimals.
_MAX_FAST_PATH_LENGTH = 10


def parse_millicores(column: str) -> Column:
    """Parse a CPU request into millicores."""
    return _parse_quantity(
        quote_identifier(column), _MILLICORES_PER_UNIT, 1, DEFAULT_MILLICORES
    )


def parse_mebibytes(column: str) -> Column:
    """Parse a memory request into MiB."""
    return _parse_quantity(
        quote_identifier(column), _BYTES_PER_UNIT, BYTES_PER_MIB, DEFAULT_MIB
    )


def _parse_quantity(
    quantity: str, multipliers: Mapping[str, int], divisor: int, default: int
) -> Column:
    number = f"trim(TRAILING '{''.join(multipliers)}' FROM {quantity})"
    cases = [
        f"WHEN endswith({quantity}, '{suffix}') THEN {factor}L"
        for suffix, factor in multipliers.items()
    ]
    multiplier = f"CASE {' '.join(cases)} END"
    return expr(rf"""CASE WHEN {quantity} IS NULL OR {quantity} = '' THEN {default}L
                  WHEN {quantity} NOT RLIKE r'^\d++(\.\d++)?({"|".join(multipliers)})\z' THEN NULL
                  WHEN octet_length({quantity}) <= {_MAX_FAST_PATH_LENGTH}
                  THEN bigint({round_sql(f"double({number}) * {multiplier} / {divisor}")})
                  ELSE {_exact_round_sql(number, multiplier, divisor)} END""")


def _exact_round_sql(number: str, multiplier: str, divisor: int) -> str:
    """Build SQL to round ``number * multiplier / divisor`` exactly, using integer half-units.

    Half a MiB expressed in Ti has 21 decimal places, so further places cannot affect the result.
    An integer part of more than 26 digits always overflows 64 bits.
    """
    halves_per_unit = f"CAST(2 * {multiplier} AS DECIMAL(13, 0))"
    int_part = f"try_cast(substring_index({number}, '.', 1) AS DECIMAL(26, 0))"
    frac_part = (
        f"CAST(concat('0.', left(split_part({number}, '.', 2), 21)) AS DECIMAL(21, 21))"
    )
    int_halves = (
        f"try_cast(try_multiply({int_part}, {halves_per_unit}) AS DECIMAL(26, 0))"
    )
    frac_halves = f"bigint({frac_part} * {halves_per_unit})"
    return f"try_cast(({int_halves} + {frac_halves} + {divisor}) / {2 * divisor} AS BIGINT)"
