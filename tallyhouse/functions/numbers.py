"""Parse numbers and booleans from strings. Invalid input yields null regardless of ANSI mode.

Each cast is guarded by a regex because Spark's casts accept formats that are not valid numbers in
the exports (``1.5f``, hexadecimal floats) and raise an exception internally for each invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def parse_money(text: Column) -> Column:
    """Parse a decimal number and round it to cents, half away from zero."""
    # Rescaling a decimal such as 1e-99999999 takes minutes, so replace tiny values with 0 first.
    scientific = F.when(F.abs(text.try_cast("double")) < 0.001, F.lit("0")).otherwise(
        text
    )
    return (
        F.when(_matches_fully(text, _MANTISSA_PATTERN), text)
        .when(_matches_fully(text, _MANTISSA_PATTERN + _EXPONENT_PATTERN), scientific)
        .try_cast(MONEY)
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and padding but no fractional part."""
    return F.when(_matches_fully(text, r"[+-]?\d++"), text).try_cast("bigint")


def parse_float(text: Column) -> Column:
    """Parse to the nearest 32-bit float. ``nan``, ``inf`` and ``infinity`` are case-insensitive."""
    return (
        F.when(
            _matches_fully(
                text,
                f"{_MANTISSA_PATTERN}(?:{_EXPONENT_PATTERN})?|(?i:[+-]?inf(?:inity)?)",
            ),
            text,
        )
        .when(_matches_fully(text, "(?i:[+-]?nan)"), F.lit("NaN"))
        .try_cast("float")
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean from true/false, t/f, yes/no, y/n or 1/0, ignoring case."""
    return F.when(
        _matches_fully(text, "(?i:t|true|y|yes|1|f|false|n|no|0)"), text
    ).try_cast("boolean")
