"""Exact sums, means and rates for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, MONEY_TOTAL

WIDE_DECIMAL = "decimal(38,2)"

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def money_sum(amount: Column | str) -> Column:
    """Sum amounts or partial sums as ``MONEY_TOTAL``. Return null if there are no values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Like :func:`money_sum`, but return 0 if there are no values."""
    return F.zeroifnull(money_sum(amount))


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum partial counts over rows matching the condition. Return 0 if no rows match."""
    count = F.col(count) if isinstance(count, str) else count
    return F.zeroifnull(F.sum(F.when(condition, count)))


def negative_magnitude(amount: Column) -> Column:
    """Return the absolute value of a negative amount, otherwise 0."""
    return F.when(amount < 0, -amount).otherwise(0).cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide counts or amounts and round once, half away from zero. Return null if undefined.

    Decimal division already rounds, and double rounding gives wrong results near a midpoint once
    groups have millions of rows. To avoid this, the quotient is first truncated exactly to
    ``places + 1`` decimal places. The result type allows 16 integer digits.
    """
    scaled = numerator.cast(WIDE_DECIMAL) * 10 ** (places + 1)
    divisor = F.nullifzero(denominator.cast(WIDE_DECIMAL))
    truncated = ((scaled - scaled % divisor) / divisor).cast("decimal(29,0)")
    quotient = truncated * F.lit(Decimal(1).scaleb(-places - 1))
    return F.round(quotient, places).cast(f"decimal({16 + places},{places})")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` to two decimal places. It may be negative or exceed 100."""
    return rounded_ratio(part.cast(WIDE_DECIMAL) * 100, total)


def share(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of a ``total`` that includes it."""
    return percent(part, total).cast("decimal(5,2)")
