"""Numeric helpers.

Measures are summed as decimals so results do not depend on partitioning; ratios are taken on doubles and
rounded once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a point followed by digits.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Wide enough for any measure the views send, exact for summing.
PARSED_DECIMAL = "decimal(38,10)"


def round_half_even(col: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals: ``rint(x * 10^p) / 10^p``.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_zero_when_both_zero(numerator: Column, denominator: Column) -> Column:
    """As :func:`ratio`, but 0/0 gives 0 (a nonzero value over 0 stays NULL)."""
    return F.when((numerator == 0) & (denominator == 0), F.lit(0.0)).otherwise(ratio(numerator, denominator))


def parse_plain_number(text: Column) -> Column:
    """Text to an exact decimal after trimming spaces; NULL unless it is a plain decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast(PARSED_DECIMAL))


def whole_number(value: Column) -> Column:
    """A decimal value as bigint when it has no fractional part, else NULL."""
    return F.when(value == F.floor(value), value.try_cast("bigint"))
