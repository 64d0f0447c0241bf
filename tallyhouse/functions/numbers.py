"""Arithmetic expressions that are exact on integers and safe on empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group's values, returning 0 where SQL's `sum` returns null."""
    return F.coalesce(F.sum(values), F.lit(0))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by `divisor`, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the ratio of two counts rounded half up, or null if `denominator` is 0.

    The exact fraction is rounded, not its nearest double, so 23/40 is always 0.58.
    """
    scale = 10**places
    return F.when(
        denominator != 0,
        int_div(numerator * (2 * scale) + denominator, denominator * 2) / scale,
    )
