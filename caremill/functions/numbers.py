"""Lenient numeric conversions that return null for invalid input, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    nullif,
    pmod,
    regexp_extract,
    try_divide,
    when,
)

from caremill.functions.names import as_column

# A decimal number with optional surrounding spaces. Group 1 is the integer part and group 2 the fraction.
DECIMAL_PATTERN = r"\A *([+-]?[0-9]+)(?:\.([0-9]+))? *\z"
# A monetary amount: up to twelve integer digits and two decimal places, with no symbols or separators.
AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"

_INT_LIMIT = 2**31


def digits_to_int(digits: Column, dtype: str = "int") -> Column:
    """Cast extracted digits to ``dtype``, returning null on empty input or overflow."""
    return nullif(digits, lit("")).try_cast(dtype)


def text_to_int(text: Column | str, dtype: str = "int") -> Column:
    """Parse text such as ``'4410.0'`` as an integer, truncating toward zero.

    Pass ``dtype="bigint"`` to preserve codes that exceed 32 bits.
    """
    return digits_to_int(regexp_extract(text, DECIMAL_PATTERN, 1), dtype)


def double_to_int(value: Column | str) -> Column:
    """Truncate a double toward zero, returning null for NaN, infinity or 32-bit overflow."""
    value = as_column(value)
    return when((value > -_INT_LIMIT - 1) & (value < _INT_LIMIT), value.cast("int"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)


def parse_amount(text: Column | str) -> Column:
    """Parse a monetary amount as an exact decimal, returning null for text such as ``'$12.50'``."""
    text = as_column(text)
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(14,2)"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity. Exact over the full bigint range."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward positive infinity."""
    return -floor_div(-dividend, divisor)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100
