"""Arithmetic with explicit null handling, and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract,
    try_divide,
    when,
)

EPSILON = 1e-9


def flush_tiny(value: Column) -> Column:
    """Zero out magnitudes below ``EPSILON``, which are rounding noise from summation order."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def flush_tiny_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies ``flush_tiny`` to each named column."""
    return {name: flush_tiny(col(name)) for name in names}


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(value: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. The result stays exact beyond 2**53."""
    return call_function("div", value, lit(divisor))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ``7`` or ``7.0``, ignoring surrounding spaces; null on invalid input or overflow."""
    return regexp_extract(text, r"\A *+([0-9]++)(?:\.0)? *+\z", 1).try_cast(data_type)


def parse_decimal(text: Column, signed: bool = False) -> Column:
    """Parse ``21`` or ``21.4``, ignoring surrounding spaces; null on invalid input or overflow."""
    sign = "-?" if signed else ""
    digits = regexp_extract(text, rf"\A *+({sign}[0-9]++(?:\.[0-9]++)?) *+\z", 1)
    return finite_or_null(digits.try_cast("double"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse decimal or scientific notation (``-1.5E-4``). Integer types give null for fractions."""
    pattern = (
        r"\A *+([-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]{1,4})?) *+\z"
    )
    number = regexp_extract(text, pattern, 1)
    if data_type == "double":
        return finite_or_null(number.try_cast("double"))
    as_decimal = number.try_cast("decimal(38, 18)")
    return when(
        as_decimal == as_decimal.try_cast(data_type), as_decimal.try_cast(data_type)
    )
