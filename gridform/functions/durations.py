"""Durations are whole microseconds in tables and text like ``0 days 00:01:31.207000`` in CSV."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    ltrim,
    pmod,
    rpad,
    substring,
    substring_index,
    trim,
    try_add,
    try_multiply,
    when,
)

from gridform.functions.numbers import integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UNSIGNED_DURATION_PATTERN = rf"\A[0-9]{{1,4}} days {_TIME_PATTERN}\z"
_SIGNED_DURATION_PATTERN = rf"\A(?:[0-9]+ days |-[0-9]+ days \+){_TIME_PATTERN}\z"


def to_seconds(microseconds: Column) -> Column:
    """Convert to fractional seconds. Subtract and average first to keep integer values exact."""
    return microseconds / float(SECOND)


def parse_duration(text: Column, signed: bool = False) -> Column:
    """Parse a duration string to microseconds, ignoring surrounding spaces; null if invalid.

    With ``signed``, accept any output of ``format_duration``, including negative values.
    """
    text = trim(text)
    days = substring_index(text, " ", 1).try_cast("bigint")
    time_part = ltrim(substring_index(text, " ", -1), lit("+"))
    hours, minutes, seconds = (
        substring(time_part, i, 2).try_cast("bigint") for i in (1, 4, 7)
    )
    fraction = rpad(substring(time_part, 10, 6), 6, "0").try_cast("bigint")
    time_micros = hours * HOUR + minutes * MINUTE + seconds * SECOND + fraction
    total = try_add(try_multiply(days, lit(DAY)), time_micros)
    return when(
        text.rlike(_SIGNED_DURATION_PATTERN if signed else _UNSIGNED_DURATION_PATTERN),
        total,
    )


def format_duration(microseconds: Column) -> Column:
    """Duration text. A negative value has floored days: ``-1 days +23:59:58.500000``."""
    time_micros = pmod(microseconds, lit(DAY))
    fraction = time_micros % SECOND
    time_part = format_string(
        "%02d:%02d:%02d",
        integer_divide(time_micros, HOUR),
        integer_divide(time_micros % HOUR, MINUTE),
        integer_divide(time_micros % MINUTE, SECOND),
    )
    return concat(
        (integer_divide(microseconds, DAY) - (microseconds % DAY < 0).cast("int")).cast(
            "string"
        ),
        when(microseconds < 0, " days +").otherwise(" days "),
        time_part,
        when(fraction > 0, format_string(".%06d", fraction)).otherwise(""),
    )
