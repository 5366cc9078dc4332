"""Casts from strings and epoch seconds, independent of ANSI mode and the session time zone."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    when,
)

# Accepted string format for each type. Spark's built-in casts also accept "1d", "NaN" or "2020-1".
CAST_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}

SECONDS_PER_DAY = 86_400
# 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_EPOCH = -62_135_596_800
LAST_EPOCH = 253_402_300_799


def cast_lenient(text: Column, data_type: str) -> Column:
    """Cast a string to ``bigint``, ``double`` or ``date``, ignoring leading and trailing spaces.

    Return null for malformed input, numeric overflow and invalid dates.
    """
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A *{CAST_PATTERNS[data_type]} *\z")
    if data_type == "double":
        is_valid &= F.abs(value) <= sys.float_info.max
    return when(is_valid, value)


def raise_error_when(
    condition: Column, error_prefix: str, text: Column, value: Column
) -> Column:
    """Return ``value``, or fail the job with an error that includes ``text`` if ``condition`` is true."""
    message = concat(lit(f"{error_prefix}: "), coalesce(text, lit("null")))
    return when(condition, raise_error(message)).otherwise(value)


def cast_strict(text: Column, data_type: str, required: bool = False) -> Column:
    """Cast like ``cast_lenient``, but fail the job on invalid input, or on null if ``required``."""
    value = cast_lenient(text, data_type)
    is_invalid = value.isNull() if required else value.isNull() & text.isNotNull()
    return raise_error_when(is_invalid, f"Not a {data_type}", text, value)


def text_to_boolean(text: Column) -> Column:
    """Return true for the exact string ``True`` and false for anything else, including null."""
    return text.eqNullSafe("True")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC, or null outside the years 1 to 9999."""
    elapsed = when(seconds.between(FIRST_EPOCH, LAST_EPOCH), seconds).cast(
        "interval second"
    )
    return lit("1970-01-01").cast("timestamp_ntz") + elapsed


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    days = floor(
        when(seconds.between(FIRST_EPOCH, LAST_EPOCH), seconds) / SECONDS_PER_DAY
    )
    return date_from_unix_date(days.cast("int"))


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return number.between(-sys.float_info.max, sys.float_info.max)
