"""Expressions for parsing, rounding and formatting numbers.

Box scores store their measures as strings. These expressions never raise on malformed input, even in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_LEADING_INTEGER_PATTERN = r"^ *[+-]?[0-9]+"
_INT_SIZED_DECIMAL_PATTERN = r"^[+-]?[0-9]{1,9}(?:[.][0-9]+)?\z"
_CLOCK_SECONDS_PATTERN = r"^[0-9]+:([0-9]{2})\z"
_FEET_AND_INCHES_PATTERN = r"^([0-9])-([0-9]{1,2})\z"


def parse_leading_number(text: Column) -> Column:
    """Parse the leading number of ``text`` as a double: ``'34:59'`` gives 34. Return null if there is none."""
    # Fast path: nearly every count looks like '7.0', and a cast is ten times cheaper than a regex match.
    # The comparison rejects leading control characters, which a cast would skip.
    plain_count = F.when(text.endswith(".0") & (text >= "+"), text.try_cast("double"))
    return F.coalesce(
        plain_count,
        F.regexp_substr(text, F.lit(_LEADING_NUMBER_PATTERN)).cast("double"),
    )


def number_or_zero(text: Column) -> Column:
    """Parse ``text`` with :func:`parse_leading_number`, defaulting to 0 for null or non-numeric input."""
    return F.coalesce(parse_leading_number(text), F.lit(0.0))


def numeric_prefix(text: Column) -> Column:
    """Parse ``text`` like :func:`number_or_zero`, but preserve nulls."""
    return F.when(text.isNotNull(), number_or_zero(text))


@cache
def measure(name: str) -> Column:
    """Return the numeric value of the box-score column ``name``; a game not played counts as 0."""
    return number_or_zero(F.col(name))


def measures(names: Iterable[str]) -> list[Column]:
    """Apply :func:`measure` to each column, preserving its name."""
    return [measure(name).alias(name) for name in names]


def integer_prefix(text: Column) -> Column:
    """Parse the leading signed integer: ``'3.9'`` gives 3. Return 0 if there is none, and preserve nulls."""
    digits = F.regexp_extract(text, _LEADING_INTEGER_PATTERN, 0)
    # Fast path: most counts have a single digit, which can be parsed without a regex.
    is_single_digit = (
        (F.octet_length(text) == 3) & text.endswith(".0") & text.between("0.0", "9.0")
    )
    return (
        F.when(is_single_digit, F.ascii(text) - ord("0"))
        .when(digits == "", 0)
        .otherwise(digits.try_cast("bigint"))
    )


def is_int_sized(text: Column) -> Column:
    """Check whether ``text`` is a plain decimal with up to nine integer digits."""
    return text.rlike(_INT_SIZED_DECIMAL_PATTERN)


def text_to_int(text: Column) -> Column:
    """Cast a plain decimal with up to nine integer digits to int, rounding half away from zero; otherwise null."""
    return F.when(is_int_sized(text), text.try_cast("decimal(10,0)").try_cast("int"))


def clock_minutes(text: Column) -> Column:
    """Convert ``mm:ss`` to fractional minutes: ``'34:30'`` gives 34.5. Other text falls back to its leading number."""
    seconds = F.nullif(
        F.regexp_extract(text, _CLOCK_SECONDS_PATTERN, 1), F.lit("")
    ).cast("double")
    return number_or_zero(text) + F.zeroifnull(seconds) / 60


def height_inches(text: Column) -> Column:
    """Convert a height in feet and inches to inches: ``'6-7'`` gives 79. Return null for any other format."""
    feet, inches = (
        F.regexp_extract(text, _FEET_AND_INCHES_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return 12 * feet + inches


def round_half_even(number: Column, places: int) -> Column:
    """Round a double by scaling it, with ties to even. Adding 0.0 normalises negative zero."""
    scale = 10.0**places
    return F.rint(number * scale) / scale + 0.0


def format_fixed(number: Column, places: int) -> Column:
    """Round ``number`` with :func:`round_half_even` and format it with thousands separators: ``'1,100.0'``."""
    return F.format_number(round_half_even(number, places), places)


def reformat_fixed(text: Column, places: int) -> Column:
    """Apply :func:`format_fixed` to the leading number of ``text``. Short ratios like ``'0.5'`` are just zero-padded."""
    is_short_ratio = text.rlike(rf"^[0-9][.][0-9]{{1,{places}}}\z")
    return F.when(is_short_ratio, F.rpad(text, places + 2, "0")).otherwise(
        format_fixed(numeric_prefix(text), places)
    )


def safe_percent(made: Column, attempted: Column) -> Column:
    """Return ``made`` as a percentage of ``attempted``. A denominator of 0 is replaced by 1."""
    return made / F.when(attempted != 0, attempted).otherwise(1.0) * 100
