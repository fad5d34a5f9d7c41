"""String expressions for staging raw values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical placeholder for missing values in staged tables.
MISSING = "None"
# Staging removes every apostrophe, which makes it a safe delimiter for staged values.
SEPARATOR = "'"


def is_non_empty(text: Column) -> Column:
    """Return true for a non-empty string, false for an empty string and null for null."""
    return text != ""


def scrub_apostrophes(text: Column) -> Column:
    """Replace each apostrophe (U+0027) with a space."""
    return F.replace(text, F.lit("'"), F.lit(" "))


def staged_text(text: Column, token: str = MISSING) -> Column:
    """Normalise a raw value for staging: replace apostrophes with spaces, and null or empty values with ``token``."""
    return F.when(is_non_empty(text), scrub_apostrophes(text)).otherwise(token)


@cache
def staged_column(name: str, token: str = MISSING) -> Column:
    """Apply :func:`staged_text` to the column ``name``."""
    return staged_text(F.col(name), token)


def pack(*cols: Column | str) -> Column:
    """Concatenate values, treating nulls as empty strings. Values must not contain the apostrophe delimiter."""
    return F.array_join(F.array(*cols), SEPARATOR, "")


def unpack(packed: Column) -> Column:
    """Split a string produced by :func:`pack` into an array of values."""
    return F.split(packed, SEPARATOR)


def exceeds_widths(widths: Mapping[str, int]) -> Column:
    """Check whether any given column exceeds its maximum width in code points. Never returns null."""
    lengths_by_width = defaultdict(list)
    for name, width in widths.items():
        lengths_by_width[width].append(F.length(name))
    violations = [
        F.greatest(F.lit(0), *lengths) > width
        for width, lengths in lengths_by_width.items()
    ]
    return F.greatest(F.lit(False), *violations)
