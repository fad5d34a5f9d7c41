"""Row-level cleaning: missing-value sentinels, string truncation and rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.text import MISSING, staged_column

# Column added by validation: null for valid rows, otherwise the rejection reason.
REASON = "reason"


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return validated_df.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated_df.filter(F.col(REASON).isNotNull())


def fill_sentinel(
    df: DataFrame, columns: Sequence[str], sentinel: str = MISSING
) -> DataFrame:
    """Stage string columns: replace null and empty values with ``sentinel``, and apostrophes with spaces."""
    return df.withColumns({name: staged_column(name, sentinel) for name in columns})


def nullify_sentinel(df: DataFrame, sentinels: Mapping[str, str]) -> DataFrame:
    """Replace each column's missing-value sentinel with null."""
    return df.withColumns(
        {
            name: F.nullif(F.col(name), F.lit(sentinel))
            for name, sentinel in sentinels.items()
        }
    )


def nullify_when(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null where ``condition`` is true. The condition is evaluated on the original values."""
    keep = ~condition.eqNullSafe(True)
    return df.withColumns({name: F.when(keep, F.col(name)) for name in columns})


def truncate_text(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate each column to its width in code points. Nulls become empty strings."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce(left(`{name}`, {width}), '')")
            for name, width in widths.items()
        }
    )
