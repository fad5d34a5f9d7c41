"""Top-k and ranking operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.operators.aggregates import count_by_key
from courtledger.operators.joins import lookup_join

PLACE = "place"


def preview(
    df: DataFrame, n: int, order_by: Sequence[str], predicate: Column | None = None
) -> DataFrame:
    """Return the first ``n`` matching rows. Order by a unique key for a deterministic result."""
    return (
        (df if predicate is None else df.filter(predicate)).orderBy(*order_by).limit(n)
    )


def top_rows(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows, ranked in a leading ``place`` column. The window runs over only those rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(PLACE), "*")


def top_key_counts(df: DataFrame, key: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent keys with their counts, breaking ties by ascending key."""
    return top_rows(count_by_key(df, key), k, [F.desc("dup"), *key])


def top_per_group(
    df: DataFrame, group_by: Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Each task keeps only its local top ``k`` per group."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(PLACE, row_number).filter(F.col(PLACE) <= k)


def with_rank_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``rows_above`` (the number of rows in the group with a higher value) and ``group_rows`` (the group size).

    The window runs over a histogram of distinct values rather than the rows. This suits ratios of small
    counts, which have low cardinality regardless of group size. ``df`` is read twice.
    """
    descending_window = Window.partitionBy(*group_by).orderBy(F.desc(value_column))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = count_by_key(df, [*group_by, value_column], "ties").select(
        *group_by,
        value_column,
        (F.sum("ties").over(descending_window) - F.col("ties")).alias("rows_above"),
        F.sum("ties").over(unbounded_window).alias("group_rows"),
    )
    return lookup_join(df, histogram, [*group_by, value_column])
