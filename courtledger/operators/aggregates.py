"""Aggregations for counting keys and averaging numeric measures stored as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.numbers import (
    format_fixed,
    safe_percent,
    measure,
    round_half_even,
)


def count_by_key(
    df: DataFrame, key: Sequence[str], count_col: str = "dup"
) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*key).agg(F.count("*").alias(count_col))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``dup``."""
    return count_by_key(df, key).filter(F.col("dup") > 1)


def count_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row with the number of duplicated keys (not the number of extra rows)."""
    return duplicate_keys(df, key).agg(F.count("*").alias("duplicate_keys"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value per column, returning ``column_name``, ``text`` and ``occurrences``."""
    exploded = df.select(F.posexplode(F.array(*columns)).alias("position", "text"))
    counts = exploded.groupBy("position", "text").agg(F.count("*").alias("occurrences"))
    return counts.select(
        F.get(F.lit(list(columns)), "position").alias("column_name"),
        "text",
        "occurrences",
    )


def zero_filled_means(
    df: DataFrame, key: Sequence[str], measures: Sequence[str], decimals: int = 1
) -> DataFrame:
    """Return the rounded mean of each string measure per key. Missing values count as 0 and lower the mean."""
    means = df.groupBy(*key).agg(
        *(F.avg(measure(name)).alias(name) for name in measures)
    )
    return means.withColumns(
        {name: round_half_even(F.col(name), decimals) for name in measures}
    )


def ratio_of_means(
    means: DataFrame, ratios: Mapping[str, tuple[str, str]], decimals: int = 1
) -> DataFrame:
    """Add percentages, as strings, from pairs of already rounded means: ``{name: (numerator, denominator)}``."""
    return means.withColumns(
        {
            name: format_fixed(
                safe_percent(F.col(numerator), F.col(denominator)), decimals
            )
            for name, (numerator, denominator) in ratios.items()
        }
    )
