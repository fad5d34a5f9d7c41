"""Deduplication and comparison of record versions by key.

These operators use aggregations rather than windows: each task partially aggregates its rows before the shuffle,
so even a key with millions of duplicates causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HAS_CONFLICT = "contested"
CHANGE_TYPE = "change_type"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. The remaining columns break ties."""
    return _extreme_per_key(df, key, order_by, F.min)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. The remaining columns break ties."""
    return _extreme_per_key(df, key, order_by, F.max)


def deduplicate_and_flag_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, with ``contested`` set if the key's rows are not all identical.

    Comparing the minimum and maximum row removes duplicates and detects conflicts in a single shuffle.
    """
    min_max = (
        _as_structs(df, key)
        .groupBy(*key)
        .agg(F.min("row").alias("lowest"), F.max("row").alias("highest"))
    )
    return min_max.select(
        *key, "lowest.*", (F.col("lowest") != F.col("highest")).alias(HAS_CONFLICT)
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare two tables by key. Return each key with its new values (old values if deleted) and ``change_type``.

    The change type is ``'insert'``, ``'delete'``, ``'update'`` or ``'same'``. The comparison is null-safe.
    """
    combined = _as_structs(old_df.select(*new_df.columns), key, name="old").unionByName(
        _as_structs(new_df, key, name="new"), allowMissingColumns=True
    )
    paired = combined.groupBy(*key).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
        .otherwise("same")
    )
    changes = paired.select(
        *key, F.coalesce(after, before).alias("row"), change_type.alias(CHANGE_TYPE)
    )
    return changes.select(
        *(name if name in key else f"row.{name}" for name in new_df.columns),
        CHANGE_TYPE,
    )


def differing_columns(other: Column, columns: Sequence[str]) -> Column:
    """Return an array naming the ``columns`` that differ from the struct ``other``; empty if the struct is null."""
    differing = (
        F.when(other.isNotNull() & ~F.col(name).eqNullSafe(other[name]), name)
        for name in columns
    )
    return F.array_compact(F.array(*differing))


def _extreme_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    aggregated = (
        _as_structs(df, key, order_by).groupBy(*key).agg(agg_func("row").alias("row"))
    )
    return aggregated.selectExpr(
        *(f"`{name}`" if name in key else f"row.`{name}`" for name in df.columns)
    )


def _as_structs(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = (), name: str = "row"
) -> DataFrame:
    """Select the key and pack all other columns into one struct that sorts by ``order_by`` first."""
    fields = ", ".join(
        f"`{column}`"
        for column in dict.fromkeys([*order_by, *df.columns])
        if column not in key
    )
    return df.select(*key, F.expr(f"struct({fields}) AS {name}"))
