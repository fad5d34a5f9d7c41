"""Join helpers that broadcast only after a size check and otherwise rely on AQE to handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import month_index
from courtledger.operators.layout import unique_column_name
from courtledger.schemas import DEFAULT_WIDTH
from courtledger.sources.workspace import materialize

MAX_BROADCAST_BYTES = 128 * 1024**2


def estimate_row_bytes(rows: DataFrame) -> int:
    """Estimate the size of one row in bytes, assuming ``DEFAULT_WIDTH`` for each string column."""
    return 8 + sum(8 + DEFAULT_WIDTH * (dtype == "string") for _, dtype in rows.dtypes)


def fits_broadcast(rows: DataFrame, size: int) -> bool:
    """Return whether the session of ``rows`` allows broadcasts and ``size`` bytes is within the limit."""
    return _allows_broadcasts(rows) and size <= MAX_BROADCAST_BYTES


def is_small(rows: DataFrame, source: DataFrame | None = None) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast limit.

    Strings are assumed to have the default width. If given, ``source`` is counted instead of ``rows``. It should
    be a materialized table that has at least as many rows and is cheaper to count.
    """
    return (rows if source is None else source).count() * estimate_row_bytes(
        rows
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(keyed: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the table passes :func:`is_small` and the session allows broadcasts.

    Deciding up front avoids a shuffle of the other side of the join, which would start before Spark has runtime
    statistics for ``keyed``. Tables over the limit fall back to a shuffle join.
    """
    return (
        F.broadcast(keyed)
        if _allows_broadcasts(keyed) and is_small(keyed, source)
        else keyed
    )


class ForeignKeyCheck(NamedTuple):
    """Checks the foreign keys of a large table against either the parent keys or the orphan keys."""

    column: str
    listed: DataFrame
    lists_known: bool

    @classmethod
    def of(
        cls,
        child: DataFrame,
        parent: DataFrame,
        column: str,
        source: DataFrame | None = None,
    ) -> ForeignKeyCheck:
        """Build a check against a parent with one row per key. See :func:`is_small` for ``source``.

        The parent may be too large to broadcast, but orphan keys are rare. They are computed from the distinct
        keys alone, so the child's rows are shuffled only if the orphan keys are also too large to broadcast.
        """
        parent_keys = parent.select(column)
        if _allows_broadcasts(parent_keys) and is_small(parent_keys, source):
            return cls(column, F.broadcast(parent_keys), lists_known=True)
        orphan_keys = materialize(
            anti_join_aggregated(child.select(column).distinct(), parent_keys, [column])
        )
        return cls(
            column,
            F.broadcast(orphan_keys) if is_small(orphan_keys) else orphan_keys,
            lists_known=False,
        )

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_known`` to child rows, indicating whether the key exists in the parent."""
        name = f"{self.column}_known"
        return flag_key_exists(rows, self.listed, [self.column], name).withColumn(
            name, F.col(name) == self.lists_known
        )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    extra_condition: Column | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Join on same-named key columns, null-safe by default, and keep the left side's key columns.

    The null-safe comparison also protects against skew. Adaptive query execution (AQE) only splits a skewed
    partition if both sides come directly from a shuffle and no later step relies on its partitioning. A plain
    ``==`` join next to an aggregation on the same key shares that aggregation's shuffle and cannot be split.
    Disable ``null_safe`` to share the shuffle when hot keys have already been removed.
    """
    right_aliases = {name: unique_column_name(left, f"right_{name}") for name in key}
    operator = "<=>" if null_safe else "="
    key_condition = F.expr(
        " AND ".join(
            f"`{name}` {operator} `{alias}`" for name, alias in right_aliases.items()
        )
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        key_condition if extra_condition is None else key_condition & extra_condition,
        how,
    )
    return joined.drop(*right_aliases.values())


def lookup_join(rows: DataFrame, keyed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join a lookup table with one row per key. The lookup columns are null for unmatched rows."""
    return equi_join(rows, keyed, key, "left")


def join_known(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Like :func:`lookup_join`, but drop rows whose join key is null or unmatched.

    Uses a left join and a filter because a left join can only broadcast its right side. With an inner
    join Spark may broadcast ``rows``, whose size it badly underestimates from compressed files.
    """
    joined = lookup_join(rows, keyed.withColumn("_found", F.col(key)), [key])
    return joined.filter(f"`{key}` IS NOT NULL AND `{key}` <=> _found").drop("_found")


def flag_key_exists(
    rows: DataFrame, keyed: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``keyed``, which has one row per key."""
    joined = lookup_join(rows, keyed.select(*key, F.lit(True).alias(flag_column)), key)
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def keep_keys(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``keys_df`` (a semi join). Duplicates in ``keys_df`` have no effect."""
    return equi_join(rows, keys_df.select(*key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``keys_df``."""
    return equi_join(rows, keys_df.select(*key).distinct(), key, "left_anti")


def anti_join_aggregated(
    agg_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like :func:`anti_join`, for a DataFrame aggregated by the join key.

    Catalyst pushes an anti join below the aggregation, where it shuffles every input row. An outer join is not
    pushed down.
    """
    flag_column = unique_column_name(agg_df, "known")
    return (
        flag_key_exists(agg_df, keys_df.select(*key).distinct(), key, flag_column)
        .filter(~F.col(flag_column))
        .drop(flag_column)
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys of ``child`` missing from ``parent``. Null parent keys have no effect."""
    return anti_join(child.select(*key).dropna().distinct(), parent, key)


def interval_join(
    rows: DataFrame, intervals: DataFrame, date_column: str, start: str, end: str
) -> DataFrame:
    """Left join ``date_column`` to closed date intervals. Overlapping intervals produce multiple rows.

    Each interval is exploded into one row per month it spans, which allows a hash join on the month
    instead of a nested loop join. An interval with a null bound matches nothing.
    """
    start_date, end_date = F.col(start), F.col(end)
    intervals_by_month = intervals.filter(start_date <= end_date).withColumn(
        "_month", F.explode(F.sequence(month_index(start_date), month_index(end_date)))
    )
    rows_by_month = rows.withColumn("_month", month_index(F.col(date_column)))
    return equi_join(
        rows_by_month,
        intervals_by_month,
        ["_month"],
        "left",
        F.col(date_column).between(start_date, end_date),
    ).drop("_month")


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def _allows_broadcasts(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
