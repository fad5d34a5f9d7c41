"""Integrity checks. Parquet enforces no constraints, so each check is a query that returns its violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.numbers import integer_prefix
from courtledger.functions.text import exceeds_widths
from courtledger.operators.aggregates import count_by_key
from courtledger.operators.joins import union_all, anti_join_aggregated
from courtledger.schemas import Table


class ConstraintError(Exception):
    """Raised to prevent publishing tables that violate a primary or foreign key constraint."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{check}: {count}" for check, count in sorted(violations.items())
            )
        )
        self.violations = dict(violations)


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.isnull(name) for name in columns))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with ``row_count`` and ``problem``."""
    problem = F.when(any_null(key), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return (
        count_by_key(df, key, "row_count")
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )


def dangling_keys(
    child_df: DataFrame, parent_df: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return foreign keys with no matching parent row, with ``child_rows``. Keys containing a null are ignored.

    ``key_mapping`` maps child columns to parent columns. Both sides are deduplicated by key first.
    """
    key = list(key_mapping)
    parent_keys = parent_df.select(*key_mapping.values()).toDF(*key)
    return anti_join_aggregated(
        count_by_key(child_df.dropna(subset=key), key, "child_rows"), parent_keys, key
    )


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in a required column."""
    return df.filter(any_null(columns))


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return the rows with a value longer than its column's maximum width."""
    return df.filter(exceeds_widths(widths))


def exceeds_bounds(pairs: Iterable[tuple[str, str]]) -> Column:
    """Check whether the first string column of any pair exceeds the second, with both parsed as integers."""
    return reduce(
        or_,
        (
            integer_prefix(F.col(value)) > integer_prefix(F.col(bound))
            for value, bound in pairs
        ),
    )


def bound_violations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return the rows where a value exceeds its upper bound. Pairs containing a null are ignored."""
    return df.filter(exceeds_bounds(pairs))


def build_constraint_checks(
    table: Table, dataframes: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the queries that find a table's primary and foreign key violations.

    ``dataframes`` must contain the table and its parents, keyed by table name.
    """
    df = dataframes[table.name]
    checks = {f"{table.name} key": key_violations(df, table.key)}
    for foreign_key in table.foreign_keys:
        key_mapping = dict(zip(foreign_key.columns, foreign_key.parent.key))
        name = f"{table.name}({', '.join(foreign_key.columns)}) -> {foreign_key.parent.name}"
        checks[name] = dangling_keys(
            df, dataframes[foreign_key.parent.name], key_mapping
        )
    return checks


def enforce_constraints(
    tables: Iterable[Table], dataframes: Mapping[str, DataFrame]
) -> None:
    """Run all primary and foreign key checks for ``tables`` as one query; raise if any finds a violation."""
    all_violations = union_all(
        violations.select(F.lit(name).alias("check_name"))
        for table in tables
        for name, violations in build_constraint_checks(table, dataframes).items()
    )
    violation_counts = dict(count_by_key(all_violations, ["check_name"]).collect())
    if violation_counts:
        raise ConstraintError(violation_counts)
