"""Manually maintained correction rules that flag known bad rows.

A rule matches a row by its key, a case-insensitive ``column_name`` and that column's ``bad_value``, compared with
null-safe equality. Rules with a null in the key or an unknown column match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    broadcast_if_small,
    anti_join,
    equi_join,
    flag_key_exists,
    lookup_join,
)
from courtledger.sources.workspace import materialize

CORRECTED = "corrected"
# Keys with at most this many rules are matched with a direct join.
MAX_DIRECT_JOIN_RULES = 8


def rule_column_index(columns: Sequence[str]) -> Column:
    """Return the zero-based index of a rule's target column in ``columns``, or null if it is absent."""
    return (
        F.nullifzero(F.find_in_set(F.lower("column_name"), F.lit(",".join(columns))))
        - 1
    )


class CorrectionRules:
    """Valid, deduplicated correction rules, counted by key to detect skew.

    A direct join compares every rule for a key with every row for that key, which is quadratic when both are
    numerous. For keys with many rules, each row's values are looked up in the rules instead.

    ``target_value`` is an expression for a row's value at ``position`` in ``columns``. Pass it when the rows do not
    store those values as separate columns.
    """

    def __init__(
        self,
        corrections: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        target_value: Column | None = None,
    ):
        self.key = list(key)
        self.named_value = (
            F.get(F.array(*columns), "position")
            if target_value is None
            else target_value
        )
        rules = corrections.select(
            *key, rule_column_index(columns).alias("position"), "bad_value"
        )
        self.rules = rules.dropna(subset=[*key, "position"]).distinct()
        aggregates = F.count("*").alias("rules"), F.collect_set("position").alias(
            "positions"
        )
        skewed_keys = (
            self.rules.groupBy(*key)
            .agg(*aggregates)
            .filter(F.col("rules") > MAX_DIRECT_JOIN_RULES)
        )
        self.crowded = None if skewed_keys.isEmpty() else skewed_keys

    def flag(self, df: DataFrame, partitioned: bool = False) -> DataFrame:
        """Add a ``corrected`` flag for rows that match a rule. Rows matching several rules may be duplicated.

        Input already ``partitioned`` by the key is not shuffled. Otherwise the join allows hot keys to be split.
        """
        if self.crowded is None:
            return self._try_in_turn(df, self.rules, partitioned)
        probes = lookup_join(df, self.crowded, self.key).withColumn(
            "position", F.explode("positions")
        )
        matches = equi_join(
            probes.withColumn("bad_value", self.named_value),
            self.rules,
            self.rules.columns,
            "left_semi",
        )
        matched_rows = broadcast_if_small(
            materialize(matches.select(*df.columns).distinct())
        )
        direct_flagged = self._try_in_turn(
            df, anti_join(self.rules, self.crowded, self.key), partitioned
        )
        flagged = flag_key_exists(direct_flagged, matched_rows, df.columns, "_named")
        return flagged.withColumn(CORRECTED, F.col(CORRECTED) | F.col("_named")).drop(
            "_named"
        )

    def _try_in_turn(
        self, df: DataFrame, rules: DataFrame, partitioned: bool
    ) -> DataFrame:
        matches_rule = self.named_value.eqNullSafe(F.col("bad_value"))
        if partitioned:
            joined = equi_join(
                df,
                rules.hint("shuffle_hash"),
                self.key,
                "left",
                matches_rule,
                null_safe=False,
            )
        else:
            joined = equi_join(df, rules, self.key, "left", matches_rule)
        return joined.select(*df.columns, F.isnotnull("position").alias(CORRECTED))


def corrected_rows(
    df: DataFrame, corrections: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows that match a correction rule."""
    return (
        CorrectionRules(corrections, key, columns)
        .flag(df)
        .filter(CORRECTED)
        .drop(CORRECTED)
        .distinct()
    )


def apply_corrections(
    df: DataFrame, corrections: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Drop the rows that match a correction rule."""
    return (
        CorrectionRules(corrections, key, columns)
        .flag(df)
        .filter(~F.col(CORRECTED))
        .drop(CORRECTED)
    )
