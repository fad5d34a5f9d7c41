"""Data quality reports on the raw feeds: primary keys, foreign keys, column widths and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.text import MISSING, is_non_empty
from courtledger.operators.aggregates import value_counts
from courtledger.operators.checks import any_null, dangling_keys, key_violations
from courtledger.operators.joins import union_all
from courtledger.operators.ranking import top_key_counts
from courtledger.operators.sieves import KeyPrefilter
from courtledger.plans.league import League, Source
from courtledger.plans.staging import is_too_long
from courtledger.schemas import (
    BOX_SCORE_FILE,
    CORRECTIONS,
    GAME_FILE,
    PLAYER_IDS,
    SEASONS,
    TEAM_FILE,
    Table,
)

# Foreign keys between feeds, as (child table, parent table, child-to-parent column mapping).
FEED_FOREIGN_KEYS = {
    "game_home_team": (GAME_FILE, TEAM_FILE, {"home_team_id": "team_id"}),
    "game_visitor_team": (GAME_FILE, TEAM_FILE, {"visitor_team_id": "team_id"}),
    "box_game": (BOX_SCORE_FILE, GAME_FILE, {"game_id": "game_id"}),
    "box_team": (BOX_SCORE_FILE, TEAM_FILE, {"team_id": "team_id"}),
    "box_player": (BOX_SCORE_FILE, PLAYER_IDS, {"player_id": "player_id"}),
    "correction_box": (
        CORRECTIONS,
        BOX_SCORE_FILE,
        {"game_id": "game_id", "player_id": "player_id"},
    ),
}
_PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(?:[.][0-9]+)?\z"


def top_repeated_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most frequent game ids in the raw game feed."""
    games_df = (
        League.of(spark, source).feed(GAME_FILE).filter(is_non_empty(F.col("game_id")))
    )
    return top_key_counts(games_df, ["game_id"], 5)


def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys that are duplicated or contain a null in each of the five keyed feeds."""
    return union_all(
        key_violations(League.of(spark, source).feed(table), table.key).select(
            F.lit(table.name).alias("table_name"),
            *_get_key_columns(table.key),
            "row_count",
            "problem",
        )
        for table in (TEAM_FILE, GAME_FILE, BOX_SCORE_FILE, PLAYER_IDS, SEASONS)
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys with no matching team, game, player or box score, and count the orphaned rows."""
    league, reports = League.of(spark, source), []
    for name, (child, parent, mapping) in FEED_FOREIGN_KEYS.items():
        child_df = league.feed(child)
        parent_df = league.feed(parent)
        parent_key = list(mapping.values())
        if parent == BOX_SCORE_FILE:
            # Box-score keys are nearly unique, so prefilter to the few that the child table references.
            parent_df = KeyPrefilter.of(
                child_df.select(*mapping).toDF(*parent_key), parent_key
            ).caught(parent_df)
        orphans_df = dangling_keys(child_df, parent_df, mapping)
        reports.append(
            orphans_df.select(
                F.lit(name).alias("check_name"),
                *_get_key_columns(list(mapping)),
                "child_rows",
            )
        )
    return union_all(reports)


def find_field_violations(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that violates a not-null or column width constraint, with the source row's key."""
    field_lengths = F.array(
        *(
            F.expr(
                f"struct('{name}' AS column_name, length({name}) AS value_length, {width} AS width)"
            )
            for name, width in table.widths.items()
        )
    )
    length = F.col("value_length")
    is_missing = length.isNull() & F.col("column_name").isin(*table.required)
    problem = F.when(is_missing, "null").when(length > F.col("width"), "too_long")
    fields_df = raw_df.filter(any_null(table.required) | is_too_long(table)).select(
        *table.key, F.inline(field_lengths)
    )
    return fields_df.select(
        F.lit(table.name).alias("table_name"),
        *table.key,
        "column_name",
        problem.alias("problem"),
        length,
    ).dropna(subset="problem")


def field_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find not-null and column width violations in the box-score and game feeds."""
    tables = (BOX_SCORE_FILE, GAME_FILE)
    return union_all(
        find_field_violations(League.of(spark, source).feed(table), table)
        for table in tables
    )


def profile_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return one row of statistics per string column. Pre-aggregates so each distinct value is tested once."""
    text = F.col("text")
    occurrences = F.col("occurrences")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    # Add a zero-count row per column so that an empty table reports zeros instead of no rows.
    zero_counts_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(table.columns)).alias("column_name"),
        F.lit(0).alias("occurrences"),
    )
    return (
        union_all([value_counts(raw_df, table.columns), zero_counts_df])
        .groupBy(F.lit(table.name).alias("table_name"), "column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            count_where(text.isNull()).alias("null_values"),
            count_where(text == "").alias("empty_values"),
            count_where(text == MISSING).alias("none_values"),
            count_where(text.rlike(_PLAIN_NUMBER_PATTERN)).alias("numeric_values"),
            F.count(text).alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each box-score, game and team column: missing, numeric and distinct counts, and maximum length."""
    tables = (BOX_SCORE_FILE, GAME_FILE, TEAM_FILE)
    return union_all(
        profile_columns(League.of(spark, source).feed(table), table) for table in tables
    )


def _get_key_columns(key: Sequence[str]) -> tuple[Column, Column]:
    second_key = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("string")
    return F.col(key[0]).alias("key_1"), second_key.alias("key_2")
