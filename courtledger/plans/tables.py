"""Jobs that build the final tables and related reports from a landing area into a scratch database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.operators.aggregates import count_by_key
from courtledger.operators.cleaning import REASON, fill_sentinel, rejected
from courtledger.operators.ranking import preview
from courtledger.plans.box_scores import deduplicate_versions
from courtledger.plans.build import refresh
from courtledger.plans.games import validate_games, get_rejected_headers
from courtledger.plans.league import League, Source
from courtledger.plans.players import (
    materialize_validated_responses,
    filter_invalid_responses,
)
from courtledger.plans.seasons import leaderboard
from courtledger.plans.summaries import describe_tables
from courtledger.schemas import Table
from courtledger.sources.catalog import Database

PREVIEWED_SEASON = "2020"
RANKED_SEASONS = ("2020", "2021")


def refresh_table(league: League, database: Database, table: Table) -> DataFrame:
    """Build, validate and publish one final table with its quarantine, and read it back."""
    refresh(league, database, [table])
    return database.scan_table(table.name)


def game_basics(spark: SparkSession, source: Source) -> DataFrame:
    """Build the game table: one typed row per game, labelled with its season phase."""
    return refresh_table(
        League.of(spark, source), Database.scratch(spark), schemas.GAME_BASICS
    )


def player_game_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Build the box-score table: one cleaned row per player and game."""
    return refresh_table(
        League.of(spark, source), Database.scratch(spark), schemas.PLAYER_GAME_STATS
    )


def season_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute averages and shooting percentages per player, team, season and phase directly from the feeds."""
    averages_df = League.of(spark, source).season_stats
    return Database.scratch(spark).replace_table(averages_df, schemas.SEASON_STATS.name)


def full_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild, validate and publish all six tables. Return each table's size and null count."""
    database = Database.scratch(spark)
    refresh(League.of(spark, source), database)
    return describe_tables(database, schemas.PUBLISHED_TABLES, "null_cells")


def scoring_leaderboard(
    spark: SparkSession, source: Source, seasons: Sequence[str] = RANKED_SEASONS
) -> DataFrame:
    """Return the top 20 scoring averages for the given seasons, by default 2020 and 2021."""
    return leaderboard(League.of(spark, source).season_stats_of(seasons), seasons)


def season_game_preview(
    spark: SparkSession, source: Source, season: str = PREVIEWED_SEASON
) -> DataFrame:
    """Return the first ten cleaned games of a season, ordered by game id."""
    return preview(League.of(spark, source).games_of([season]), 10, ["game_id"])


def normalize_box_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated box-score versions, before corrections and validation."""
    return deduplicate_versions(League.of(spark, source).packed_box_scores)


def player_feed_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validation result of each landed player response, quarantining invalid ones with their payload."""
    validated_df = materialize_validated_responses(
        League.of(spark, source).judged_responses.drop("profile")
    )
    Database.scratch(spark).quarantine.replace_table(
        filter_invalid_responses(validated_df), schemas.PLAYER_BASICS.name
    )
    return validated_df.select("response_id", "player_id", "verdict")


def game_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the raw headers rejected from the game table, and count them by staged id and reason."""
    league = League.of(spark, source)
    validated_df = validate_games(league.staged_games, league.calendar, league.teams)
    rejected_df = get_rejected_headers(league.raw(schemas.LANDED_GAMES), validated_df)
    quarantined_df = Database.scratch(spark).quarantine.replace_table(
        rejected_df, schemas.GAME_BASICS.name
    )
    return count_by_key(
        fill_sentinel(quarantined_df, ["game_id"]), ["game_id", REASON], "raw_rows"
    )


def box_score_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine and return every box-score version rejected during cleaning, with its rejection reason."""
    rejected_df = rejected(League.of(spark, source).judged_box_scores)
    return Database.scratch(spark).quarantine.replace_table(
        rejected_df, schemas.PLAYER_GAME_STATS.name
    )
