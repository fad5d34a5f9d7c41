"""Steps that transform raw game headers and team records into the game and team tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.audits.calendar import compute_date_coverage
from courtledger.functions.text import MISSING
from courtledger.operators.aggregates import count_by_key
from courtledger.operators.checks import key_violations
from courtledger.operators.cleaning import fill_sentinel, nullify_sentinel
from courtledger.operators.ranking import top_key_counts
from courtledger.plans.defaults import built_in_calendar
from courtledger.plans.games import SCORES, label_headers
from courtledger.plans.league import League, Source
from courtledger.schemas import GAME_BASICS, GAME_FILE


def teams_without_league(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loaded teams without the league id, before empty capacities are converted to null."""
    return League.of(spark, source).loaded_teams.drop("league_id")


def headers_with_sentinels(spark: SparkSession, source: Source) -> DataFrame:
    """Return all headers with sentinels for missing values, including headers that exceed staging length limits."""
    return fill_sentinel(League.of(spark, source).feed(GAME_FILE), GAME_FILE.columns)


def headers_with_null_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged headers with missing-score sentinels replaced by null."""
    staged = League.of(spark, source).staged_games.select(*GAME_FILE.columns)
    return nullify_sentinel(staged, dict.fromkeys(SCORES, MISSING))


def headers_in_phases(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parseable header once per calendar phase that contains its date."""
    league = League.of(spark, source)
    return label_headers(league.staged_games, league.calendar)


def default_calendar_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Check each game date against the built-in calendar, showing the coverage if no calendar is supplied."""
    return compute_date_coverage(
        League.of(spark, source).feed(GAME_FILE), built_in_calendar(spark)
    )


def candidate_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated, phase-labelled headers, before any game is excluded."""
    return headers_in_phases(spark, source).distinct()


def candidates_per_game(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct candidate rows per game."""
    return count_by_key(candidate_games(spark, source), GAME_BASICS.key)


def top_conflicting_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five games with the most candidate rows."""
    return top_key_counts(candidate_games(spark, source), GAME_BASICS.key, 5)


def conflicting_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return the game ids that would violate the game table's primary key."""
    return key_violations(candidate_games(spark, source), GAME_BASICS.key)


def games_of_seasons(
    spark: SparkSession, source: Source, seasons: tuple[str, ...] = ("2020", "2021")
) -> DataFrame:
    """Return the cleaned games for ``seasons``, which defaults to the leaderboard seasons."""
    return League.of(spark, source).games.filter(F.col("season").isin(*seasons))
