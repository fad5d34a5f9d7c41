"""Build the game table: one typed row per game, labelled with its season phase from the calendar."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import text_to_date
from courtledger.functions.numbers import is_int_sized, text_to_int
from courtledger.functions.text import MISSING, scrub_apostrophes, staged_column
from courtledger.operators.cleaning import REASON, filter_valid, rejected
from courtledger.operators.joins import flag_key_exists, interval_join, lookup_join
from courtledger.operators.layout import with_columns_once
from courtledger.operators.versions import HAS_CONFLICT, deduplicate_and_flag_conflicts
from courtledger.plans.staging import staging_rejection_reason
from courtledger.schemas import GAME_BASICS, GAME_FILE, PHASE

SCORES = ("pts_home", "pts_away")
SIDES = ("home_team_id", "visitor_team_id")


def with_phases(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Join every calendar phase containing ``date_col``. Gaps yield null labels and overlaps yield multiple rows."""
    return interval_join(df, calendar, date_col, "season_start", "season_end")


def label_headers(staged_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return staged game headers with a valid date and scores, one row per matching phase.

    Scores remain strings and duplicates are kept. The season label in the source file is ignored.
    """
    headers = staged_df.select(*GAME_BASICS.without(*PHASE).columns)
    valid_df = with_columns_once(headers, unreadable=typing_reason()).filter(
        F.isnull("unreadable")
    )
    parsed_df = valid_df.withColumn(
        "game_date_est", text_to_date(F.col("game_date_est"))
    )
    return with_phases(parsed_df, calendar, "game_date_est").select(
        *GAME_BASICS.columns
    )


def flag_known_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_team_id_known`` and ``visitor_team_id_known``."""
    for team_col in SIDES:
        games = flag_key_exists(
            games,
            teams.withColumnRenamed("team_id", team_col),
            [team_col],
            f"{team_col}_known",
        )
    return games


def validate_games(
    staged_df: DataFrame, calendar: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one typed row per game, with a ``reason`` if it is rejected.

    A game with conflicting headers or multiple phases is rejected as ``duplicate_key``, with no version preferred.
    Otherwise it is rejected as ``unknown_team`` if either team is missing from ``teams``.
    """
    games = flag_known_teams(
        deduplicate_and_flag_conflicts(
            label_headers(staged_df, calendar), GAME_BASICS.key
        ),
        teams,
    )
    both_teams_known = F.col("home_team_id_known") & F.col("visitor_team_id_known")
    reason = F.when(F.col(HAS_CONFLICT), "duplicate_key").when(
        ~both_teams_known, "unknown_team"
    )
    typed_df = games.withColumns(
        {score_col: text_to_int(F.col(score_col)) for score_col in SCORES}
    )
    return typed_df.select(*GAME_BASICS.columns, reason.alias(REASON))


def clean_games(
    staged_df: DataFrame, calendar: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the game table from the games that pass validation."""
    return filter_valid(validate_games(staged_df, calendar, teams))


def get_rejected_headers(raw_df: DataFrame, validated_games: DataFrame) -> DataFrame:
    """Return the raw headers excluded from the game table, unchanged, with the first rejection ``reason``."""
    rejected_games = rejected(validated_games).select(
        F.col("game_id").alias("staged_id"), F.col(REASON).alias("withheld")
    )
    headers = lookup_join(
        raw_df.withColumn("staged_id", staged_column("game_id")),
        rejected_games,
        ["staged_id"],
    )
    reason = F.coalesce(
        staging_rejection_reason(raw_df, GAME_FILE), typing_reason(), F.col("withheld")
    )
    return rejected(headers.select(*raw_df.columns, reason.alias(REASON)))


def filter_scored_games(games: DataFrame) -> DataFrame:
    """Keep games between two different teams where both scores are present."""
    return games.filter("home_team_id != visitor_team_id").dropna(subset=list(SCORES))


def filter_decided_games(games: DataFrame) -> DataFrame:
    """Keep scored games that are not tied. The higher score wins, regardless of the winner flag."""
    return filter_scored_games(games).filter("pts_home != pts_away")


def explode_sides(games: DataFrame) -> DataFrame:
    """Unpivot games into home and away rows with ``side``, ``team_id``, ``opponent_id``, ``score`` and ``margin``."""
    stack_expr = """stack(2,
        'home', home_team_id, visitor_team_id, pts_home, bigint(pts_home) - pts_away,
        'away', visitor_team_id, home_team_id, pts_away, bigint(pts_away) - pts_home
    ) AS (side, team_id, opponent_id, score, margin)"""
    return games.selectExpr("game_id", "game_date_est", *PHASE, stack_expr)


def with_team_side(game_log: DataFrame) -> DataFrame:
    """Keep box scores whose team matches exactly one side of the game, adding ``at_home`` and the team's ``margin``."""
    is_home, is_away = (F.col("team_id") == F.col(team_col) for team_col in SIDES)
    margin = (F.col("pts_home").cast("bigint") - F.col("pts_away")) * F.when(
        is_home, 1
    ).otherwise(-1)
    return game_log.filter(is_home != is_away).withColumns(
        {"at_home": is_home, "margin": margin}
    )


@cache
def typing_reason() -> Column:
    """Return the type validation error of a raw or staged header: ``'bad_date'``, ``'bad_score'`` or null."""
    bad_home_score, bad_away_score = (
        ~score.isin("", MISSING) & ~is_int_sized(score) for score in map(F.col, SCORES)
    )
    bad_date = text_to_date(scrub_apostrophes(F.col("game_date_est"))).isNull()
    return F.when(bad_date, "bad_date").when(
        bad_home_score | bad_away_score, "bad_score"
    )
