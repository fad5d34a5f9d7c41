"""Statistics that depend on game order: rolling form, team stints and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.operators.sequences import (
    last_values,
    with_running_aggregates,
    max_of,
    number_runs,
    sum_of,
)
from courtledger.plans.box_scores import filter_played
from courtledger.plans.games import explode_sides, filter_decided_games
from courtledger.plans.league import League, Source

GAME_ORDER = ("game_date_est", "game_id")
ROLLING_WINDOW_GAMES = 10


def compute_rolling_form(game_log: DataFrame) -> DataFrame:
    """Compute career game number, rolling and cumulative points, rest days and a career-high flag per game played."""
    pts = F.col("pts")
    game_date = F.col("game_date_est")
    games = with_running_aggregates(
        filter_played(game_log).select(
            "player_id", *GAME_ORDER, measure("pts").alias("pts")
        ),
        ["player_id"],
        GAME_ORDER,
        earlier_games=sum_of(F.lit(1)),
        earlier_pts=sum_of(pts),
        earlier_best=max_of(pts),
        previous_date=max_of(game_date),
        recent=last_values(pts, ROLLING_WINDOW_GAMES - 1),
    )
    recent_pts = F.aggregate("recent", F.lit(0.0), lambda acc, x: acc + x)
    return games.select(
        "player_id",
        "game_id",
        game_date,
        (F.zeroifnull("earlier_games") + 1).cast("int").alias("game_no"),
        pts,
        ((recent_pts + pts) / (F.array_size("recent") + 1)).alias("last10_pts"),
        (F.zeroifnull("earlier_pts") + pts).alias("career_pts"),
        F.datediff(game_date, "previous_date").alias("days_since_last"),
        F.coalesce(pts > F.col("earlier_best"), F.lit(True)).alias("career_high"),
    )


def player_rolling_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's game log with rolling scoring average, rest days, cumulative points and career highs."""
    return compute_rolling_form(League.of(spark, source).game_log)


def compute_team_stints(game_log: DataFrame) -> DataFrame:
    """Group a player's consecutive games with a team, played or not, into stints. Rejoining starts a new stint."""
    player_games = game_log.select("player_id", *GAME_ORDER, "team_id")
    with_run_numbers = number_runs(player_games, ["player_id"], GAME_ORDER, "team_id")
    return with_run_numbers.groupBy(
        "player_id", F.col("run_no").cast("int").alias("stint_no"), "team_id"
    ).agg(
        F.min("game_date_est").alias("first_date"),
        F.max("game_date_est").alias("last_date"),
        F.count("*").alias("games"),
        F.max(F.nullif("previous_value", "team_id")).alias("previous_team_id"),
    )


def player_team_stints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's team stints and transfer history."""
    return compute_team_stints(League.of(spark, source).game_log)


def compute_streaks(games: DataFrame) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its current streak (negative for losses)."""
    won, length = F.col("won"), F.col("length")
    results = explode_sides(filter_decided_games(games)).select(
        "team_id", *GAME_ORDER, (F.col("margin") > 0).alias("won")
    )
    streaks = (
        number_runs(results, ["team_id"], GAME_ORDER, "won")
        .groupBy("team_id", "run_no", "won")
        .agg(F.count("*").alias("length"), F.min("game_date_est").alias("start"))
    )
    return streaks.groupBy("team_id").agg(
        F.sum(length).alias("games"),
        F.max(F.when(won, length).otherwise(0)).alias("longest_wins"),
        F.max(F.when(~won, length).otherwise(0)).alias("longest_losses"),
        F.min(F.when(won, F.struct(-length, "start")))["start"].alias("best_run_start"),
        F.max_by(F.when(won, length).otherwise(-length), "run_no").alias("current_run"),
    )


def team_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's winning and losing streaks across seasons."""
    return compute_streaks(League.of(spark, source).games)
