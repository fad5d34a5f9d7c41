"""Team statistics: standings, efficiency, head-to-head records and starting lineups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.analytics.players import FREE_THROW_WEIGHT
from courtledger.functions.numbers import measure
from courtledger.operators.joins import lookup_join
from courtledger.operators.ranking import top_per_group, with_rank_counts
from courtledger.plans.games import explode_sides, filter_decided_games, with_team_side
from courtledger.plans.league import League, Source
from courtledger.schemas import PHASE
from courtledger.sources.workspace import materialize

LINEUP_SIZE = 5
_EFFICIENCY_COLUMNS = ("pts", "fga", "fta", "oreb", "dreb", "tos")


def compute_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute wins and losses per phase and team. Teams with equal win percentages get the same rank."""
    won = F.col("margin") > 0
    team_records = materialize(
        explode_sides(filter_decided_games(games))
        .groupBy(*PHASE, "team_id")
        .agg(
            F.count_if(won).alias("wins"),
            F.count_if(~won).alias("losses"),
            F.count_if(won & (F.col("side") == "home")).alias("home_wins"),
            (F.count_if(won) / F.count("*")).alias("win_share"),
            F.avg("margin").alias("mean_margin"),
        )
    )
    ranked = with_rank_counts(team_records, PHASE, "win_share")
    return lookup_join(
        ranked, teams.select("team_id", "abbreviation"), ["team_id"]
    ).select(
        *PHASE,
        "team_id",
        "abbreviation",
        "wins",
        "losses",
        "home_wins",
        "win_share",
        "mean_margin",
        (F.col("rows_above") + 1).cast("int").alias("place"),
    )


def team_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the win-loss standings for every season phase."""
    league = League.of(spark, source)
    return compute_standings(league.games, league.teams)


def compute_team_efficiency(game_log: DataFrame) -> DataFrame:
    """Compute pace, points scored and allowed per 100 possessions, and offensive rebound rate per phase and team.

    Only games with box scores for both teams are included. Home and away totals are aggregated into one row
    per game, which pairs each team with its opponent without a self-join.
    """
    at_home = F.col("at_home")

    def sum_stats_where(condition: Column) -> Column:
        return F.struct(
            *(
                F.sum(F.when(condition, measure(name))).alias(name)
                for name in _EFFICIENCY_COLUMNS
            )
        )

    def estimate_possessions(side: str) -> Column:
        totals = {name: F.sum(f"{side}.{name}") for name in _EFFICIENCY_COLUMNS}
        return (
            totals["fga"]
            - totals["oreb"]
            + totals["tos"]
            + FREE_THROW_WEIGHT * totals["fta"]
        )

    game_totals = (
        with_team_side(game_log)
        .groupBy("game_id", *PHASE, "home_team_id", "visitor_team_id")
        .agg(
            sum_stats_where(at_home).alias("home"),
            sum_stats_where(~at_home).alias("away"),
        )
        .filter("home.pts IS NOT NULL AND away.pts IS NOT NULL")
    )
    team_games = game_totals.selectExpr(
        *PHASE,
        "stack(2, home_team_id, home, away, visitor_team_id, away, home) AS (team_id, own, opponent)",
    )
    return team_games.groupBy(*PHASE, "team_id").agg(
        F.count("*").alias("games"),
        (estimate_possessions("own") / F.count("*")).alias("pace"),
        F.try_divide(100 * F.sum("own.pts"), estimate_possessions("own")).alias(
            "off_rating"
        ),
        F.try_divide(
            100 * F.sum("opponent.pts"), estimate_possessions("opponent")
        ).alias("def_rating"),
        F.try_divide(
            F.sum("own.oreb"), F.sum("own.oreb") + F.sum("opponent.dreb")
        ).alias("oreb_share"),
    )


def team_season_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return offensive and defensive ratings, pace and rebounding per team and season phase."""
    return compute_team_efficiency(League.of(spark, source).game_log)


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played. ``team_a`` has the lower id."""
    won = F.col("margin") > 0
    matchups = explode_sides(filter_decided_games(games)).filter(
        "team_id < opponent_id"
    )
    latest_game = F.max(F.struct("game_date_est", "game_id", won.alias("won")))
    return (
        matchups.withColumnsRenamed({"team_id": "team_a", "opponent_id": "team_b"})
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(won).alias("wins_a"),
            F.count_if(~won).alias("wins_b"),
            F.avg("margin").alias("mean_margin_a"),
            latest_game["game_date_est"].alias("last_date"),
            F.when(latest_game["won"], F.col("team_a"))
            .otherwise(F.col("team_b"))
            .alias("last_winner"),
        )
    )


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time head-to-head record for every matchup."""
    return compute_head_to_head(League.of(spark, source).games)


def aggregate_starting_lineups(game_log: DataFrame) -> DataFrame:
    """Count games and wins per starting lineup, excluding lineups that do not have exactly five starters."""
    team_game_key = ["game_id", "team_id"]
    starters = with_team_side(game_log.dropna(subset="start_position"))
    # Cap collect_list at six starters per team and game, which is enough to detect an oversized lineup.
    lineups = (
        top_per_group(starters, team_game_key, LINEUP_SIZE + 1, ["player_id"])
        .groupBy(*team_game_key, "game_date_est", "margin")
        .agg(F.sort_array(F.collect_list("player_id")).alias("starters"))
        .filter(F.array_size("starters") == LINEUP_SIZE)
    )
    return lineups.groupBy(
        "team_id", F.array_join("starters", ",").alias("lineup")
    ).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("margin") > 0).alias("wins"),
        F.min("game_date_est").alias("first_date"),
        F.max("game_date_est").alias("last_date"),
    )


def starting_lineups(spark: SparkSession, source: Source) -> DataFrame:
    """Return game and win counts for each starting lineup."""
    return aggregate_starting_lineups(League.of(spark, source).game_log)
