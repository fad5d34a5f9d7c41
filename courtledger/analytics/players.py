"""Player statistics aggregated from the game log: per-game averages, totals, splits, efficiency and leaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.functions.numbers import clock_minutes, measure, measures
from courtledger.operators.joins import lookup_join
from courtledger.operators.ranking import PLACE, top_per_group, with_rank_counts
from courtledger.plans.box_scores import filter_played
from courtledger.plans.games import with_team_side
from courtledger.plans.league import League, Source
from courtledger.plans.seasons import stat_value
from courtledger.schemas import PHASE, SEASON_STATS, SHOTS
from courtledger.sources.workspace import materialize

# Standard estimate of the fraction of free throws that end a possession.
FREE_THROW_WEIGHT = 0.44
LEADER_CATEGORIES = ("pts", "ast", "oreb", "dreb", "stl", "blk", *SHOTS)
COHORT_COLUMNS = ("draft_round", "position", "status")


def compute_per_game_stats(game_log: DataFrame) -> DataFrame:
    """Compute averages per game *played* by player and phase, across teams. Percentages are derived from totals."""
    played = F.isnotnull("mins")
    double_digit_count = sum(
        (measure(name) >= 10).cast("int")
        for name in ("pts", "reb", "ast", "stl", "blk")
    )
    return game_log.groupBy("player_id", *PHASE).agg(
        F.count("*").alias("games_listed"),
        F.count_if(played).alias("games_played"),
        F.count_if(played & F.isnotnull("start_position")).alias("games_started"),
        F.avg(F.when(played, clock_minutes(F.col("mins")))).alias("mins"),
        *(
            F.avg(F.when(played, measure(name))).alias(name)
            for name in ("pts", "reb", "ast")
        ),
        *(
            F.try_divide(100 * F.sum(measure(made)), F.sum(measure(attempted))).alias(
                name
            )
            for name, (made, attempted) in SHOTS.items()
        ),
        F.count_if(double_digit_count >= 2).alias("double_doubles"),
    )


def per_game_played_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's averages per game played in each season phase. Playing time includes seconds."""
    return compute_per_game_stats(League.of(spark, source).game_log)


def aggregate_totals_by_grain(game_log: DataFrame) -> DataFrame:
    """Compute totals at phase, season and career grain, pre-aggregating to one row per player, team and phase."""
    sum_cols = ("pts", "reb", "ast")
    team_phase_totals = (
        filter_played(game_log)
        .groupBy(*SEASON_STATS.key)
        .agg(
            F.count("*").alias("games"),
            *(F.sum(measure(name)).alias(name) for name in sum_cols),
            F.max(measure("pts")).alias("best_pts"),
        )
    )
    grouping_sets = [["player_id", *PHASE], ["player_id", "season"], ["player_id"]]
    grain = F.when(F.grouping("season") == 1, "career").when(
        F.grouping("season_type") == 1, "season"
    )
    totals = team_phase_totals.groupingSets(grouping_sets, "player_id", *PHASE).agg(
        grain.otherwise("phase").alias("grain"),
        F.sum("games").alias("games"),
        F.count_distinct("team_id").alias("teams"),
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("best_pts").alias("best_pts"),
    )
    return totals.select(
        "player_id", "grain", *PHASE, "games", "teams", *sum_cols, "best_pts"
    )


def career_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's phase, season and career totals in one table."""
    return aggregate_totals_by_grain(League.of(spark, source).game_log)


def rank_phase_leaders(
    season_stats: DataFrame, players: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` per phase and category. Percentage categories require at least one attempt per game."""
    wide_stats = season_stats.dropna(subset="season").select(
        *SEASON_STATS.key,
        *(_qualifying_value(name).alias(name) for name in LEADER_CATEGORIES),
    )
    long_stats = wide_stats.unpivot(
        list(SEASON_STATS.key), None, "category", "stat_value"
    ).dropna(subset="stat_value")
    leaders = top_per_group(
        long_stats,
        [*PHASE, "category"],
        k,
        [F.desc("stat_value"), "player_id", "team_id"],
    )
    return leaders.join(players, "player_id").select(
        *PHASE,
        "category",
        PLACE,
        "player_id",
        "team_id",
        "first_name",
        "last_name",
        "stat_value",
    )


def category_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten players per season phase in nine statistical categories."""
    league = League.of(spark, source)
    return rank_phase_leaders(league.season_stats, league.players)


def compute_split_stats(game_log: DataFrame) -> DataFrame:
    """Average stats per player, phase and split. Each game counts toward its venue, role and (if decided) result."""
    margin = F.col("margin")
    splits = F.array(
        F.when(F.col("at_home"), "home").otherwise("away"),
        F.when(F.isnotnull("start_position"), "starter").otherwise("bench"),
        F.when(margin > 0, "win").when(margin < 0, "loss"),
    )
    avg_cols = ("pts", "reb", "ast", "plus_minus")
    games = with_team_side(filter_played(game_log)).withColumns(
        {name: measure(name) for name in avg_cols}
    )
    return (
        games.withColumn("split_name", F.explode(splits))
        .dropna(subset="split_name")
        .groupBy("player_id", *PHASE, "split_name")
        .agg(
            F.count("*").alias("games"), *(F.avg(name).alias(name) for name in avg_cols)
        )
    )


def player_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's home/away, starter/bench and win/loss splits per season phase."""
    return compute_split_stats(League.of(spark, source).game_log)


def compute_scoring_trends(game_log: DataFrame) -> DataFrame:
    """Compute regular-season scoring averages, their season percentile and change from the player's prior season."""
    regular_games = filter_played(game_log).filter(F.col("season_type") == "regular")
    player_seasons = materialize(
        regular_games.groupBy("player_id", "season").agg(
            F.count("*").alias("games"), F.avg(measure("pts")).alias("pts")
        )
    )
    player_window = Window.partitionBy("player_id").orderBy("season")
    previous_pts = F.lag("pts").over(player_window)
    return with_rank_counts(player_seasons, ["season"], "pts").select(
        *player_seasons.columns,
        ((F.col("group_rows") - F.col("rows_above")) / F.col("group_rows")).alias(
            "pts_percentile"
        ),
        F.lag("season").over(player_window).alias("previous_season"),
        previous_pts.alias("previous_pts"),
        (F.col("pts") - previous_pts).alias("pts_change"),
    )


def season_over_season(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each player's regular-season scoring with the league and with their own previous season."""
    return compute_scoring_trends(League.of(spark, source).game_log)


def compute_player_efficiency(game_log: DataFrame) -> DataFrame:
    """Compute true shooting, effective field goal percentage, points per 36 minutes and share of team plays."""
    stat_cols = ("mins", "pts", "fgm", "fg3m", "fga", "fta", "tos")
    usage_cols = ("fga", "fta", "tos")
    team_game_key = ["game_id", "team_id"]
    games = materialize(
        filter_played(game_log).select(
            "game_id", *SEASON_STATS.key, *measures(stat_cols)
        )
    )
    team_totals = games.groupBy(*team_game_key).agg(
        *(F.sum(name).alias(f"team_{name}") for name in usage_cols)
    )
    totals = {
        name: F.sum(name)
        for name in (*stat_cols, *(f"team_{name}" for name in usage_cols))
    }
    shot_attempts = totals["fga"] + FREE_THROW_WEIGHT * totals["fta"]
    team_plays = (
        totals["team_fga"] + FREE_THROW_WEIGHT * totals["team_fta"] + totals["team_tos"]
    )
    return (
        lookup_join(games, team_totals, team_game_key)
        .groupBy(*SEASON_STATS.key)
        .agg(
            F.count("*").alias("games"),
            F.try_divide(totals["pts"], 2 * shot_attempts).alias("true_shooting"),
            F.try_divide(totals["fgm"] + 0.5 * totals["fg3m"], totals["fga"]).alias(
                "effective_fg"
            ),
            F.try_divide(36 * totals["pts"], totals["mins"]).alias("pts_per_36"),
            F.try_divide(shot_attempts + totals["tos"], team_plays).alias("play_share"),
        )
    )


def player_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return shooting efficiency, scoring rate and usage per player, team and season phase."""
    return compute_player_efficiency(League.of(spark, source).game_log)


def build_cohort_cube(players: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Cube player stats by the cohort columns. Games are pre-aggregated so the cube expands one row per player."""
    player_totals = (
        filter_played(box_scores)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            *(F.sum(measure(name)).alias(name) for name in ("pts", "mins")),
        )
    )
    return (
        players.withColumn("experience", measure("experience"))
        .join(player_totals, "player_id", "left")
        .cube(*COHORT_COLUMNS)
        .agg(
            F.count("*").alias("players"),
            F.zeroifnull(F.sum("games")).alias("games"),
            *(
                F.try_divide(F.sum(name), F.sum("games")).alias(f"{name}_per_game")
                for name in ("pts", "mins")
            ),
            F.avg("experience").alias("mean_experience"),
        )
    )


def player_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return aggregate stats for every combination of draft round, position and activity status."""
    league = League.of(spark, source)
    return build_cohort_cube(league.players, league.box_scores)


def _qualifying_value(category: str) -> Column:
    if category not in SHOTS:
        return stat_value(category)
    _, attempted = SHOTS[category]
    return F.when(F.col(attempted) >= 1, stat_value(category))
