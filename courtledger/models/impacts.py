"""Adjusted plus-minus: each player's effect on the final margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.operators.joins import (
    broadcast_if_small,
    anti_join,
    lookup_join,
    union_all,
)
from courtledger.operators.linear import conjugate_gradient
from courtledger.plans.games import filter_scored_games, with_team_side
from courtledger.plans.league import League, Source
from courtledger.session import session_settings, unsorted_writes
from courtledger.sources.commits import BY_GAME
from courtledger.sources.workspace import materialize, materialize_by

GAME_MINUTES = 48
RIDGE_PENALTY = 20.0
# Let joins on block plus another column reuse the bucketing by block.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def fit_player_impacts(game_log: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Fit a ridge regression of each game's home margin on player minutes, with a home-advantage intercept.

    The normal equations are solved matrix-free, since forming them would need an entry for every pair of players
    in a game. Each iteration multiplies by the design matrix and then by its transpose. The intercept is an
    unpenalized coefficient with a null ``player_id``. The final loss is within the relative ``tolerance``
    of the minimum.
    """
    player_entries, intercept_entries = _build_design_matrix(game_log)
    design_matrix = union_all([player_entries, intercept_entries])
    penalty = F.when(F.isnotnull("player_id"), RIDGE_PENALTY).otherwise(0.0)
    system = materialize(
        design_matrix.groupBy("player_id").agg(
            F.count("*").alias("games"),
            (F.sum(F.col("weight") ** 2) + penalty).alias("diagonal"),
            F.sum(F.col("weight") * F.col("home_margin")).alias("target"),
            F.sum("weight").alias("total_weight"),
            F.sum(F.col("home_margin") ** 2).alias("squared_margins"),
        )
    )

    # Avoid shuffling the matrix: only one value per (block, player) and one per (game, team) are shuffled.
    rosters = materialize_by(
        player_entries.select("block", "player_id").distinct(), ["player_id"]
    )

    def multiply(vector: DataFrame) -> DataFrame:
        intercept = vector.filter(F.isnull("player_id")).agg(F.max("value")).scalar()
        values = rosters.join(vector, "player_id", "left").repartition("block")
        terms = player_entries.join(
            values.hint("shuffle_hash"), ["block", "player_id"], "left"
        )
        team_sums = terms.groupBy("block", "game_id").agg(
            F.expr("sum(weight * value) AS margin")
        )
        margins = team_sums.withColumn(
            "margin", F.sum("margin").over(Window.partitionBy("game_id"))
        ).repartition("block")
        product = (F.col("weight") * (F.col("margin") + intercept)).alias("product")
        player_terms = player_entries.join(
            margins.hint("shuffle_hash"), ["block", "game_id"], "left"
        ).select("player_id", product)
        # The intercept has weight 1 in every game, so its normal matrix row holds each coefficient's total weight.
        weighted = lookup_join(
            vector, system.select("player_id", "total_weight"), ["player_id"]
        )
        intercept_term = weighted.agg(
            F.expr("sum(total_weight * value) AS product")
        ).dropna()
        return union_all(
            [
                player_terms,
                intercept_term,
                vector.select("player_id", (penalty * F.col("value")).alias("product")),
            ]
        )

    with session_settings(game_log.sparkSession, _COPARTITION_JOIN_SETTINGS):
        solution = conjugate_gradient(
            system, ["player_id"], multiply, _has_converged(tolerance, system)
        )
    home_edge = solution.filter(F.isnull("player_id")).agg(F.max("solution")).first()[0]
    return solution.join(system, "player_id").select(
        "player_id",
        "games",
        F.col("solution").alias("impact"),
        F.lit(home_edge).cast("double").alias("home_edge"),
    )


def adjusted_plus_minus(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's effect on the margin per 48 minutes, controlling for teammates, opponents and venue."""
    return fit_player_impacts(League.of(spark, source).game_log)


def _build_design_matrix(game_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sparse player and intercept entries, each with its game, ``weight`` and ``home_margin``.

    A player's weight is the fraction of the game played, negated for the visiting team. Only games where both
    teams have minutes are included, and each gets one intercept entry of weight 1 for home advantage.

    Player entries are bucketed by ``block``: one team over a range of games, where the same few players recur.
    """
    sign = F.when(F.col("at_home"), 1).otherwise(-1)
    appearances = with_team_side(filter_scored_games(game_log)).filter(
        measure("mins") > 0
    )
    weight = sign * measure("mins") / GAME_MINUTES
    home_margin = sign * F.col("margin")
    block = F.hash("team_id", BY_GAME.of_row())
    columns = (
        block.alias("block"),
        weight.alias("weight"),
        home_margin.alias("home_margin"),
    )
    with unsorted_writes(game_log.sparkSession):
        entries = materialize_by(
            appearances.select("game_id", "player_id", *columns),
            ["block"],
            compression="zstd",
        )
    has_both_sides = ((F.min("weight") < 0) & (F.max("weight") > 0)).alias("both_sides")
    games = materialize(entries.groupBy("game_id", "home_margin").agg(has_both_sides))
    incomplete_games = broadcast_if_small(
        games.filter("NOT both_sides").select("game_id")
    )
    intercept_entries = games.filter("both_sides").select(
        "game_id", "home_margin", F.lit(1.0).alias("weight")
    )
    return anti_join(entries, incomplete_games, ["game_id"]), intercept_entries


def _has_converged(tolerance: float, system: DataFrame) -> Column:
    """Build an aggregate over the solver state that checks the loss is provably within ``tolerance`` of its minimum.

    The optimality gap is ``r^T A^-1 r`` for residual ``r`` and normal matrix ``A``. Once the intercept is eliminated,
    the matrix's eigenvalues are at least the ridge penalty, so the gap can be bounded from the residual alone.
    """
    is_intercept = F.isnull("player_id")
    residual = F.col("residual")
    num_games, squared_margins, squared_weights = system.agg(
        F.coalesce(F.sum(F.when(is_intercept, F.col("games"))), F.lit(1)),
        F.zeroifnull(F.sum(F.when(is_intercept, F.col("squared_margins")))),
        F.zeroifnull(F.sum(F.when(~is_intercept, F.col("total_weight") ** 2))),
    ).first()
    intercept_norm, player_norm = (
        F.sqrt(F.sum(F.when(mask, residual**2)))
        for mask in (is_intercept, ~is_intercept)
    )
    gap_bound = (
        intercept_norm**2 / num_games
        + (player_norm + intercept_norm * squared_weights**0.5 / num_games) ** 2
        / RIDGE_PENALTY
    )
    loss = squared_margins - F.sum(F.col("solution") * (F.col("target") + residual))
    return gap_bound <= F.greatest(tolerance * (loss - gap_bound), F.lit(1e-18))
