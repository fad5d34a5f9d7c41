"""Team strength: scoring margins adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.linear import conjugate_gradient
from courtledger.plans.games import explode_sides, filter_scored_games
from courtledger.plans.league import League, Source
from courtledger.schemas import PHASE
from courtledger.sources.workspace import materialize, materialize_by

AVERAGE_STRENGTH = 100.0
# Smoothing prior: each team is credited with this many extra ties against an average opponent.
PRIOR_GAMES = 5


def compute_strength_ratings(games: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """Solve for ratings where each team's rating is the mean of its margin plus the opponent's rating per game.

    Phases are rated independently but solved together as one block-diagonal system. Every rating is
    within the relative ``tolerance`` of the exact solution.
    """
    key = [*PHASE, "team_id"]
    matchups = materialize(
        explode_sides(filter_scored_games(games).dropna(subset="season"))
        .groupBy(*key, "opponent_id")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    )
    system = matchups.groupBy(*key).agg(
        F.sum("games").alias("games"),
        (F.sum("games") + float(PRIOR_GAMES)).alias("diagonal"),
        F.sum("margin").cast("double").alias("target"),
    )
    entries = matchups.select(
        *key, "opponent_id", (-F.col("games")).alias("entry")
    ).unionByName(
        system.select(
            *key,
            F.col("team_id").alias("opponent_id"),
            F.col("diagonal").alias("entry"),
        )
    )
    # Bucket the matrix by the unknown each entry multiplies, so the join shuffles only the vector.
    join_key = F.struct(*PHASE, F.col("opponent_id").alias("team_id")).alias("unknown")
    matrix = materialize_by(entries.select(*key, join_key, "entry"), ["unknown"])

    def multiply(vector: DataFrame) -> DataFrame:
        terms = matrix.join(
            vector.select(F.struct(*key).alias("unknown"), "value"), "unknown", "left"
        )
        return terms.selectExpr(*key, "entry * value AS product")

    # The unknowns are offsets from the average rating, so the right-hand side is just the sum of margins. Each
    # row is diagonally dominant by PRIOR_GAMES, which lets the residual bound the error.
    rating = F.col("solution") + AVERAGE_STRENGTH
    error_bound = F.max(F.abs("residual")) / PRIOR_GAMES
    converged = error_bound <= F.greatest(
        tolerance * F.min(F.abs(rating)), F.lit(1e-10)
    )
    solution = conjugate_gradient(system, key, multiply, converged)
    return solution.join(system, key).select(*key, "games", rating.alias("rating"))


def team_strength_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return ratings based on opponent-adjusted scoring margins, per team and phase; 100 is average."""
    return compute_strength_ratings(League.of(spark, source).games)
