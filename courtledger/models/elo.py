"""Team Elo ratings, updated monthly."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import lookup_join, union_all
from courtledger.plans.games import explode_sides, filter_decided_games
from courtledger.plans.league import League, Source
from courtledger.schemas import Field, Table
from courtledger.sources.landed import inline_table
from courtledger.sources.workspace import materialize, scratch_folder

START, SCALE, STEP = 1500.0, 400.0, 60.0
RATINGS_TABLE = Table(
    "elo",
    (
        Field("team_id"),
        Field("month_start", "date"),
        Field("games", "bigint"),
        Field("rating", "double"),
    ),
)


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every month in which it played.

    All games in a month use the start-of-month ratings, and updates use the *mean* of actual minus expected wins.
    Months are processed sequentially, each as one distributed step whose result is written before the next starts.
    """
    spark = games.sparkSession
    scratch_dir = scratch_folder(games.sparkSession, "elo")
    matchups = materialize(
        explode_sides(filter_decided_games(games))
        .groupBy(
            F.trunc("game_date_est", "month").cast("string").alias("month"),
            "team_id",
            "opponent_id",
        )
        .agg(F.count("*").alias("games"), F.count_if(F.col("margin") > 0).alias("wins"))
        .sortWithinPartitions("month")
    )
    months = sorted(row.month for row in matchups.select("month").distinct().collect())

    read_ratings = spark.read.schema(RATINGS_TABLE.ddl).parquet
    paths = []
    ratings = inline_table(spark, [], RATINGS_TABLE)
    for month in months:
        paths.append(f"{scratch_dir}/{month}")
        updated = _update_monthly_ratings(
            ratings.select("team_id", "rating"),
            matchups.filter(F.col("month") == month),
        )
        updated.withColumn("month_start", F.lit(month).cast("date")).write.parquet(
            paths[-1]
        )
        ratings = read_ratings(paths[-1])
    return read_ratings(*paths).dropna(subset="games") if paths else ratings


def team_elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return every team's monthly Elo rating history."""
    return compute_elo_ratings(League.of(spark, source).games)


def _update_monthly_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one month of results to all ratings. A team with no games keeps its rating and has null ``games``."""
    with_ratings = lookup_join(matchups, ratings, ["team_id"])
    with_ratings = lookup_join(
        with_ratings, ratings.toDF("opponent_id", "opponent_rating"), ["opponent_id"]
    )
    return (
        union_all([with_ratings, ratings])
        .groupBy("team_id")
        .agg(*_rating_update_aggs())
    )


@cache
def _rating_update_aggs() -> tuple[Column, Column]:
    rating, opponent_rating = (
        F.coalesce(name, F.lit(START)) for name in ("rating", "opponent_rating")
    )
    expected_wins = F.col("games") / (
        1 + F.pow(10.0, (opponent_rating - rating) / SCALE)
    )
    mean_residual = F.sum(F.col("wins") - expected_wins) / F.sum("games")
    return F.sum("games").alias("games"), (
        F.max(rating) + F.zeroifnull(STEP * mean_residual)
    ).alias("rating")
