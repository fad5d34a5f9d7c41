"""Teammate graph analytics. Two players are teammates if they were listed for the same team in the same game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.operators.aggregates import count_by_key
from courtledger.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    member_pairs,
)
from courtledger.plans.box_scores import filter_played
from courtledger.plans.league import League, Source
from courtledger.sources.workspace import materialize

TEAM_GAME_KEY = ("team_id", "game_id")


def aggregate_teammate_pairs(box_scores: DataFrame) -> DataFrame:
    """Compute games played together, average combined points and shared starts per team and player pair."""
    player_games = filter_played(box_scores).select(
        *TEAM_GAME_KEY,
        "player_id",
        measure("pts").alias("pts"),
        F.isnotnull("start_position").alias("started"),
    )
    pairs = member_pairs(materialize(player_games), "player_id", TEAM_GAME_KEY)
    return pairs.groupBy(
        "team_id",
        F.col("a.player_id").alias("player_a"),
        F.col("b.player_id").alias("player_b"),
    ).agg(
        F.count("*").alias("games"),
        F.avg(F.col("a.pts") + F.col("b.pts")).alias("joint_pts"),
        F.count_if(F.col("a.started") & F.col("b.started")).alias("both_started"),
    )


def teammate_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return games played together and combined stats for every pair of teammates."""
    return aggregate_teammate_pairs(League.of(spark, source).box_scores)


def teammate_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return the connected components of the teammate graph. Statistics are comparable within a component."""
    return connected_components(
        League.of(spark, source).box_scores, "player_id", TEAM_GAME_KEY
    )


def compute_degrees_of_separation(box_scores: DataFrame) -> DataFrame:
    """Compute each player's shortest path length from the player with the most box scores, or null if unreachable."""
    player_games = materialize(box_scores.select(*TEAM_GAME_KEY, "player_id"))
    players = materialize(count_by_key(player_games, ["player_id"], "listings"))
    source_player = players.orderBy(F.desc("listings"), "player_id").first()
    source_id = F.lit(source_player.player_id if source_player else None).cast("string")
    distances = shortest_path_lengths(
        player_games,
        "player_id",
        TEAM_GAME_KEY,
        players.filter(F.col("player_id") == source_id),
    )
    return players.join(distances, "player_id", "left").select(
        "player_id", source_id.alias("source_id"), "hops"
    )


def teammate_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's degrees of separation from the player with the most box scores."""
    return compute_degrees_of_separation(League.of(spark, source).box_scores)
