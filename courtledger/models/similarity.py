"""Nearest-neighbor search over player season stats for scouting comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.models.features import STYLE_MEASURES, style_stddevs
from courtledger.operators.joins import lookup_join
from courtledger.operators.neighbors import nearest_neighbors
from courtledger.plans.league import League, Source
from courtledger.sources.workspace import materialize


def find_similar_seasons(season_stats: DataFrame, k: int = 5) -> DataFrame:
    """Find each regular-season stat line's ``k`` nearest neighbors among other players in the same season.

    Each feature is scaled by its standard deviation in that season.
    """
    regular_season = season_stats.filter(F.col("season_type") == "regular")
    stat_lines = materialize(
        regular_season.select("season", "player_id", "team_id", *STYLE_MEASURES)
    )
    stddevs = stat_lines.groupBy("season").agg(style_stddevs().alias("spreads"))
    scaled = (
        F.zeroifnull(F.try_divide(name, F.get("spreads", i)))
        for i, name in enumerate(STYLE_MEASURES)
    )
    points = lookup_join(stat_lines, stddevs, ["season"]).select(
        F.col("season").alias("space"),
        F.col("player_id").alias("owner"),
        F.col("team_id").alias("item"),
        F.array(*scaled).alias("point"),
    )
    return nearest_neighbors(points, len(STYLE_MEASURES), k).selectExpr(
        "owner AS player_id",
        "space AS season",
        "item AS team_id",
        "place AS neighbor_no",
        "neighbor_owner AS similar_player_id",
        "neighbor_item AS similar_team_id",
        "distance",
    )


def similar_player_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most similar stat lines from other players for each regular-season stat line."""
    return find_similar_seasons(League.of(spark, source).season_stats)
