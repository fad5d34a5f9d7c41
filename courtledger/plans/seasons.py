"""Season averages per player, team, season and phase, and the leaderboard derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.aggregates import ratio_of_means, zero_filled_means
from courtledger.operators.joins import join_known
from courtledger.operators.ranking import top_rows
from courtledger.schemas import SEASON_MEASURES, SEASON_STATS, SHOTS

AVERAGED_MEASURES = tuple(name for name in SEASON_MEASURES if name not in SHOTS)


def compute_season_averages(box_scores_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Compute 16 means and three shooting percentages from box scores labelled with their season phase.

    Means are per game *listed*: a game not played counts as 0. Percentages use the rounded means, so 9
    of 21 over four games is 2.2 / 5.2 = ``'42.3'``. Games outside the calendar are grouped under a null season
    and phase. Teams are joined after aggregation to keep the join small; rows with unknown teams are dropped.
    """
    means_df = zero_filled_means(box_scores_df, SEASON_STATS.key, AVERAGED_MEASURES)
    enriched_df = join_known(
        means_df, teams_df.select("team_id", "abbreviation"), "team_id"
    )
    return ratio_of_means(enriched_df, SHOTS).select(*SEASON_STATS.columns)


def stat_value(name: str) -> Column:
    """Return a season statistic as a numeric column. Percentages are strings and must be cast before ranking."""
    return (
        F.replace(name, F.lit(",")).try_cast("double") if name in SHOTS else F.col(name)
    )


def leaderboard(
    season_stats_df: DataFrame, seasons: Sequence[str], metric: str = "pts", k: int = 20
) -> DataFrame:
    """Return the top ``k`` rows by ``metric`` across all phases of ``seasons``, with no minimum game count."""
    filtered_df = season_stats_df.filter(F.col("season").isin(*seasons))
    return top_rows(filtered_df, k, [stat_value(metric).desc(), *SEASON_STATS.key])
