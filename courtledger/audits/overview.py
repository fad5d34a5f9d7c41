"""Overview report for a published database: previews, key audits, invalid box scores and the leaderboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.operators.aggregates import count_duplicate_keys
from courtledger.operators.checks import bound_violations
from courtledger.operators.joins import union_all
from courtledger.operators.ranking import PLACE, preview, top_key_counts
from courtledger.plans.build import refresh
from courtledger.plans.league import League, Source
from courtledger.plans.published import PublishedLeague
from courtledger.plans.seasons import leaderboard
from courtledger.plans.tables import PREVIEWED_SEASON, RANKED_SEASONS
from courtledger.schemas import BOX_SCORE_KEY, PHASE, SHOTS
from courtledger.sources.catalog import Database

_IDENTIFIER_COLUMNS = ("game_id", "player_id", "team_id", *PHASE, PLACE)


def build_overview(
    league: League,
    preview_season: str = PREVIEWED_SEASON,
    ranked_seasons: Sequence[str] = RANKED_SEASONS,
) -> DataFrame:
    """Return one row per ``section`` and item, with the item's identifiers and its main metric as ``figure``."""
    sections = {
        "season_games": (
            preview(league.games_of([preview_season]), 10, ["game_id"]),
            F.col("pts_home"),
        ),
        "box_scores": (preview(league.box_scores, 10, BOX_SCORE_KEY), measure("pts")),
        "impossible": (
            bound_violations(league.box_scores, SHOTS.values()),
            measure("pts"),
        ),
        "repeated_games": (
            top_key_counts(league.games, ["game_id"], 5).drop(PLACE),
            F.col("dup"),
        ),
        "duplicate_keys": (
            count_duplicate_keys(league.box_scores, BOX_SCORE_KEY),
            F.col("duplicate_keys"),
        ),
        "leaderboard": (
            leaderboard(league.season_stats_of(ranked_seasons), ranked_seasons),
            F.col("pts"),
        ),
    }
    overview_df = union_all(
        section_df.select(
            F.lit(section).alias("section"),
            *(name for name in _IDENTIFIER_COLUMNS if name in section_df.columns),
            metric.cast("double").alias("figure"),
        )
        for section, (section_df, metric) in sections.items()
    )
    return overview_df.select("section", *_IDENTIFIER_COLUMNS, "figure")


def stored_tables_report(
    spark: SparkSession,
    source: Source,
    season: str = PREVIEWED_SEASON,
    seasons: Sequence[str] = RANKED_SEASONS,
) -> DataFrame:
    """Report previews, key audits and the leaderboard from stored tables only. Raw feeds are published first."""
    league = League.of(spark, source)
    if not isinstance(league, PublishedLeague):
        database = Database.scratch(spark)
        refresh(league, database)
        league = PublishedLeague(database)
    return build_overview(league, season, seasons)
