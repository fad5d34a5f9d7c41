"""Steps that transform raw box-score lines into season averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.text import MISSING
from courtledger.operators import aggregates, checks
from courtledger.operators.cleaning import nullify_when
from courtledger.operators.corrections import apply_corrections
from courtledger.operators.joins import (
    broadcast_if_small,
    anti_join,
    lookup_join,
    find_orphan_keys,
)
from courtledger.operators.ranking import preview
from courtledger.plans.box_scores import COLUMNS, published_ratio
from courtledger.plans.league import League, Source
from courtledger.plans.seasons import AVERAGED_MEASURES, leaderboard
from courtledger.plans.tables import normalize_box_scores
from courtledger.schemas import (
    BOX_SCORE_FILE,
    BOX_SCORE_KEY,
    MEASURES,
    PHASE,
    SEASON_STATS,
    SHOTS,
)
from courtledger.sources.workspace import materialize


def incomplete_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw lines with a null in a required column."""
    return checks.null_violations(
        League.of(spark, source).feed(BOX_SCORE_FILE), BOX_SCORE_FILE.required
    )


def overlong_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw lines that staging rejects because a value exceeds its column's maximum length."""
    return checks.width_violations(
        League.of(spark, source).feed(BOX_SCORE_FILE), BOX_SCORE_FILE.widths
    )


def lines_with_invalid_shot_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw lines with more shots made than attempted, whether or not cleaning keeps them."""
    return checks.bound_violations(
        League.of(spark, source).feed(BOX_SCORE_FILE), SHOTS.values()
    )


def projected_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Project the staged lines to the 24 box-score columns, preserving duplicates."""
    return League.of(spark, source).staged_box_scores.select(*COLUMNS)


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the projected lines after normalizing their percentages to three decimal places."""
    ratios = {name: published_ratio(F.col(name)) for name in SHOTS}
    return projected_lines(spark, source).withColumns(ratios).distinct()


def lines_with_dnp_measures_nulled(spark: SparkSession, source: Source) -> DataFrame:
    """Return the projected lines with all measures set to null for players who did not play (DNP)."""
    return nullify_when(
        projected_lines(spark, source), F.col("mins") == MISSING, MEASURES
    )


def conflicting_box_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player-game keys with multiple versions, before corrections are applied."""
    return aggregates.duplicate_keys(normalize_box_scores(spark, source), BOX_SCORE_KEY)


def conflicting_box_score_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the player-game keys with multiple versions, before corrections are applied."""
    return aggregates.count_duplicate_keys(
        normalize_box_scores(spark, source), BOX_SCORE_KEY
    )


def versions_after_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the box-score versions that remain after applying the correction rules."""
    corrections = League.of(spark, source).corrections
    return apply_corrections(
        normalize_box_scores(spark, source), corrections, BOX_SCORE_KEY, COLUMNS
    )


def unknown_player_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player ids in staged lines that are missing from the player table."""
    league = League.of(spark, source)
    return find_orphan_keys(league.staged_box_scores, league.players, ["player_id"])


def lines_of_known_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return the projected lines, excluding those with an unknown player id."""
    unknown_ids = broadcast_if_small(materialize(unknown_player_ids(spark, source)))
    return anti_join(projected_lines(spark, source), unknown_ids, ["player_id"])


def lines_with_abbreviation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged line's ids and team abbreviation, joined to the abbreviation in the team table."""
    league = League.of(spark, source)
    lines = league.staged_box_scores.select(
        "game_id", "team_id", "player_id", "team_abbreviation"
    )
    return lookup_join(
        lines, league.teams.select("team_id", "abbreviation"), ["team_id"]
    )


def lines_with_phase(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged line's ids with its game's date and phase, which are null for unpublished games."""
    league = League.of(spark, source)
    lines = league.staged_box_scores.select("game_id", "team_id", "player_id")
    return lookup_join(
        lines, league.games.select("game_id", "game_date_est", *PHASE), ["game_id"]
    )


def box_score_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first ten cleaned box scores in key order."""
    return preview(League.of(spark, source).box_scores, 10, BOX_SCORE_KEY)


def season_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rounded means of the 16 measures per player, team, season and phase."""
    return aggregates.zero_filled_means(
        League.of(spark, source).game_log, SEASON_STATS.key, AVERAGED_MEASURES
    )


def season_shooting(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rounded means of shots made and attempted, and the percentages derived from those means."""
    shot_columns = [name for pair in SHOTS.values() for name in pair]
    return aggregates.ratio_of_means(
        season_means(spark, source).select(*SEASON_STATS.key, *shot_columns), SHOTS
    )


def shooting_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 field-goal percentages for 2020 and 2021. Invalid shot counts surface at the top."""
    return leaderboard(
        League.of(spark, source).season_stats, ["2020", "2021"], "fg_pct"
    )
