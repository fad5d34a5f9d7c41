"""Audits of the rows rejected during box score cleaning and their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.checks import exceeds_bounds
from courtledger.operators.cleaning import REASON
from courtledger.operators.corrections import CORRECTED
from courtledger.operators.joins import anti_join, flag_key_exists, union_all
from courtledger.plans.league import League, Source
from courtledger.plans.staging import staging_rejection_reason
from courtledger.schemas import (
    BOX_SCORE_FILE,
    BOX_SCORE_KEY,
    LANDED_BOX_SCORES,
    PLAYER_IDS,
    SHOTS,
)


def compute_cleaning_funnel(raw_df: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Return a one-row summary of box score counts per stage, duplicate keys and rows rejected by each rule."""
    reason = F.col(REASON)
    staging_counts = raw_df.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(staging_rejection_reason(raw_df, BOX_SCORE_FILE).isNull()).alias(
            "staged_rows"
        ),
    )
    conditions = {
        "normalized_rows": F.lit(True),
        "corrected_rows": reason == "corrected",
        "orphan_rows": reason == "unknown_player",
        "conflict_rows": reason == "duplicate_key",
        "unreferenced_rows": reason.isin("unknown_game", "unknown_team"),
        "published_rows": reason.isNull(),
        "impossible_rows": reason.isNull() & exceeds_bounds(SHOTS.values()),
    }
    key_counts = flagged_df.groupBy(*BOX_SCORE_KEY).agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    version_count = F.col("normalized_rows")
    normalized_total, *outcome_totals = (F.sum(name).alias(name) for name in conditions)
    cleaning_counts = key_counts.agg(
        normalized_total,
        F.count_if(version_count > 1).alias("duplicate_keys_before"),
        F.count_if(version_count - F.col("corrected_rows") > 1).alias(
            "duplicate_keys_after"
        ),
        *outcome_totals,
    )
    all_counts = union_all([staging_counts, cleaning_counts])
    return all_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in all_counts.columns)
    )


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return row counts for a full cleaning run, from raw rows to published box scores."""
    league = League.of(spark, source)
    return compute_cleaning_funnel(
        league.raw(LANDED_BOX_SCORES), league.judged_box_scores
    )


def duplicate_box_score_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate (player, game) keys with their version counts before and after corrections."""
    return (
        League.of(spark, source)
        .box_score_versions.groupBy("player_id", "game_id")
        .agg(
            F.count("*").alias("dup"), F.count_if(~F.col(CORRECTED)).alias("dup_after")
        )
        .filter(F.col("dup") > 1)
    )


def orphan_players(spark: SparkSession, source: Source) -> DataFrame:
    """Count box scores and games dropped per player missing from ``players``, and flag those in the player id list."""
    league = League.of(spark, source)
    orphans = anti_join(
        league.box_score_versions.filter(~F.col(CORRECTED)),
        league.players,
        ["player_id"],
    )
    orphan_counts = orphans.groupBy("player_id").agg(
        F.count("*").alias("box_scores"), F.count_distinct("game_id").alias("games")
    )
    return flag_key_exists(
        orphan_counts, league.raw(PLAYER_IDS).distinct(), ["player_id"], "listed"
    )
