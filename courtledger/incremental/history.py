"""Player record history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.sequences import number_runs
from courtledger.operators.versions import latest_per_key
from courtledger.plans.league import League, Source
from courtledger.schemas import PLAYER_BASICS
from courtledger.sources.catalog import Database


def build_profile_history(records_df: DataFrame) -> DataFrame:
    """Collapse each player's consecutive identical snapshots into one version, valid until the next change.

    Responses with the same fetch time are deduplicated by keeping the highest ``response_id``. Reverting to
    earlier values creates a new version.
    """
    profile = F.struct(*PLAYER_BASICS.without("player_id").columns).alias("profile")
    snapshot_key = ["player_id", "fetched_at"]
    snapshots_df = latest_per_key(records_df, snapshot_key, ["response_id"]).select(
        *snapshot_key, profile
    )
    changes_df = number_runs(
        snapshots_df, ["player_id"], ["fetched_at"], "profile"
    ).filter("NOT profile <=> previous_value")
    # Each change sets valid_from for its own version and valid_to for the previous one.
    bounds_df = changes_df.selectExpr(
        "player_id",
        """stack(2,
            int(run_no), profile, fetched_at, NULL,
            int(run_no) - 1, NULL, NULL, fetched_at
        ) AS (version_no, profile, valid_from, valid_to)""",
    )
    versions_df = (
        bounds_df.filter("version_no > 0")
        .groupBy("player_id", "version_no")
        .agg(
            *(F.max(name).alias(name) for name in ("profile", "valid_from", "valid_to"))
        )
    )
    return versions_df.select(
        "player_id", "profile.*", "version_no", "valid_from", "valid_to"
    )


def player_profile_history(spark: SparkSession, source: Source) -> DataFrame:
    """Store and return every version of every player record, with its validity period."""
    history_df = build_profile_history(League.of(spark, source).player_records)
    return Database.scratch(spark).replace_table(history_df, "player_history")
