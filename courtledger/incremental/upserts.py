"""Upserts into game and box-score tables that keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.text import MISSING
from courtledger.operators.corrections import corrected_rows
from courtledger.plans.staging import stage
from courtledger.schemas import (
    BOX_SCORE_FILE,
    BOX_SCORE_KEY,
    LANDED_AT,
    LANDED_BOX_SCORES,
    LANDED_GAMES,
)
from courtledger.sources.commits import BY_GAME, KeyedTable


def get_latest_games_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table under ``store_path`` that holds the latest header for each game."""
    return KeyedTable(spark, store_path, LANDED_GAMES, partitioning=BY_GAME)


def get_latest_box_scores_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table under ``store_path`` that holds the latest box score for each player and game."""
    return KeyedTable(spark, store_path, LANDED_BOX_SCORES, partitioning=BY_GAME)


def upsert_batch(target: KeyedTable, batch_df: DataFrame) -> None:
    """Stage and upsert raw rows, keeping the latest ``landed_at``. Ties go to the greatest values in column order.

    Versions are totally ordered, so the upsert is idempotent and independent of batch order.
    """
    text_schema = target.table.without(LANDED_AT.name)
    target.merge(stage(batch_df, text_schema), [LANDED_AT.name, *text_schema.columns])


def apply_corrections(target: KeyedTable, corrections_df: DataFrame) -> None:
    """Delete stored box scores that match a correction rule. A null ``bad_value`` matches a missing value."""
    candidates_df = target.lookup(corrections_df.select(*BOX_SCORE_KEY))
    rules_df = corrections_df.fillna(MISSING, "bad_value")
    target.delete(
        corrected_rows(candidates_df, rules_df, BOX_SCORE_KEY, BOX_SCORE_FILE.columns)
    )
