"""Streaming season averages, where a revised box score supersedes its earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measures
from courtledger.functions.text import MISSING
from courtledger.operators.cleaning import nullify_when
from courtledger.operators.joins import ForeignKeyCheck, keep_keys
from courtledger.operators.sieves import KeyPrefilter, lookup_labels
from courtledger.plans.staging import stage
from courtledger.schemas import (
    BOX_SCORE_FILE,
    BOX_SCORE_KEY,
    LANDED_AT,
    PHASE,
    SEASON_STATS,
    Field,
    Table,
    text,
    typed_fields,
)
from courtledger.sources.commits import BY_PHASE, KeyedTable
from courtledger.sources.workspace import materialize
from courtledger.streaming.runtime import StreamJob

LIVE_MEASURES = ("pts", "fga", "ast")
# The current version of a box score is the one that sorts highest by these columns.
VERSION_ORDER = ("landed_at", *LIVE_MEASURES, "team_id")

CURRENT_VERSIONS = Table(
    "counting_versions",
    (
        *text("game_id player_id season season_type team_id"),
        *typed_fields("pts fga ast", "double"),
        LANDED_AT,
    ),
    key=(*BOX_SCORE_KEY, *PHASE),
)
LIVE_AVERAGES = Table(
    "averages",
    (
        *text("player_id season season_type team_id"),
        Field("games", "bigint"),
        *typed_fields("pts fga ast", "double"),
    ),
    key=SEASON_STATS.key,
)


class SeasonAverages(StreamJob):
    """Upserts the latest version of each box score and recomputes averages for the affected players and phases.

    Unlike applying deltas, recomputing is idempotent and cannot drift. ``games`` is the static
    game table; box scores for unknown games are ignored.
    """

    def __init__(self, spark: SparkSession, store: str, games: DataFrame):
        super().__init__(spark, store)
        self.phases = games.select("game_id", *PHASE)
        self.versions = KeyedTable(
            spark, store, CURRENT_VERSIONS, partitioning=BY_PHASE
        )
        self.averages = KeyedTable(spark, store, LIVE_AVERAGES, partitioning=BY_PHASE)

    def prepare(self, box_scores: DataFrame) -> DataFrame:
        staged_df = nullify_when(
            stage(box_scores, BOX_SCORE_FILE), F.col("mins") == MISSING, LIVE_MEASURES
        )
        return staged_df.select(
            *BOX_SCORE_KEY, "team_id", "landed_at", *measures(LIVE_MEASURES)
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = ForeignKeyCheck.of(batch_df, self.phases, "game_id").flag(batch_df)
        matched_df = flagged_df.filter("game_id_known").drop("game_id_known")
        updates = materialize(
            lookup_labels(matched_df, self.phases, ["game_id"]), "zstd"
        )
        self.versions.merge(updates, VERSION_ORDER)
        # A revision can change a box score's team, so recompute all of the player's teams.
        affected_keys = materialize(updates.select("player_id", *PHASE).distinct())
        current_versions = KeyPrefilter.of(affected_keys, affected_keys.columns).caught(
            self.versions.around(affected_keys)
        )
        averages = current_versions.groupBy(*LIVE_AVERAGES.key).agg(
            F.count("*").alias("games"),
            *(F.avg(name).alias(name) for name in LIVE_MEASURES),
        )
        self.averages.replace(
            affected_keys, keep_keys(averages, affected_keys, affected_keys.columns)
        )

    def result(self) -> DataFrame:
        return self.averages.read()
