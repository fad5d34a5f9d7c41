"""Wide, typed analysis table: box scores enriched with game, opponent and point-in-time player profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.dates import text_to_date
from courtledger.functions.numbers import height_inches, parse_leading_number
from courtledger.functions.text import MISSING, pack, unpack
from courtledger.incremental.history import build_profile_history
from courtledger.operators.joins import broadcast_if_small, equi_join, lookup_join
from courtledger.operators.layout import with_columns_once
from courtledger.plans.league import League, Source
from courtledger.schemas import (
    BOX_SCORE_KEY,
    MEASURES,
    SHOTS,
    Field,
    Table,
    text,
    typed_fields,
)
from courtledger.sources.catalog import Database
from courtledger.sources.landed import conform_to_schema
from courtledger.sources.workspace import materialize

_COUNTS = [name for name in MEASURES if name not in SHOTS]
ANALYSIS_TABLE = Table(
    "box_score_analysis",
    (
        *text("game_id player_id team_id abbreviation"),
        Field("game_date_est", "date"),
        *text("season season_type opponent_id"),
        Field("at_home", "boolean"),
        *text("start_position position"),
        Field("height_inches", "int"),
        Field("weight", "double"),
        Field("age_days", "int"),
        *typed_fields(" ".join(_COUNTS), "double"),
    ),
    key=BOX_SCORE_KEY,
    partitioned_by="season",
)


def build_analysis_rows(
    game_log: DataFrame, teams: DataFrame, profile_history: DataFrame
) -> DataFrame:
    """Return one row per box score, whether or not the player played. Unparseable values become null, not 0.

    Uses the version in ``profile_history`` valid at the start of the game date, or the first version for games that
    predate it. ``opponent_id`` and ``at_home`` are null unless the player's team matches exactly one of the game's
    two teams.
    """
    game_day_start = F.col("game_date_est").cast("timestamp_ntz")
    version_started = (F.col("version_no") == 1) | (
        F.col("valid_from") <= game_day_start
    )
    valid_on_game_day = version_started & ~(
        F.col("valid_to") <= game_day_start
    ).eqNullSafe(True)
    profiles = profile_history.select(
        "player_id",
        "version_no",
        "valid_from",
        "valid_to",
        F.nullif(F.col("position"), F.lit(MISSING)).alias("position"),
        height_inches(F.col("height")).alias("height_inches"),
        parse_leading_number(F.col("weight")).alias("weight"),
        text_to_date(F.col("birthdate")).alias("born"),
    )
    is_home, is_away = (
        F.col("team_id") == F.col(column)
        for column in ("home_team_id", "visitor_team_id")
    )
    opponent = F.when(is_home, F.col("visitor_team_id")).otherwise(
        F.col("home_team_id")
    )
    derived_columns = {
        "opponent_id": F.when(is_home != is_away, opponent),
        "at_home": F.when(is_home != is_away, is_home),
        "age_days": F.datediff("game_date_est", "born"),
        **{
            name: parse_leading_number(F.get("cells", index))
            for index, name in enumerate(_COUNTS)
        },
    }
    # Pack the measures into one string for the shuffle by player, and use a shuffle hash join to avoid sorting them.
    packed = with_columns_once(game_log, counts=pack(*_COUNTS)).drop(*MEASURES)
    with_profiles = equi_join(
        packed,
        materialize(profiles).hint("shuffle_hash"),
        ["player_id"],
        "left",
        valid_on_game_day,
    )
    with_teams = lookup_join(
        with_profiles,
        broadcast_if_small(materialize(teams.select("team_id", "abbreviation"))),
        ["team_id"],
    )
    return conform_to_schema(
        with_columns_once(with_teams, cells=unpack(F.col("counts"))).withColumns(
            derived_columns
        ),
        ANALYSIS_TABLE,
    )


def export_analysis_table(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Publish the box score analysis table, overwriting any previous version, and return the stored table."""
    league = League.of(spark, source)
    analysis_df = build_analysis_rows(
        league.game_log, league.teams, build_profile_history(league.player_records)
    )
    target_db = database or Database.scratch(spark)
    return target_db.replace_table(
        analysis_df, ANALYSIS_TABLE.name, ANALYSIS_TABLE.partitioned_by
    )
