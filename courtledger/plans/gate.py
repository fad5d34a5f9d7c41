"""Strict refresh: a data quality gate that publishes all or nothing instead of quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.operators.corrections import CORRECTED
from courtledger.operators.joins import flag_key_exists, join_known
from courtledger.plans.box_scores import with_team_id
from courtledger.plans.build import refresh
from courtledger.plans.games import flag_known_teams, label_headers, typing_reason
from courtledger.plans.league import League, Source
from courtledger.plans.staging import staging_rejection_reason
from courtledger.schemas import Field, Table
from courtledger.session import run_concurrently
from courtledger.sources.catalog import Database
from courtledger.sources.landed import inline_table

CHECK_REPORT = Table(
    "check_report",
    (Field("check_name"), Field("violations", "bigint"), Field("published", "boolean")),
)


def count_strict_violations(league: League) -> dict[str, int]:
    """Count violations of each of the nine constraints that a regular refresh would tolerate."""
    raw_games = league.raw(schemas.LANDED_GAMES)
    raw_box_scores = league.raw(schemas.LANDED_BOX_SCORES)
    passes_staging = staging_rejection_reason(raw_games, schemas.GAME_FILE).isNull()
    games = label_headers(league.staged_games, league.calendar).distinct()
    count_dfs = [
        _count_box_score_violations(league, games.select("game_id").distinct()),
        raw_box_scores.agg(
            F.count(
                staging_rejection_reason(raw_box_scores, schemas.BOX_SCORE_FILE)
            ).alias("box_width")
        ),
        raw_games.agg(
            F.count_if(~passes_staging).alias("game_width"),
            F.count_if(passes_staging & typing_reason().isNotNull()).alias(
                "game_types"
            ),
        ),
        _count_key_and_flag_violations(
            flag_known_teams(games, league.teams),
            ["game_id"],
            "game_key",
            game_home_team="home_team_id_known",
            game_visitor_team="visitor_team_id_known",
        ),
    ]
    rows = run_concurrently(raw_games.sparkSession, *(df.first for df in count_dfs))
    return {
        check: violations for row in rows for check, violations in row.asDict().items()
    }


def strict_refresh(league: League, database: Database) -> DataFrame:
    """Publish the six tables only if all constraints hold. Always write the report to the quarantine database."""
    violations = count_strict_violations(league)
    passed = not any(violations.values())
    if passed:
        refresh(league, database)
    report = inline_table(
        database.spark, [(*entry, passed) for entry in violations.items()], CHECK_REPORT
    )
    return database.quarantine.replace_table(report, CHECK_REPORT.name)


def strict_publish_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Run a strict refresh in a scratch database and return the violation counts and publish status."""
    return strict_refresh(League.of(spark, source), Database.scratch(spark))


def _count_box_score_violations(league: League, game_ids: DataFrame) -> DataFrame:
    retained_df = with_team_id(league.box_score_versions.filter(~F.col(CORRECTED)))
    candidates = join_known(
        retained_df, league.players.select("player_id"), "player_id"
    )
    candidates = flag_key_exists(candidates, game_ids, ["game_id"], "game_known")
    candidates = flag_key_exists(candidates, league.teams, ["team_id"], "team_known")
    return _count_key_and_flag_violations(
        candidates,
        schemas.BOX_SCORE_KEY,
        "box_key",
        box_game="game_known",
        box_team="team_known",
    )


def _count_key_and_flag_violations(
    df: DataFrame, key_cols: list[str], key_check_name: str, **flag_cols: str
) -> DataFrame:
    """Return one row with the duplicate key count as ``key_check_name`` and the count of false flags per check."""
    counts_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("rows"),
        *(F.count_if(~F.col(flag)).alias(check) for check, flag in flag_cols.items()),
    )
    return counts_df.agg(
        F.count_if(F.col("rows") > 1).alias(key_check_name),
        *(F.zeroifnull(F.sum(check)).alias(check) for check in flag_cols),
    )
