"""Tools for maintaining the correction list: inspect conflicts, evaluate existing rules and propose new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.audits.consistency import with_error_count
from courtledger.functions.numbers import measure, text_to_int
from courtledger.operators.aggregates import count_by_key, duplicate_keys
from courtledger.operators.corrections import CORRECTED, rule_column_index
from courtledger.operators.joins import keep_keys, lookup_join
from courtledger.operators.versions import latest_per_key
from courtledger.plans.box_scores import (
    COLUMNS,
    VERSION,
    flag_corrected_versions,
    pack_versions,
    unpack_versions,
)
from courtledger.plans.league import League, Source
from courtledger.schemas import BOX_SCORE_KEY, CORRECTIONS, LANDED_BOX_SCORES
from courtledger.sources.workspace import materialize

_VALUE_COLUMNS = [name for name in COLUMNS if name not in BOX_SCORE_KEY]
# A proposed rule uses the first of these columns in which the rejected and retained versions differ.
_RULE_COLUMN_PRIORITY = list(dict.fromkeys(["fga", "blk", "dreb", *_VALUE_COLUMNS]))
# Criteria for ranking conflicting versions, in priority order. Higher values are better.
_RANKING_CRITERIA = (
    "plays_in_game",
    "adds_up",
    "fits_final_score",
    "landed_later",
    "delivered_more_often",
)


def find_conflicting_values(packed: DataFrame) -> DataFrame:
    """Return the values of every column that differs between versions of the same key."""
    duplicates = keep_keys(packed, duplicate_keys(packed, BOX_SCORE_KEY), BOX_SCORE_KEY)
    versions = materialize(duplicates.distinct())
    conflicts = lookup_join(
        versions, duplicate_keys(versions, BOX_SCORE_KEY), BOX_SCORE_KEY
    ).dropna(subset="dup")
    unpivoted = unpack_versions(conflicts).unpivot(
        [*BOX_SCORE_KEY, "dup"], _VALUE_COLUMNS, "column_name", "field_value"
    )
    return (
        count_by_key(unpivoted, unpivoted.columns, "versions")
        .filter(F.col("versions") < F.col("dup"))
        .drop("dup")
    )


def conflicting_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Report the columns and values that differ between versions of a box score, before corrections are applied."""
    return find_conflicting_values(League.of(spark, source).packed_box_scores)


def evaluate_correction_rules(packed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``outcome`` and the total, matched and remaining row counts for its key."""
    candidates = keep_keys(packed, corrections, BOX_SCORE_KEY)
    versions = unpack_versions(
        materialize(flag_corrected_versions(candidates, corrections))
    )
    key_counts = versions.groupBy(*BOX_SCORE_KEY).agg(
        F.count("*").alias("key_rows"), F.count_if(~F.col(CORRECTED)).alias("rows_left")
    )
    exploded = versions.select(
        *BOX_SCORE_KEY, F.posexplode(F.array(*COLUMNS)).alias("position", "bad_value")
    )
    value_counts = count_by_key(exploded, exploded.columns, "matched_rows")

    rules = count_by_key(corrections, CORRECTIONS.columns, "copies").withColumn(
        "position", rule_column_index(COLUMNS)
    )
    count_cols = ["key_rows", "matched_rows", "rows_left"]
    rule_stats = lookup_join(
        lookup_join(rules, key_counts, BOX_SCORE_KEY), value_counts, exploded.columns
    ).fillna(0, count_cols)
    outcome = (
        F.when(F.col("matched_rows") == 0, "no_match")
        .when(F.col("rows_left") == 0, "emptied")
        .when(F.col("rows_left") == 1, "resolved")
        .otherwise("unresolved")
    )
    return rule_stats.select(
        *CORRECTIONS.columns, "copies", *count_cols, outcome.alias("outcome")
    )


def correction_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Report which correction rules resolve a conflict, match nothing or delete a box score entirely."""
    league = League.of(spark, source)
    return evaluate_correction_rules(league.packed_box_scores, league.corrections)


def generate_correction_rules(
    raw_box_scores: DataFrame, staged_games: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Generate rules that deduplicate box scores with unresolved conflicts to a single version.

    The top version by ``_RANKING_CRITERIA`` is retained. Every other version gets a rule in the correction
    list's schema, plus the ``kept_value`` and the deciding criterion as ``evidence`` (``'none'`` for a tie,
    which should be reviewed manually). Versions that match the retained one in every column get no rule.
    """
    versions = (
        pack_versions(raw_box_scores, "landed_at")
        .groupBy(*BOX_SCORE_KEY, VERSION)
        .agg(
            F.min("landed_at").alias("landed_later"),
            F.count("*").alias("delivered_more_often"),
        )
    )
    remaining = materialize(
        flag_corrected_versions(versions, corrections)
        .filter(~F.col(CORRECTED))
        .drop(CORRECTED)
    )
    conflict_keys = duplicate_keys(remaining, BOX_SCORE_KEY)
    affected_game_rows = lookup_join(
        keep_keys(remaining, conflict_keys, ["game_id"]), conflict_keys, BOX_SCORE_KEY
    )
    scored = materialize(
        _score_versions(unpack_versions(materialize(affected_game_rows)), staged_games)
    )

    best_versions = latest_per_key(scored, BOX_SCORE_KEY, ["merit"]).toDF(
        *BOX_SCORE_KEY, "kept_merit", "kept_cells"
    )
    diff_mask = F.zip_with(
        "cells", "kept_cells", lambda value, best_value: ~value.eqNullSafe(best_value)
    )
    first_diff_index = F.array_position(diff_mask, True).cast("int") - 1
    deciding_criterion = F.coalesce(
        *(
            F.when(F.col(f"merit.{name}") != F.col(f"kept_merit.{name}"), name)
            for name in _RANKING_CRITERIA
        ),
        F.lit("none"),
    )
    rules = (
        lookup_join(scored, best_versions, BOX_SCORE_KEY)
        .withColumn("position", first_diff_index)
        .filter("position >= 0")
    )
    return rules.groupBy(
        "player_id",
        "game_id",
        F.upper(F.get(F.lit(_RULE_COLUMN_PRIORITY), "position")).alias("column_name"),
        F.get("cells", "position").alias("bad_value"),
        F.get("kept_cells", "position").alias("kept_value"),
    ).agg(
        F.max(F.struct("merit", deciding_criterion.alias("name")))["name"].alias(
            "evidence"
        )
    )


def propose_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Propose new rules for conflicts that the correction list does not yet resolve."""
    league = League.of(spark, source)
    return generate_correction_rules(
        league.raw(LANDED_BOX_SCORES), league.staged_games, league.corrections
    )


def _score_versions(versions: DataFrame, staged_games: DataFrame) -> DataFrame:
    """Return the key, ranking struct (``merit``) and values (``cells``) of conflicting versions (non-null ``dup``).

    A version can only be validated against the final score if no teammate has a conflict in the same game.
    """
    team_game_key = ["game_id", "team_id"]
    has_conflict = F.isnotnull("dup")
    conflict_player_id = F.when(has_conflict, F.col("player_id"))
    team_summary = versions.groupBy(*team_game_key).agg(
        F.sum(F.when(~has_conflict, measure("pts")).otherwise(0)).alias(
            "undisputed_pts"
        ),
        (F.min(conflict_player_id) == F.max(conflict_player_id)).alias("only_dispute"),
    )
    enriched = lookup_join(
        with_error_count(versions.filter(has_conflict)), team_summary, team_game_key
    )
    enriched = lookup_join(enriched, _get_final_scores(staged_games), team_game_key)
    matches_final_score = F.col("only_dispute") & (
        F.col("undisputed_pts") + measure("pts") == F.col("final_score")
    )
    ranking_key = F.struct(
        F.isnotnull("in_header").alias("plays_in_game"),
        (-F.col("faults")).alias("adds_up"),
        matches_final_score.eqNullSafe(True).alias("fits_final_score"),
        "landed_later",
        "delivered_more_often",
    )
    return enriched.select(
        *BOX_SCORE_KEY,
        ranking_key.alias("merit"),
        F.array(*_RULE_COLUMN_PRIORITY).alias("cells"),
    )


def _get_final_scores(staged_games: DataFrame) -> DataFrame:
    """Return one row per game and team in the staged headers, with the latest non-null score if there is one."""
    stack_expr = "stack(2, home_team_id, pts_home, visitor_team_id, pts_away) AS (team_id, score)"
    scores = staged_games.selectExpr("game_id", "landed_at", stack_expr).withColumn(
        "score", text_to_int(F.col("score"))
    )
    latest = F.max(F.struct(F.isnotnull("score"), "landed_at", "score"))
    return scores.groupBy("game_id", "team_id").agg(
        latest["score"].alias("final_score"), F.lit(True).alias("in_header")
    )
