"""Consistency checks on the clean tables. These checks only report issues and never remove rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure, number_or_zero
from courtledger.operators.checks import bound_violations, exceeds_bounds
from courtledger.operators.joins import lookup_join
from courtledger.operators.layout import with_columns_once
from courtledger.plans.box_scores import filter_played
from courtledger.plans.games import explode_sides
from courtledger.plans.league import League, Source
from courtledger.schemas import BOX_SCORE_KEY, SHOTS

# Percentages are reported to three decimal places, so allow for a rounding error of 0.0005.
TOLERANCE = 0.00051
_CHECKED_COLUMNS = (
    "pts",
    "reb",
    "oreb",
    "dreb",
    *SHOTS,
    *(name for pair in SHOTS.values() for name in pair),
)


def with_arithmetic_errors(box_scores: DataFrame) -> DataFrame:
    """Add ``wrong_sums``: the reported and expected value of each derived column that does not match its inputs.

    A percentage is only checked if it is non-null and shots were attempted.
    """
    parsed = box_scores.withColumn(
        "_numbers", F.transform(F.array(*_CHECKED_COLUMNS), number_or_zero)
    )
    stats = {
        name: F.get("_numbers", index) for index, name in enumerate(_CHECKED_COLUMNS)
    }
    expected = {
        "pts": 2 * stats["fgm"] + stats["fg3m"] + stats["ftm"],
        "reb": stats["oreb"] + stats["dreb"],
    }
    for name, (made, attempted) in SHOTS.items():
        expected[name] = F.when(
            F.isnotnull(name) & (stats[attempted] > 0),
            F.try_divide(stats[made], stats[attempted]),
        )
    checks = (
        F.struct(
            F.lit(name).alias("check_name"),
            stats[name].alias("stated"),
            expected_value.alias("expected"),
        )
        for name, expected_value in expected.items()
    )
    failed_checks = F.filter(
        F.array(*checks),
        lambda check: F.abs(check["stated"] - check["expected"]) > TOLERANCE,
    )
    return with_columns_once(parsed, wrong_sums=failed_checks).drop("_numbers")


def with_error_count(box_scores: DataFrame) -> DataFrame:
    """Add ``faults``: the number of arithmetic errors in a row, plus one if shots made exceed shots attempted."""
    bounds_error = exceeds_bounds(SHOTS.values()).eqNullSafe(True).cast("int")
    return (
        with_arithmetic_errors(box_scores)
        .withColumn("faults", F.array_size("wrong_sums") + bounds_error)
        .drop("wrong_sums")
    )


def find_arithmetic_errors(box_scores: DataFrame) -> DataFrame:
    """Return one row per box score and failed arithmetic check, excluding players who did not play."""
    return with_arithmetic_errors(filter_played(box_scores)).select(
        *BOX_SCORE_KEY, F.inline("wrong_sums")
    )


def box_score_arithmetic(spark: SparkSession, source: Source) -> DataFrame:
    """Report clean box scores whose points, rebounds or percentages do not match the underlying counts."""
    return find_arithmetic_errors(League.of(spark, source).box_scores)


def made_exceeds_attempted(spark: SparkSession, source: Source) -> DataFrame:
    """Report clean box scores with more field goals, three-pointers or free throws made than attempted."""
    return bound_violations(League.of(spark, source).box_scores, SHOTS.values())


def reconcile_scores(games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return one row per game and team with the header score, summed player points and reconciliation status."""
    team_game_key = ["game_id", "team_id"]
    totals = box_scores.groupBy(*team_game_key).agg(
        F.count("*").alias("players"), F.sum(measure("pts")).alias("box_pts")
    )
    team_games = explode_sides(games).select(
        "game_id", "side", "team_id", F.col("score").alias("header_pts")
    )
    header_pts = F.col("header_pts")
    box_pts = F.col("box_pts")
    status = (
        F.when(header_pts.isNull(), "no_score")
        .when(box_pts.isNull(), "no_box_scores")
        .when(box_pts == header_pts, "match")
        .when(box_pts < header_pts, "box_low")
        .otherwise("box_high")
    )
    return team_games.join(totals, team_game_key, "left").select(
        *team_games.columns,
        F.zeroifnull("players").alias("players"),
        box_pts,
        status.alias("verdict"),
    )


def score_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each team's final score with the sum of its players' points."""
    league = League.of(spark, source)
    return reconcile_scores(league.games, league.box_scores)


def find_header_inconsistencies(games: DataFrame, staged_games: DataFrame) -> DataFrame:
    """Check game headers for internal and calendar consistency, returning one row per clean game and failed check."""
    ids_mismatch = (F.col("team_id_home") != F.col("home_team_id")) | (
        F.col("team_id_away") != F.col("visitor_team_id")
    )
    staged_summary = staged_games.groupBy("game_id").agg(
        F.bool_or(ids_mismatch).alias("crossed_ids"),
        F.min("season").alias("lowest_label"),
        F.max("season").alias("highest_label"),
    )
    home_pts = F.col("pts_home")
    away_pts = F.col("pts_away")
    season = F.col("season")
    checks = {
        "winner_flag": F.col("home_team_wins")
        != (home_pts > away_pts).cast("int").cast("string"),
        "tie": home_pts == away_pts,
        "one_score": home_pts.isNull() != away_pts.isNull(),
        "same_team": F.col("home_team_id") == F.col("visitor_team_id"),
        "side_ids": F.col("crossed_ids"),
        "season_label": (F.col("lowest_label") != season)
        | (F.col("highest_label") != season),
    }
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    joined = lookup_join(games, staged_summary, ["game_id"])
    return joined.select(
        "game_id", failed_check.alias("problem"), "game_date_est"
    ).dropna(subset="problem")


def game_header_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Report published games with inconsistent headers.

    Detects incorrect winner flags, ties, a score for only one team, identical home and away teams,
    mismatched team ids and season labels that differ from the calendar.
    """
    league = League.of(spark, source)
    return find_header_inconsistencies(league.games, league.staged_games)
