"""Reports on raw value parsing. Most list each distinct string, its count and its parsed value (``reading``)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import numbers
from courtledger.functions.dates import text_to_date
from courtledger.functions.text import scrub_apostrophes
from courtledger.operators.aggregates import value_counts
from courtledger.plans.box_scores import published_ratio
from courtledger.plans.games import SCORES
from courtledger.plans.league import League, Source
from courtledger.plans.seasons import AVERAGED_MEASURES
from courtledger.schemas import BOX_SCORE_FILE, GAME_FILE, SHOTS, Table


def cleaned_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return box score names and comments in their stored form, without apostrophes."""
    columns = ["team_city", "player_name", "nickname", "comment_text"]
    return _parse_distinct_values(
        spark, source, BOX_SCORE_FILE, columns, scrub_apostrophes
    )


def parsed_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw game date. Invalid dates become null."""
    return _parse_distinct_values(
        spark, source, GAME_FILE, ["game_date_est"], text_to_date
    )


def parsed_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw final score and round it to an integer. Invalid scores become null."""
    return _parse_distinct_values(spark, source, GAME_FILE, SCORES, numbers.text_to_int)


def parsed_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the numeric prefix of each box score measure, preserving nulls."""
    return _parse_distinct_values(
        spark, source, BOX_SCORE_FILE, AVERAGED_MEASURES, numbers.numeric_prefix
    )


def parsed_average_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Parse minutes and plus-minus, the measures most often missing, into the values used for averaging."""
    return _parse_distinct_values(
        spark, source, BOX_SCORE_FILE, ["mins", "plus_minus"], numbers.number_or_zero
    )


def parsed_shot_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse shots made and attempted into the integers used to compare them."""
    columns = [name for pair in SHOTS.values() for name in pair]
    return _parse_distinct_values(
        spark, source, BOX_SCORE_FILE, columns, numbers.integer_prefix
    )


def formatted_header_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Format game header shooting ratios to three decimal places, preserving nulls."""
    columns = [f"{name}_{side}" for name in SHOTS for side in ("home", "away")]
    return _parse_distinct_values(spark, source, GAME_FILE, columns, published_ratio)


def formatted_box_score_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Format box score shooting ratios as published: three decimal places, or null if missing."""
    return _parse_distinct_values(
        spark, source, BOX_SCORE_FILE, list(SHOTS), published_ratio
    )


def rounded_scoring(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean points per box score for each raw player id, before and after half-even rounding."""
    mean_points = F.avg(numbers.measure("pts"))
    by_player = League.of(spark, source).feed(BOX_SCORE_FILE).groupBy("player_id")
    return by_player.agg(
        mean_points.alias("mean_pts"),
        numbers.round_half_even(mean_points, 1).alias("pts"),
    )


def three_point_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return three-point totals and percentage per raw player id. The percentage is defined even with no attempts."""
    made, attempted = (F.sum(numbers.measure(name)) for name in SHOTS["fg3_pct"])
    by_player = League.of(spark, source).feed(BOX_SCORE_FILE).groupBy("player_id")
    percentage = numbers.safe_percent(made, attempted)
    return by_player.agg(
        made.alias("fg3m"), attempted.alias("fg3a"), percentage.alias("fg3_pct")
    )


def _parse_distinct_values(
    spark: SparkSession,
    source: Source,
    table: Table,
    columns: Sequence[str],
    parser: Callable[[Column], Column],
) -> DataFrame:
    return value_counts(League.of(spark, source).feed(table), columns).withColumn(
        "reading", parser(F.col("text"))
    )
