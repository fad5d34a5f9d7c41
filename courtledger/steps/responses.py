"""Intermediate steps that transform the player id list and JSON responses into player records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.dates import activity_status, year_span
from courtledger.functions.json_cells import cell_text, get_cell_by_header
from courtledger.operators.joins import keep_keys
from courtledger.operators.layout import spread
from courtledger.plans.league import League, Source
from courtledger.plans.players import (
    PROFILE_FIELDS,
    USABLE,
    parse_first_result_row,
    profile_cell,
    profile_year,
)
from courtledger.schemas import PLAYER_IDS, PLAYER_PAYLOADS


def listed_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the responses whose player id is in the list of players to fetch."""
    responses, player_ids = (
        League.of(spark, source).feed(table) for table in (PLAYER_PAYLOADS, PLAYER_IDS)
    )
    return keep_keys(responses, player_ids, ["player_id"])


def responses_with_a_row(spark: SparkSession, source: Source) -> DataFrame:
    """Return the responses, excluding error pages, truncated payloads and empty result sets."""
    return _load_non_empty_responses(spark, source).select(*PLAYER_PAYLOADS.columns)


def display_names(spark: SparkSession, source: Source) -> DataFrame:
    """Extract ``DISPLAY_NAME`` from each non-empty response. The player table does not store this field."""
    display_name = cell_text(
        get_cell_by_header(F.col("headers"), F.col("row"), "DISPLAY_NAME")
    )
    return _load_non_empty_responses(spark, source).select(
        "response_id", display_name.alias("display_name")
    )


def raw_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw profile fields of each valid response, before blanks are replaced with ``'None'``."""
    return _select_from_valid_responses(
        spark,
        source,
        *(cell_text(profile_cell(name)).alias(name.lower()) for name in PROFILE_FIELDS),
    )


def career_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the years between the first and last season in each valid response, or 0 if either is blank."""
    return _select_from_valid_responses(
        spark,
        source,
        year_span(profile_year("FROM_YEAR"), profile_year("TO_YEAR")).alias("years"),
    )


def activity(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the player in each valid response as active or retired in the reporting year."""
    status = activity_status(
        profile_year("TO_YEAR"), League.of(spark, source).as_of_year
    )
    return _select_from_valid_responses(spark, source, status.alias("status"))


def _load_non_empty_responses(spark: SparkSession, source: Source) -> DataFrame:
    return parse_first_result_row(
        spread(League.of(spark, source).feed(PLAYER_PAYLOADS))
    ).dropna(subset=["headers", "row"])


def _select_from_valid_responses(
    spark: SparkSession, source: Source, *columns: Column
) -> DataFrame:
    valid_responses = League.of(spark, source).judged_responses.filter(
        F.col("verdict") == USABLE
    )
    return valid_responses.select("response_id", *columns)
