"""Build the player dimension from the landed JSON responses of the player service."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import json_cells as cells
from courtledger.functions.dates import activity_status, year_span
from courtledger.functions.text import MISSING, scrub_apostrophes
from courtledger.operators.cleaning import nullify_when
from courtledger.operators.joins import keep_keys
from courtledger.operators.layout import with_columns_once
from courtledger.operators.versions import latest_per_key
from courtledger.schemas import DEFAULT_WIDTH, PLAYER_BASICS, PLAYER_PAYLOADS
from courtledger.sources.workspace import materialize

# Required fields of a valid player profile.
PROFILE_FIELDS = (
    "PERSON_ID FIRST_NAME LAST_NAME JERSEY BIRTHDATE SCHOOL COUNTRY HEIGHT WEIGHT "
    "DRAFT_YEAR DRAFT_ROUND DRAFT_NUMBER POSITION FROM_YEAR TO_YEAR"
).split()
USABLE = "usable"
# Columns that order a player's responses from oldest to latest.
RESPONSE_ORDER = ("fetched_at", "response_id")


def parse_first_result_row(responses: DataFrame) -> DataFrame:
    """Add ``complete`` (the payload is valid JSON) and the ``headers`` and first ``row`` of the first result set."""
    parsed_df = with_columns_once(
        responses, response=cells.parse_response(F.col("payload"))
    )
    first_set = cells.parse_result_set(
        F.get(cells.extract_result_sets(F.col("response")), 0)
    )
    return with_columns_once(
        with_columns_once(parsed_df, first_set=first_set),
        complete=cells.is_complete(F.col("response")),
        headers=F.col("first_set.headers"),
        row=cells.parse_row(F.get("first_set.rows", 0)),
    ).drop("response", "first_set")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's validation status (``verdict``) and ``profile`` (the ``PROFILE_FIELDS`` cells, in order).

    The status is the first that applies: ``not_json``, ``no_row``, ``missing_field``, ``bad_value`` (a
    cell is true or nested, or a year is not one to four digits), ``too_long``, else ``usable``.
    """
    headers, row = F.col("headers"), F.col("row")
    required_fields = F.lit([cells.encode_string_cell(name) for name in PROFILE_FIELDS])
    aligned_df = with_columns_once(
        parse_first_result_row(responses),
        names=cells.truncate_and_reverse(headers, row),
        values=cells.truncate_and_reverse(row, headers),
    )
    indexed_df = aligned_df.withColumn(
        "positions",
        F.transform(required_fields, lambda name: F.array_position("names", name)),
    )
    profile = F.transform(
        "positions", lambda position: cells.cell_at(F.col("values"), position)
    )
    validated_df = with_columns_once(
        indexed_df.withColumn("profile", profile), verdict=_validation_status()
    )
    return validated_df.select(*responses.columns, "verdict", "profile")


def materialize_validated_responses(validated_df: DataFrame) -> DataFrame:
    """Materialize validated responses so they are parsed only once. Valid responses have their payload set to null."""
    return materialize(
        nullify_when(validated_df, F.col("verdict") == USABLE, ["payload"])
    )


def filter_invalid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their payload and ``verdict``."""
    return validated_df.filter(F.col("verdict") != USABLE).select(
        *PLAYER_PAYLOADS.columns, "verdict"
    )


def player_records(
    validated_df: DataFrame, player_ids: DataFrame, as_of_year: int | None
) -> DataFrame:
    """Return one player row per valid response for an id in ``player_ids``, with ``response_id`` and ``fetched_at``.

    Blank cells and an experience of 0 years become ``'None'``.
    """
    valid_df = keep_keys(
        validated_df.filter(F.col("verdict") == USABLE), player_ids, ["player_id"]
    )
    decoded_df = valid_df.withColumn("texts", F.transform("profile", _non_blank_text))
    return decoded_df.select(*_player_columns(as_of_year), "response_id", "fetched_at")


def get_latest_players(records: DataFrame) -> DataFrame:
    """Return the latest record for each player."""
    return latest_per_key(records, PLAYER_BASICS.key, RESPONSE_ORDER).select(
        *PLAYER_BASICS.columns
    )


def profile_cell(field: str) -> Column:
    """Return the cell for ``field`` from a validated response's ``profile``."""
    return F.get("profile", PROFILE_FIELDS.index(field))


def profile_year(field: str) -> Column:
    """Return a year field of a valid response's ``profile`` as an integer, or null if it is blank."""
    return _non_blank_text(profile_cell(field)).try_cast("int")


@cache
def _validation_status() -> Column:
    max_widths = F.lit(
        [
            PLAYER_BASICS.widths.get(name.lower(), DEFAULT_WIDTH)
            for name in PROFILE_FIELDS
        ]
    )
    exceeds_width = F.zip_with(
        "profile", max_widths, lambda cell, width: cells.text_length(cell) > width
    )
    bad_year = _is_invalid_year(profile_cell("FROM_YEAR")) | _is_invalid_year(
        profile_cell("TO_YEAR")
    )
    return (
        F.when(~F.col("complete"), "not_json")
        .when(F.isnull("names"), "no_row")
        .when(F.array_contains("positions", 0), "missing_field")
        .when(F.exists("profile", cells.is_true_or_nested) | bad_year, "bad_value")
        .when(F.array_contains(exceeds_width, True), "too_long")
        .otherwise(USABLE)
    )


def _is_invalid_year(cell: Column) -> Column:
    return ~cells.is_blank(cell) & ~cells.cell_text(cell).rlike(r"^[0-9]{1,4}\z")


def _non_blank_text(cell: Column) -> Column:
    return F.when(~cells.is_blank(cell), scrub_apostrophes(cells.cell_text(cell)))


@cache
def _player_columns(as_of_year: int | None) -> tuple[Column, ...]:
    def get_text(field: str) -> Column:
        return F.get("texts", PROFILE_FIELDS.index(field))

    first_year = get_text("FROM_YEAR").try_cast("int")
    last_year = get_text("TO_YEAR").try_cast("int")
    derived_cols = {
        # Most jobs need only the id. Reading it from `profile` lets Spark prune the `texts` column in those jobs.
        "player_id": _non_blank_text(profile_cell("PERSON_ID")),
        "experience": F.nullifzero(year_span(first_year, last_year)).cast("string"),
        "status": activity_status(last_year, as_of_year),
    }
    values = {
        name: derived_cols[name] if name in derived_cols else get_text(name.upper())
        for name in PLAYER_BASICS.columns
    }
    return tuple(
        F.coalesce(value, F.lit(MISSING)).alias(name) for name, value in values.items()
    )
