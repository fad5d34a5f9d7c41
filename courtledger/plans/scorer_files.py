"""Parse box-score files submitted by scorers. Lines are validated independently to isolate corrupt records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.csv_lines import is_well_quoted, split_fields
from courtledger.functions.text import is_non_empty, staged_text
from courtledger.operators.layout import spread, with_columns_once
from courtledger.plans.league import League, Source
from courtledger.schemas import BOX_SCORE_FILE, SCORER_LINES
from courtledger.sources.catalog import Database
from courtledger.sources.workspace import materialize

LOADED, SKIPPED = "loaded", "skipped"


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each numbered line and parse valid lines into the 29 staging columns by position.

    The first matching verdict applies: ``skipped`` (line 1 regardless of content, or an empty line),
    ``bad_quotes``, ``too_many_fields``, ``too_long``, otherwise ``loaded``. Omitted trailing fields are treated as
    missing values.
    """
    text, fields = F.col("line_text"), F.col("fields")
    widths = list(BOX_SCORE_FILE.widths.values())
    parsed_df = with_columns_once(
        lines_df, fields=F.when(is_well_quoted(text), split_fields(text))
    )
    too_long_flags = F.zip_with(
        fields, F.lit(widths), lambda field, width: F.length(field) > width
    )
    verdict = (
        F.when((F.col("line_no") == 1) | ~is_non_empty(text).eqNullSafe(True), SKIPPED)
        .when(fields.isNull(), "bad_quotes")
        .when(F.array_size(fields) > len(widths), "too_many_fields")
        .when(F.array_contains(too_long_flags, True), "too_long")
        .otherwise(LOADED)
    )
    staged_fields = F.zip_with(
        fields, F.lit(widths), lambda field, _: staged_text(field)
    )
    validated_df = with_columns_once(parsed_df, verdict=verdict)
    return validated_df.withColumn(
        "staged", F.when(F.col("verdict") == LOADED, staged_fields)
    ).selectExpr(
        *lines_df.columns,
        "verdict",
        *(f"staged[{i}] AS {name}" for i, name in enumerate(BOX_SCORE_FILE.columns)),
    )


def filter_corrupt_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source position, original text and verdict."""
    return validated_df.filter(~F.col("verdict").isin(LOADED, SKIPPED)).drop(
        *BOX_SCORE_FILE.columns
    )


def load_scorer_lines(lines_df: DataFrame, database: Database) -> DataFrame:
    """Validate the lines, quarantine the corrupt ones, and return every line that is not skipped."""
    validated_df = materialize(
        validate_lines(spread(lines_df)).filter(F.col("verdict") != SKIPPED)
    )
    database.quarantine.replace_table(
        filter_corrupt_lines(validated_df), SCORER_LINES.name
    )
    return validated_df.drop("line_text")


def parse_box_score_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Return every data line of the landed scorer files with its verdict and, if valid, its staged fields."""
    return load_scorer_lines(
        League.of(spark, source).feed(SCORER_LINES), Database.scratch(spark)
    )
