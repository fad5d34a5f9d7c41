"""Flatten the landed JSON responses into named, typed cells, including fields the player table ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import json_cells as cells
from courtledger.operators.layout import spread, with_columns_once
from courtledger.plans.league import League, Source
from courtledger.schemas import PLAYER_PAYLOADS


def explode_response_cells(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per response, result set, row and header, without cleaning the values.

    Headers and cells are paired by position, truncating the longer list. Duplicate headers use the last
    occurrence, and non-string headers are skipped. Malformed payloads, result sets and rows produce no output.
    """
    parsed_df = with_columns_once(
        responses, response=cells.parse_response(F.col("payload"))
    )
    result_sets = parsed_df.select(
        "response_id",
        F.posexplode(cells.extract_result_sets(F.col("response"))).alias(
            "set_no", "set"
        ),
    )
    result_rows = with_columns_once(
        result_sets, parts=cells.parse_result_set(F.col("set"))
    ).select(
        "response_id",
        "set_no",
        "parts.name",
        "parts.headers",
        F.posexplode("parts.rows").alias("row_no", "text"),
    )
    headers = F.col("headers")
    row = F.col("row")
    set_name = F.col("name")
    aligned_df = with_columns_once(
        with_columns_once(result_rows, row=cells.parse_row(F.col("text"))),
        names=cells.truncate_and_reverse(headers, row),
        values=cells.truncate_and_reverse(row, headers),
    )
    header = F.col("header")
    exploded_df = (
        aligned_df.withColumn("header", F.explode(F.array_distinct("names")))
        .filter(cells.is_string(header))
        .withColumn(
            "cell", cells.cell_at(F.col("values"), F.array_position("names", header))
        )
    )
    return exploded_df.select(
        "response_id",
        "set_no",
        "row_no",
        cells.cell_text(header).alias("header"),
        F.when(cells.is_string(set_name), cells.cell_text(set_name)).alias("set_name"),
        cells.cell_type(F.col("cell")).alias("cell_type"),
        cells.cell_text(F.col("cell")).alias("cell_text"),
    )


def flatten_result_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per cell of every result set in the landed player responses."""
    return explode_response_cells(
        spread(League.of(spark, source).feed(PLAYER_PAYLOADS))
    )
