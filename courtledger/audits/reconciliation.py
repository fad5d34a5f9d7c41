"""Reconcile files submitted directly by scorers against the published box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import flag_key_exists, lookup_join
from courtledger.operators.layout import spread
from courtledger.operators.versions import differing_columns
from courtledger.plans.box_scores import COLUMNS, pack_versions, unpack_versions
from courtledger.plans.league import League, Source
from courtledger.plans.scorer_files import LOADED, validate_lines
from courtledger.schemas import BOX_SCORE_KEY, SCORER_LINES


def reconcile_scorer_lines(
    lines_df: DataFrame, box_scores_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Return each valid scorer line with its ``outcome`` and the columns that differ from the published box score.

    The outcome is ``same`` or ``differs`` if the box score is published, ``withheld`` if its key is in the main
    feed (``feed_df``) but was removed by cleaning, and otherwise ``new``. Corrections are not applied to the lines.
    """
    valid_df = validate_lines(spread(lines_df)).filter(F.col("verdict") == LOADED)
    submitted_df = unpack_versions(pack_versions(valid_df, *SCORER_LINES.key))
    published_df = box_scores_df.select(
        *BOX_SCORE_KEY, F.struct(*COLUMNS).alias("published")
    )
    joined_df = lookup_join(submitted_df, published_df, BOX_SCORE_KEY)
    joined_df = flag_key_exists(
        joined_df, feed_df.select(*BOX_SCORE_KEY).distinct(), BOX_SCORE_KEY, "delivered"
    )
    outcome = (
        F.when(F.array_size("differing_columns") > 0, "differs")
        .when(F.isnotnull("published"), "same")
        .when(F.col("delivered"), "withheld")
        .otherwise("new")
    )
    return joined_df.withColumn(
        "differing_columns", differing_columns(F.col("published"), COLUMNS)
    ).select(
        *SCORER_LINES.key, *BOX_SCORE_KEY, outcome.alias("outcome"), "differing_columns"
    )


def reconcile_scorer_files(spark: SparkSession, source: Source) -> DataFrame:
    """Report which scorer lines match, differ from or are missing from the published box scores."""
    league = League.of(spark, source)
    return reconcile_scorer_lines(
        league.feed(SCORER_LINES), league.box_scores, league.staged_box_scores
    )
