"""Detect likely data entry errors: box scores that pass validation but are outliers for the player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.audits.consistency import with_error_count
from courtledger.functions.numbers import clock_minutes, measure
from courtledger.operators.joins import lookup_join
from courtledger.plans.box_scores import filter_played
from courtledger.plans.league import League, Source
from courtledger.sources.workspace import materialize

MONITORED_MEASURES = (
    "pts",
    "fga",
    "fg3a",
    "fta",
    "oreb",
    "dreb",
    "ast",
    "stl",
    "blk",
    "tos",
    "pf",
)
# Smooth player rates with this many minutes at the league rate, so new players are compared with the league average.
PRIOR_MINUTES = 60.0
_ID_COLUMNS = ("game_id", "player_id", "team_id")


def detect_anomalies(box_scores: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the counts more than ``threshold`` standard deviations from the player's expected value.

    Expected counts use the player's per-minute rate in all their *other* games. The ``score`` is the Poisson
    deviance residual, which is approximately normal even for rare events such as blocks, scaled down for measures
    that are overdispersed across the league. Internally inconsistent rows are left to the validation rules.
    """
    valid_rows = with_error_count(filter_played(box_scores)).filter(
        F.col("faults") == 0
    )
    counts = valid_rows.select(
        *_ID_COLUMNS,
        F.greatest(clock_minutes(F.col("mins")), F.lit(1.0)).alias("minutes"),
        *(
            F.greatest(measure(name), F.lit(0.0)).alias(name)
            for name in MONITORED_MEASURES
        ),
    )
    with_expected = _with_expected_counts(materialize(counts))
    residual = _deviance_residual(F.col("stated"), F.col("expected"))
    scales = with_expected.groupBy("measure_name").agg(
        F.greatest(F.sqrt(F.avg(residual**2)), F.lit(1.0)).alias("spread")
    )
    # Safe to broadcast: there is only one row per monitored measure.
    scored = with_expected.join(F.broadcast(scales), "measure_name").withColumn(
        "score", residual / F.col("spread")
    )
    return scored.filter(F.abs("score") > threshold).select(
        *with_expected.columns, "score"
    )


def box_score_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return anomalous counts in otherwise valid box scores, with the expected value and an anomaly score."""
    return detect_anomalies(League.of(spark, source).box_scores)


def _with_expected_counts(box_scores: DataFrame) -> DataFrame:
    """Unpivot to one row per box score and monitored measure, with its ``stated`` and ``expected`` counts."""
    totals = [
        F.zeroifnull(F.sum(name)).alias(f"total_{name}")
        for name in ("minutes", *MONITORED_MEASURES)
    ]
    league_totals = box_scores.agg(*totals).first()
    other_minutes = F.col("total_minutes") - F.col("minutes") + PRIOR_MINUTES
    stack_args = []
    for name in MONITORED_MEASURES:
        league_rate = (league_totals[f"total_{name}"] + 1) / (
            league_totals.total_minutes + 1
        )
        other_count = F.col(f"total_{name}") - F.col(name) + PRIOR_MINUTES * league_rate
        expected = F.try_divide(F.col("minutes") * other_count, other_minutes)
        stack_args += [F.lit(name), F.col(name), expected]
    with_totals = lookup_join(
        box_scores,
        materialize(box_scores.groupBy("player_id").agg(*totals)),
        ["player_id"],
    )
    per_measure = F.stack(F.lit(len(MONITORED_MEASURES)), *stack_args).alias(
        "measure_name", "stated", "expected"
    )
    return with_totals.select(*_ID_COLUMNS, "minutes", per_measure)


def _deviance_residual(observed: Column, expected: Column) -> Column:
    half_deviance = F.zeroifnull(observed * F.log(F.try_divide(observed, expected))) - (
        observed - expected
    )
    return F.signum(observed - expected) * F.sqrt(
        2 * F.greatest(half_deviance, F.lit(0.0))
    )
