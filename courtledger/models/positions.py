"""Classify players as guards, forwards or centres to impute missing positions in the player records."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import height_inches, measure
from courtledger.models.features import (
    STYLE_MEASURES,
    aggregate_career_totals,
    soft_log_scale,
)
from courtledger.models.fitting import (
    MAX_ITERATIONS,
    SavedModel,
    feature_vector,
    with_anchors,
)
from courtledger.plans.league import League, Source
from courtledger.sources.workspace import materialize, scratch_folder

POSITIONS = ["G", "F", "C"]
MIN_GAMES = 10
TYPICAL_INCHES, TYPICAL_POUNDS = 78, 215


def predict_positions(
    players: DataFrame,
    box_scores: DataFrame,
    model_folder: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict positions with multinomial logistic regression on per-minute stats, height and weight.

    Players whose id ends in 0 or 5 are held out to measure accuracy.
    """
    initial = F.substring("position", 1, 1)
    features = _feature_columns()
    eligible_df = (
        aggregate_career_totals(box_scores)
        .filter(F.col("games") >= MIN_GAMES)
        .join(players, "player_id")
    )
    examples = materialize(
        eligible_df.select(
            "player_id",
            F.when(initial.isin(POSITIONS), initial).alias("known_position"),
            F.substring("player_id", -1, 1).isin("0", "5").alias("held_out"),
            feature_vector(features),
        )
    )
    actual = F.col("known_position")
    is_held_out = F.col("held_out")
    label = F.array_position(F.lit(POSITIONS), actual) - 1.0
    train_df = examples.filter(actual.isNotNull() & ~is_held_out).withColumn(
        "label", label
    )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=0.01,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = SavedModel(
        estimator, with_anchors(train_df, [0.0, 1.0, 2.0], len(features)), model_folder
    )

    predicted = F.get(F.lit(POSITIONS), F.col("prediction").cast("int")).alias(
        "predicted_position"
    )
    predictions = model.score(examples).select(
        "player_id", actual, is_held_out, predicted
    )
    majority_class = train_df.agg(F.mode(actual, deterministic=True)).first()[0]
    matches = (
        (actual == estimate).cast("double")
        for estimate in (F.col("predicted_position"), majority_class)
    )
    model.report(
        predictions.filter(actual.isNotNull() & is_held_out), "accuracy", *matches
    )
    return predictions


def position_classifier(
    spark: SparkSession, source: Source, model_folder: str | None = None
) -> DataFrame:
    """Return the predicted and recorded position for each player with at least ten games played."""
    league = League.of(spark, source)
    return predict_positions(
        league.players,
        league.box_scores,
        model_folder or scratch_folder(spark, "model"),
    )


def _feature_columns() -> list[Column]:
    """Build per-minute rates and relative height and weight. Missing or implausible sizes are zeroed and flagged."""
    rates = (F.try_divide(name, "total_mins") for name in STYLE_MEASURES)
    features = [
        soft_log_scale(F.nanvl(F.zeroifnull(rate), F.lit(0.0)), 1) for rate in rates
    ]
    for size_ratio in (
        height_inches(F.col("height")) / TYPICAL_INCHES,
        measure("weight") / TYPICAL_POUNDS,
    ):
        valid_deviation = F.when(size_ratio.between(0.5, 2), size_ratio - 1)
        features += [
            F.zeroifnull(valid_deviation),
            valid_deviation.isNull().cast("double"),
        ]
    return features
