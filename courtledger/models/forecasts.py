"""Pre-game forecasts of home win probability and player points."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.models.features import soft_log_scale, compute_prior_totals
from courtledger.models.fitting import SavedModel, feature_vector, with_anchors
from courtledger.operators.joins import lookup_join
from courtledger.plans.box_scores import filter_played
from courtledger.plans.games import SIDES, explode_sides, filter_decided_games
from courtledger.plans.league import League, Source
from courtledger.schemas import BOX_SCORE_KEY
from courtledger.sources.workspace import materialize, scratch_folder

# Games before this date form the training set; the rest form the test set.
TEST_START_DATE = date(2021, 9, 1)

TEAM_HORIZONS = {"all": None, "recent": 30}
PLAYER_HORIZONS = {"all": None, "season": 30, "recent": 8}
# Smoothing prior: this many zero-margin games shrink a team's mean toward zero when its history is short.
TEAM_PRIOR_GAMES = 5
# Scales for a decisive margin and a high point total. Far larger values, mostly typos, are compressed for training.
MARGIN_SCALE, POINTS_SCALE = 20, 20
_PROBABILITY_EPSILON = 1e-6


def predict_home_wins(
    games: DataFrame, model_folder: str, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict home wins with logistic regression on the difference between the teams' historical margins."""
    train_df, test_df = _train_test_split(
        _build_matchup_features(materialize(filter_decided_games(games))),
        test_start_date,
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-9)
    model = SavedModel(
        estimator, with_anchors(train_df, [0.0, 1.0], len(TEAM_HORIZONS)), model_folder
    )

    probability = (
        _PROBABILITY_EPSILON
        + (1 - 2 * _PROBABILITY_EPSILON) * vector_to_array(F.col("probability"))[1]
    )
    predictions = model.score(test_df).select(
        "game_id", "home_won", probability.alias("home_win_probability")
    )
    base_rate = _mean(train_df, "label")
    model.report(
        predictions,
        "log_loss",
        _log_loss(F.col("home_win_probability")),
        _log_loss(base_rate),
    )
    return predictions


def home_win_model(
    spark: SparkSession, source: Source, model_folder: str | None = None
) -> DataFrame:
    """Return the home win probability and actual outcome for each decided game in the test period."""
    return predict_home_wins(
        League.of(spark, source).games, model_folder or scratch_folder(spark, "model")
    )


def predict_player_points(
    game_log: DataFrame, model_folder: str, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict points with linear regression on a player's scoring over their career and last 30 and 8 game days."""
    games = filter_played(game_log).select(
        *BOX_SCORE_KEY, "game_date_est", measure("pts").alias("pts")
    )
    train_df, test_df = _train_test_split(
        _build_scoring_features(materialize(games)), test_start_date
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.001, solver="normal")
    model = SavedModel(
        estimator, with_anchors(train_df, [0.0], len(PLAYER_HORIZONS) + 1), model_folder
    )

    predicted_pts = F.least(
        POINTS_SCALE * F.sinh(F.greatest("prediction", F.lit(0.0))),
        F.lit(sys.float_info.max),
    )
    predictions = model.score(test_df).select(
        *BOX_SCORE_KEY, "pts", predicted_pts.alias("predicted_pts")
    )
    errors = (
        F.abs(F.col("pts") - estimate)
        for estimate in (F.col("predicted_pts"), _mean(train_df, "pts"))
    )
    model.report(predictions, "mean_absolute_error", *errors)
    return predictions


def player_points_forecast(
    spark: SparkSession, source: Source, model_folder: str | None = None
) -> DataFrame:
    """Return the predicted and actual points for each player appearance in the test period."""
    return predict_player_points(
        League.of(spark, source).game_log,
        model_folder or scratch_folder(spark, "model"),
    )


def _build_matchup_features(games: DataFrame) -> DataFrame:
    """Build one example per game, with the home-minus-visitor mean prior margin per horizon as features."""
    margins = explode_sides(games).withColumn(
        "margin", soft_log_scale(F.col("margin"), MARGIN_SCALE)
    )
    history = compute_prior_totals(margins, "team_id", "margin", TEAM_HORIZONS)
    means = F.array(
        *(
            F.col(f"{span}_margin") / (F.col(f"{span}_games") + TEAM_PRIOR_GAMES)
            for span in TEAM_HORIZONS
        )
    )
    for side, name in zip(SIDES, ("home_form", "visitor_form")):
        team_features = history.select(
            F.col("team_id").alias(side), "game_date_est", means.alias(name)
        )
        games = lookup_join(games, team_features, [side, "game_date_est"])
    diffs = [
        F.get("home_form", i) - F.get("visitor_form", i)
        for i in range(len(TEAM_HORIZONS))
    ]
    won = F.col("pts_home") > F.col("pts_away")
    return games.select(
        "game_id",
        "game_date_est",
        won.alias("home_won"),
        won.cast("double").alias("label"),
        feature_vector(diffs),
    )


def _build_scoring_features(games: DataFrame) -> DataFrame:
    """Build one example per player appearance, with the player's mean prior points per horizon as features.

    Each mean is smoothed with one zero-point game. That game's weight is also a feature, so the model learns
    a baseline for players with little or no history.
    """
    labelled = games.withColumn("label", soft_log_scale(F.col("pts"), POINTS_SCALE))
    history = compute_prior_totals(labelled, "player_id", "label", PLAYER_HORIZONS)
    means = [
        F.col(f"{span}_label") / (F.col(f"{span}_games") + 1)
        for span in PLAYER_HORIZONS
    ]
    features = feature_vector([*means, 1 / (F.col("all_games") + 1)])
    return lookup_join(labelled, history, ["player_id", "game_date_est"]).select(
        *labelled.columns, features
    )


def _train_test_split(
    examples: DataFrame, test_start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples once and split them by date into training and test sets."""
    materialized = materialize(examples)
    is_test = F.col("game_date_est") >= test_start_date
    return materialized.filter(~is_test), materialized.filter(is_test)


def _log_loss(home_win_probability: Column) -> Column:
    return -F.log(
        F.when(F.col("home_won"), home_win_probability).otherwise(
            1 - home_win_probability
        )
    )


def _mean(df: DataFrame, column: str) -> Column:
    return F.lit(df.agg(F.avg(column)).first()[0]).cast("double")
