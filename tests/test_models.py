"""Tests for fitted models: holdout accuracy, look-ahead leakage and reproducibility."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.models.anomalies import detect_anomalies
from courtledger.models.features import soft_log_scale
from courtledger.models.forecasts import (
    TEST_START_DATE,
    predict_home_wins,
    predict_player_points,
)
from courtledger.models.positions import predict_positions
from courtledger.models.styles import cluster_playing_styles
from courtledger.sources.commits import latest_export_path
from courtledger.sources.workspace import materialize
from tests.feeds import GAME_LOG, df_from_dicts, line, listed


@pytest.fixture(scope="module")
def games(spark, sample_sql):
    return materialize(spark.createDataFrame(sample_sql.table("game_basics")))


@pytest.fixture(scope="module")
def game_log(spark, sample_sql, games):
    return materialize(
        spark.createDataFrame(sample_sql.table("player_game_stats")).join(
            games, "game_id"
        )
    )


def evaluation(spark, output_dir):
    return spark.read.json(
        latest_export_path(spark, f"{output_dir}/evaluation")
    ).first()


def test_home_win_forecast_beats_base_rate_without_data_leakage(spark, games, tmp_path):
    forecast = predict_home_wins(games, str(tmp_path)).toPandas().set_index("game_id")
    results = (
        games.where("home_team_id != visitor_team_id AND pts_home != pts_away")
        .toPandas()
        .set_index("game_id")
    )
    home_won = results.pts_home > results.pts_away
    is_test = results.game_date_est >= TEST_START_DATE
    assert forecast.home_won.to_dict() == home_won[is_test].to_dict()

    def log_loss(probability) -> float:
        return -np.log(np.where(forecast.home_won, probability, 1 - probability)).mean()

    model_loss = log_loss(forecast.home_win_probability)
    baseline_loss = log_loss(home_won[~is_test].mean())
    assert model_loss < 0.98 * baseline_loss
    report = evaluation(spark, tmp_path)
    assert (report.model, report.baseline) == pytest.approx((model_loss, baseline_loss))

    cutoff_date = sorted(results.game_date_est[is_test])[100]
    perturbed_games_df = games.withColumn(
        "pts_home",
        F.col("pts_home")
        + F.when(F.col("game_date_est") >= cutoff_date, 500).otherwise(0),
    )
    perturbed_forecast = (
        predict_home_wins(perturbed_games_df, str(tmp_path))
        .toPandas()
        .set_index("game_id")
    )
    unaffected = results.index[is_test & (results.game_date_est <= cutoff_date)]
    assert np.allclose(
        perturbed_forecast.home_win_probability[unaffected],
        forecast.home_win_probability[unaffected],
        atol=1e-6,
    )


def test_models_return_predictions_without_usable_training_data(spark, tmp_path):
    game = {"home_team_id": "10", "visitor_team_id": "20", "pts_home": 2, "pts_away": 1}
    rows = [
        {
            **line(str(day), "10", "5", mins="30:00"),
            **game,
            "game_date_est": date(2022, 1, 1) + timedelta(day),
        }
        for day in range(10)
    ]
    game_log_df = df_from_dicts(spark, GAME_LOG, rows)
    output_dir = str(tmp_path)
    probabilities = (
        predict_home_wins(df_from_dicts(spark, schemas.GAME_BASICS, rows), output_dir)
        .toPandas()
        .home_win_probability
    )
    assert probabilities.tolist() == pytest.approx([0.5] * 10)
    assert (
        predict_player_points(game_log_df, output_dir).toPandas().predicted_pts.tolist()
        == [0.0] * 10
    )
    assert listed(cluster_playing_styles(game_log_df, output_dir)) == [
        ("5", 300.0, 0, 0.0)
    ]
    players_df = df_from_dicts(
        spark,
        schemas.PLAYER_BASICS,
        [{**dict.fromkeys(schemas.PLAYER_BASICS.columns, "None"), "player_id": "5"}],
    )
    ((*other_fields, predicted_position),) = listed(
        predict_positions(players_df, game_log_df, output_dir)
    )
    assert other_fields == ["5", None, True] and predicted_position in "GFC"


def test_detect_anomalies_flags_injected_outliers_but_not_consistently_high_stats(
    spark,
):
    rng = random.Random(12)
    assist_ranges = {
        "playmaker": range(12, 20),
        **{f"p{i}": range(4) for i in range(20)},
    }
    rows = [
        line(
            str(game),
            "10",
            player,
            mins="30:00",
            ast=f"{rng.choice(assists)}.0",
            blk=f"{rng.randrange(2)}.0",
        )
        for player, assists in assist_ranges.items()
        for game in range(40)
    ]
    rows += [
        line("slip", "10", "p1", mins="30:00", ast="16.0"),
        line("slip", "10", "newcomer", mins="2:00", blk="11.0"),
        line("breaks a rule", "10", "p2", mins="30:00", ast="40.0", pts="3.0"),
        line("did not play", "10", "p3", mins=None, ast="40.0"),
        line("odd", "10", "p4", mins="n/a", ast="-3.0", blk=None),
    ]
    anomalies_df = detect_anomalies(
        df_from_dicts(spark, schemas.PLAYER_GAME_STATS, rows)
    )
    assert listed(
        anomalies_df.select("game_id", "player_id", "measure_name", "stated")
    ) == [
        ("slip", "newcomer", "blk", 11.0),
        ("slip", "p1", "ast", 16.0),
    ]


def test_soft_log_scale_is_monotonic_and_finite(spark):
    values = [-np.inf, -1e9, -3.0, 0.0, 0.5, 90.0, 101.0, 1e300, np.inf]
    scaled = (
        spark.range(1)
        .select(F.transform(F.lit(values), lambda value: soft_log_scale(value, 20)))
        .first()[0]
    )
    assert np.isfinite(scaled).all() and (np.diff(scaled) > 0).all()
    assert scaled[1:-1] == pytest.approx(np.arcsinh(np.array(values[1:-1]) / 20))
