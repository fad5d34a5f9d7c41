"""Tests that compare ratings with NumPy and plain Python reference implementations on a small synthetic league."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from courtledger import schemas
from courtledger.models.elo import compute_elo_ratings
from courtledger.models.impacts import fit_player_impacts
from courtledger.models.strength import compute_strength_ratings
from tests.feeds import GAME_LOG, df_from_dicts


def game(
    game_id: int,
    home: str,
    away: str,
    pts_home: int | None,
    pts_away: int,
    month: int,
    season: str | None,
) -> dict:
    calendar_fields = {
        "season": season,
        "season_type": season and "regular",
        "game_date_est": date(2021, month, 1 + game_id % 28),
    }
    team_fields = {
        "home_team_id": home,
        "visitor_team_id": away,
        "pts_home": pts_home,
        "pts_away": pts_away,
    }
    return {"game_id": str(game_id), **calendar_fields, **team_fields}


@pytest.fixture(scope="module")
def games() -> list[dict]:
    """Generate skewed game data in which one team plays a third of the games.

    Includes ties, null scores, null seasons and games with the same team on both sides.
    """
    rng = random.Random(8)
    teams = ["tour"] * 3 + list("abcdefghijkl")
    scores = [None, *range(90, 120)]
    return [
        game(
            game_id,
            *rng.choices(teams, k=2),
            rng.choice(scores),
            rng.randrange(85, 115),
            month,
            season,
        )
        for game_id in range(240)
        for month, season in [
            rng.choice([(1, "2020"), (2, "2020"), (4, None), (9, "2021"), (12, "2021")])
        ]
    ] + [game(999, "apart", "alone", 150, 50, 2, "2020")]


def sides(games: list[dict]) -> list[tuple]:
    """Return (game, team, opponent, margin) for both sides of each game with distinct teams and both scores."""
    return [
        (
            game,
            game[team_col],
            game[opponent_col],
            sign * (game["pts_home"] - game["pts_away"]),
        )
        for game in games
        if game["pts_home"] is not None
        and game["home_team_id"] != game["visitor_team_id"]
        for team_col, opponent_col, sign in (
            ("home_team_id", "visitor_team_id", 1),
            ("visitor_team_id", "home_team_id", -1),
        )
    ]


def test_strength_ratings_match_exact_solution(spark, games):
    matchups = [
        (game["season"], *rest) for game, *rest in sides(games) if game["season"]
    ]
    index = {
        key: i
        for i, key in enumerate({(season, team) for season, team, _, _ in matchups})
    }
    matrix = 5 * np.eye(len(index))
    target = np.full(len(index), 500.0)
    for season, team, opponent, margin in matchups:
        matrix[index[season, team], [index[season, team], index[season, opponent]]] += [
            1,
            -1,
        ]
        target[index[season, team]] += margin
    exact = np.linalg.solve(matrix, target)

    actual = compute_strength_ratings(
        df_from_dicts(spark, schemas.GAME_BASICS, games)
    ).collect()
    assert {(row.season, row.team_id): row.rating for row in actual} == pytest.approx(
        dict(zip(index, exact)), rel=2e-5
    )
    assert {(row.season, row.team_id): row.games + 5 for row in actual} == dict(
        zip(index, matrix.diagonal())
    )


def test_elo_updates_monthly_and_carries_over_inactive_months(spark, games):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for month in range(1, 13):
        residuals = defaultdict(list)
        for game, team, opponent, margin in sides(games):
            if margin and game["game_date_est"].month == month:
                residuals[team].append(
                    (margin > 0)
                    - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                )
        for team, team_residuals in residuals.items():
            ratings[team] += 60 * np.mean(team_residuals)
            expected[team, date(2021, month, 1), len(team_residuals)] = ratings[team]

    actual = compute_elo_ratings(
        df_from_dicts(spark, schemas.GAME_BASICS, games)
    ).collect()
    assert len(actual) == len(expected)
    assert {tuple(row[:3]): row.rating for row in actual} == pytest.approx(
        expected, rel=1e-12
    )


def test_player_impacts_minimize_ridge_loss_within_tolerance(spark, games):
    rng = random.Random(9)
    game_log = [
        {
            **game,
            "team_id": team,
            "player_id": f"{team}{number}",
            "mins": rng.choice([None, "0", "-2:41", "12:30", "40"]),
        }
        for game in games
        for team in dict.fromkeys(
            [game["home_team_id"], game["visitor_team_id"], "third"]
        )
        for number in rng.sample(range(9), 6)
    ]
    weights = defaultdict(dict)
    for row in game_log:
        sign = (row["team_id"] == row["home_team_id"]) - (
            row["team_id"] == row["visitor_team_id"]
        )
        if sign and row["pts_home"] is not None and row["mins"] in ("12:30", "40"):
            weights[row["game_id"], row["pts_home"] - row["pts_away"]][
                row["player_id"]
            ] = (sign * int(row["mins"][:2]) / 48)
    weights = {
        game: row
        for game, row in weights.items()
        if min(row.values()) < 0 < max(row.values())
    }
    players = sorted({player for row in weights.values() for player in row})
    design = np.array(
        [[*(row.get(player, 0) for player in players), 1] for row in weights.values()]
    )
    margins = np.array([margin for _, margin in weights])
    penalty = np.diag([20.0] * len(players) + [0])

    def ridge_loss(solution: np.ndarray) -> float:
        return (
            (margins - design @ solution) ** 2
        ).sum() + solution @ penalty @ solution

    actual = sorted(
        fit_player_impacts(df_from_dicts(spark, GAME_LOG, game_log)).collect()
    )
    assert [(row.player_id, row.games) for row in actual] == list(
        zip(players, (design != 0).sum(axis=0))
    )
    (home_edge,) = {row.home_edge for row in actual}
    min_loss = ridge_loss(
        np.linalg.solve(design.T @ design + penalty, design.T @ margins)
    )
    assert (
        ridge_loss(np.array([*(row.impact for row in actual), home_edge]))
        <= 1.0001 * min_loss
    )


def test_empty_input_returns_no_ratings(spark):
    empty_df = df_from_dicts(spark, GAME_LOG, [])
    games_df = empty_df.select(*schemas.GAME_BASICS.columns)
    assert (
        compute_strength_ratings(games_df).isEmpty()
        and compute_elo_ratings(games_df).isEmpty()
        and fit_player_impacts(empty_df).isEmpty()
    )
