"""The design matrix for the plus-minus regression is shuffled only once."""

from __future__ import annotations

from courtledger.models.impacts import fit_player_impacts
from tests.feeds import GAME_LOG, df_from_dicts, line
from tests.traffic import watched


def test_design_matrix_is_shuffled_once(spark):
    game = {
        "home_team_id": "10",
        "visitor_team_id": "20",
        "pts_home": 100,
        "pts_away": 90,
    }
    roster = [(team, f"{team}-{i}") for team in ("10", "20") for i in range(10)]
    rows = [
        {**line(str(game_id), team, player), **game}
        for game_id in range(15)
        for team, player in roster
    ]
    with watched(spark) as shuffles:
        impacts_df = fit_player_impacts(df_from_dicts(spark, GAME_LOG, rows))
    assert shuffles.rows_with(r"\bweight:") == len(rows)
    assert {
        (row.games, round(row.impact, 3), round(row.home_edge, 3))
        for row in impacts_df.collect()
    } == {(15, 0, 10)}
