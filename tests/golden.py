"""Golden dataset: a synthetic six-game league with hand-calculated season averages."""

from __future__ import annotations

from courtledger.plans.defaults import PHASES
from tests.feeds import header, line, phase, response, rule, team

STAT_COLUMNS = ("mins", "fgm", "fga", "fg_pct", "pts", "plus_minus")
BOX_SCORES = [
    ("101", "10", "1", "34:59", "5.0", "10.0", "0.5", "12.0", "3.0"),
    (
        "101",
        "10",
        "1",
        "34:59",
        "5.0",
        "10.0",
        "0.5000001",
        "12.0",
        "3.0",
    ),  # duplicate after formatting
    ("102", "10", "1", "30:30", "4.0", "9.0", "0.444", "10.0", "-4.0"),
    ("103", "10", "1", "21", "0.0", "2.0", "0.0", "3.0", None),
    (
        "104",
        "10",
        "1",
        None,
        None,
        None,
        None,
        "7.0",
        None,
    ),  # did not play; the invalid points are nulled
    (
        "105",
        "10",
        "1",
        "10:00",
        "1.0",
        "2.0",
        "0.5",
        "2.0",
        "1.0",
    ),  # game date falls between season phases
    ("106", "20", "1", "40:00", "9.0", "18.0", "0.5", "25.0", "7.0"),
    ("101", "20", "2", "5:00", "0.0", "0.0", "0.0", "0.0", "-2.0"),
    (
        "106",
        "20",
        "2",
        "8:00",
        "11.0",
        "0.0",
        "0.0",
        "22.0",
        "0.0",
    ),  # more shots made than attempted
    ("102", "20", "3", "20:00", "3.0", "7.0", "0.429", "6.0", "0.0"),
    (
        "102",
        "20",
        "3",
        "20:00",
        "3.0",
        "8.0",
        "0.375",
        "6.0",
        "0.0",
    ),  # deleted by the correction rule
    ("101", "20", "9", "12:00", "2.0", "3.0", "0.667", "4.0", "1.0"),  # unknown player
]

SEASON_COLUMNS = (
    "player_id",
    "season",
    "season_type",
    "abbreviation",
    "mins",
    "pts",
    "fgm",
    "fga",
    "fg_pct",
    "plus_minus",
)
SEASON_ROWS = [
    ("1", None, None, "AAA", 10.0, 2.0, 1.0, 2.0, "50.0", 1.0),
    # Rounding half up would give 21.3 minutes, excluding the missed game 28.3, and dividing totals an fg_pct of 42.9%.
    ("1", "2020", "regular", "AAA", 21.2, 6.2, 2.2, 5.2, "42.3", -0.2),
    ("1", "2021", "playoffs", "BBB", 40.0, 25.0, 9.0, 18.0, "50.0", 7.0),
    ("2", "2020", "regular", "BBB", 5.0, 0.0, 0.0, 0.0, "0.0", -2.0),
    ("2", "2021", "playoffs", "BBB", 8.0, 22.0, 11.0, 0.0, "1,100.0", 0.0),
    ("3", "2020", "regular", "BBB", 20.0, 6.0, 3.0, 7.0, "42.9", 0.0),
]


def build_golden_feeds() -> dict[str, list[dict]]:
    game_dates = [
        "2020-12-22",
        "2021-05-16",
        "2021-01-10",
        "2021-02-01",
        "2021-05-19",
        "2021-05-22",
    ]
    games = [
        header(str(game_id), game_date)
        for game_id, game_date in enumerate(game_dates, start=101)
    ]
    games[4]["pts_home"] = None
    return {
        "teams": [
            team(1, "10", abbreviation="AAA", arena_capacity="18000"),
            team(2, "20", abbreviation="BBB"),
        ],
        "games": [*games, {**games[0], "fg_pct_home": "0.481"}],
        "game_details": [
            line(*values[:3], **dict(zip(STAT_COLUMNS, values[3:])))
            for values in BOX_SCORES
        ],
        "player_ids": [{"player_id": player_id} for player_id in "1239"],
        "player_payloads": [
            *(response(int(player_id), player_id) for player_id in "123"),
            response(9, "9", text="<html>"),
        ],
        "seasons": [phase(*values) for values in PHASES],
        "corrections": [rule("3", "102", "FGA", "8.0")],
    }
