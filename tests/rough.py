"""Build a landing area with intentionally dirty data. All edge-case values below are synthetic test data."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from courtledger import schemas
from courtledger.plans.players import PROFILE_FIELDS
from tests.feeds import (
    LANDED_FEEDS,
    header,
    phase,
    response,
    rule,
    team,
    write_landing_area,
)

MISSING_VALUES = [None, "", "None"]
TEXTS = [
    *MISSING_VALUES,
    *(" ", "none", " None", "O'Neil", "'", "ünï😀", "😀" * 64, "x" * 65),
    *(
        'say "hi", then\nleave',
        "back\\",
        "a\rb",
        "a\r\nb",
        '"',
        "#1",
        "\ufeffa",
        "a\0b",
    ),
]
NUMBERS = [
    *MISSING_VALUES,
    *(
        "n/a",
        "+4.0",
        " 2.0",
        "\t2.0",
        "'2.0",
        "-2:41",
        "3.5",
        ".5",
        "5.",
        "1e1",
        "1e",
        "-0.0",
        "NaN",
        "Infinity",
    ),
    *("0x1p3", "7d", "12:345", "1,5", "٣.0", "123456789", "None'", "2\n"),
]
RATIOS = [
    *NUMBERS,
    "0.0005",
    "0.0015",
    "0.5015",
    "-0.0001",
    "1234.5678",
    "0.50",
    "0.5\n",
    "00.5",
]
DATES = [
    *MISSING_VALUES,
    "2021-02-30",
    "2021-01-30",
    "2021-1-5",
    "2020-02-29T19:00",
    "2020-11-01 x\ny",
    "2020-11-01x",
    " 2020-11-01",
]
SCORES = [
    *MISSING_VALUES,
    "99.5",
    "-0.5",
    "+100",
    "100.49",
    "1e2",
    " 100",
    "100\n",
    "999999999.5",
    "1234567890",
    "100.0",
]
CELLS = [
    None,
    "",
    0,
    "0",
    False,
    True,
    2022,
    "2022",
    "22022",
    7.25,
    [],
    {"a": 1},
    "D'Arcy",
    "é" * 64,
    "é" * 65,
    "None",
]
PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '{"resultSets":{}}',
    '{"resultSets":[[]]}',
    '{"resultSets":[]} trailing',
]
CSV_LINE_SUFFIXES = [",", ',"', ',"a"b', '"', "\\", ',""']


def write_dirty_landing_area(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy a landing area, injecting edge cases, conflicting versions, corrections on every column and hot keys."""
    feeds = {
        table.name: pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
        for table in LANDED_FEEDS
    }
    rng = random.Random(seed)
    for corrupt in (
        _corrupt_teams,
        _corrupt_games,
        _corrupt_box_scores,
        _corrupt_responses,
        _corrupt_scorer_lines,
    ):
        corrupt(feeds, rng)
    feeds["seasons"] += [
        phase("2017", "regular", "2019-02-01", "2019-02-28"),
        phase("2016", "regular", None, "2019-06-01"),
        phase("2015", "regular", "2021-05-01", "2020-05-01"),
    ]
    for rows in feeds.values():
        rng.shuffle(rows)
    return write_landing_area(output_dir, **feeds)


def _corrupt_teams(feeds: dict, dice: random.Random) -> None:
    first_team_id = feeds["teams"][0]["team_id"]
    for line_no, team_id in enumerate(
        [first_team_id, None, "", "None", "y" * 70, "y" * 65], start=-1
    ):
        values = {column: dice.choice(TEXTS) for column in schemas.TEAMS.columns[1:]}
        feeds["teams"].append(team(line_no * 1000 + 500, team_id, **values))


def _corrupt_games(feeds: dict, dice: random.Random) -> None:
    games = feeds["games"]
    edge_cases = {
        "game_date_est": DATES,
        "pts_home": SCORES,
        "pts_away": SCORES,
        "visitor_team_id": ["699017", None, "1"],
    }
    for row in dice.sample(games, 70):
        column = dice.choice(
            [*edge_cases, *edge_cases, *edge_cases, *schemas.GAME_FILE.columns[2:]]
        )
        if dice.random() < 0.4:
            games.append(
                {
                    **row,
                    "landed_at": row["landed_at"]
                    + timedelta(days=dice.choice([0, 1, 900])),
                }
            )
        row[column] = dice.choice(edge_cases.get(column, TEXTS))
    games.append(header(None, "2020-11-11", "699017", "None"))


def _corrupt_box_scores(feeds: dict, dice: random.Random) -> None:
    rows = feeds["game_details"]
    for row in dice.sample(rows, 1200):
        column = dice.choice(schemas.BOX_SCORE_FILE.columns)
        if dice.random() < 0.3:
            rows.append(
                {
                    **row,
                    "landed_at": row["landed_at"]
                    + timedelta(hours=dice.choice([-6, 0, 6, 20_000])),
                }
            )
        row[column] = dice.choice(
            RATIOS
            if column in schemas.SHOTS
            else NUMBERS if column in schemas.MEASURES else TEXTS
        )
        if dice.random() < 0.3:
            bad_value = dice.choice(
                [row[column], row[column], None, "None", "", "0.000"]
            )
            feeds["corrections"].append(
                rule(row["player_id"], row["game_id"], column.title(), bad_value)
            )
    hot_row = rows[0]
    rows += [{**row, "game_id": None} for row in dice.sample(rows, 100)]
    rows += [
        {**row, "game_id": hot_row["game_id"], "player_id": hot_row["player_id"]}
        for row in dice.sample(rows, 100)
    ]
    rows += [rows[1]] * 300
    feeds["corrections"] += [
        rule(hot_row["player_id"], hot_row["game_id"], column, "0.0")
        for column in ("blk", "STL", "fgm,fga", "")
    ]


def _corrupt_responses(feeds: dict, dice: random.Random) -> None:
    responses = feeds["player_payloads"]
    for i, row in enumerate(dice.choices(responses, k=150), start=1_000_000):
        fetched_at = row["fetched_at"] + timedelta(days=dice.choice([-1, 0, 1, 2]))
        fields = dice.sample(
            [*PROFILE_FIELDS, "FROM_YEAR", "TO_YEAR"], dice.choice([0, 1, 2])
        )
        overrides = (
            {"text": dice.choice(PAYLOADS)}
            if i % 8 == 0
            else {name: dice.choice(CELLS) for name in fields}
        )
        responses.append(response(i, row["player_id"], fetched_at, **overrides))
    responses.append(response(2_000_000, "", PERSON_ID=None))
    feeds["player_ids"] += [
        {"player_id": player_id} for player_id in (None, "", 'a,"b', " 1")
    ]


def _corrupt_scorer_lines(feeds: dict, dice: random.Random) -> None:
    for row in dice.sample(feeds["box_score_csv"], 60):
        text = row["line_text"] or ""
        row["line_text"] = dice.choice(
            [text[: dice.randrange(len(text) + 1)], text]
        ) + dice.choice(CSV_LINE_SUFFIXES)
    for row, text in zip(dice.sample(feeds["box_score_csv"], 4), (None, "", " ", ",")):
        row["line_text"] = text
