"""Tests that compare response parsing with Python's JSON parser on synthetic payloads, many deliberately corrupted."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.functions import json_cells
from courtledger.plans.players import (
    validate_responses,
    get_latest_players,
    player_records,
)
from courtledger.plans.result_sets import explode_response_cells
from tests.feeds import NOON, df_from_dicts, listed, payload, response

JSON_SCALARS = [
    *(
        "0",
        "-0",
        "1.50",
        "1e2",
        "-3.25E-7",
        "12345678901234567890123",
        "true",
        "false",
        "null",
    ),
    *(
        '""',
        '"0"',
        '":"',
        '"1:"',
        '"true"',
        '"[1]"',
        '"end"',
        r'"a\"b\\"',
        r'"\u017d\ud83d\ude00\n"',
        '"é 12 $1"',
    ),
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def try_parse_json(text: str | None) -> list:
    """Return the parsed document in a single-element list, or an empty list if the text is not valid JSON."""

    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        return [
            json.loads(
                text,
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
                parse_constant=reject_constant,
            )
        ]
    except (TypeError, ValueError):
        return []


def get_cell_type_and_value(cell: object) -> tuple[str, str | None]:
    if isinstance(cell, bool):
        return "boolean", json.dumps(cell)
    if isinstance(cell, str):
        return "number" if isinstance(cell, RawJsonNumber) else "string", str(cell)
    return "null" if cell is None else "nested", None


def expected_cells(response_id: int, text: str | None) -> list[tuple]:
    def get_array_field(value: object, name: str) -> list:
        field = value.get(name) if isinstance(value, dict) else None
        return field if isinstance(field, list) else []

    cells = []
    for set_no, result_set in enumerate(
        get_array_field(next(iter(try_parse_json(text)), None), "resultSets")
    ):
        for row_no, row in enumerate(get_array_field(result_set, "rowSet")):
            name = result_set["name"] if type(result_set.get("name")) is str else None
            pairs = zip(
                get_array_field(result_set, "headers"),
                row if isinstance(row, list) else [],
            )
            by_header = {header: cell for header, cell in pairs if type(header) is str}
            cells += [
                (
                    response_id,
                    set_no,
                    row_no,
                    header,
                    name,
                    *get_cell_type_and_value(cell),
                )
                for header, cell in by_header.items()
            ]
    return cells


def generate_payloads(count: int) -> list[str | None]:
    rng = random.Random(3)

    def make_array(make_element, length_limit: int = 5) -> str:
        if rng.random() < 0.07:
            return rng.choice([*JSON_SCALARS, "{}"])
        return (
            "["
            + rng.choice([",", " ,\n"]).join(
                make_element() for _ in range(rng.randrange(length_limit))
            )
            + "]"
        )

    def make_result_set() -> str:
        headers = make_array(
            lambda: rng.choice(['"A"', '"a"', '"B"', '"C"', *JSON_SCALARS[6:12]])
        )
        rows = make_array(
            lambda: make_array(
                lambda: rng.choice([*JSON_SCALARS, "[1,[2]]", '{"k":1}'])
            )
        )
        return rng.choice(
            [
                f'{{"name":{rng.choice(JSON_SCALARS)},"headers" : {headers},"rowSet":{rows}}}'
            ]
            * 9
            + ["[]"]
        )

    def corrupt(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        token = rng.choice(
            ['"', "'", ",", "0", ":", "]", "}", "\\", "\n", "-", ".", "NaN", ',"end"]']
        )
        return rng.choice(
            [
                text[:pos],
                text[:pos] + token + text[pos:],
                text[:pos] + text[pos + 1 :],
                text + token,
            ]
        )

    well_formed = [
        f'{{"n":1,"resultSets":{make_array(make_result_set, 4)}}}' for _ in range(count)
    ]
    edge_cases = [
        None,
        "",
        " ",
        "1,2",
        "{1:2}",
        "{}{}",
        '1,"end"]',
        '1,"end',
        "[1,]",
        "01",
        "-Infinity",
        "\ufeff{}",
        "'a'",
    ]
    return [
        *well_formed,
        *map(corrupt, well_formed),
        *edge_cases,
        *JSON_SCALARS,
        "<html>" + '\\"x ' * 15_000,
    ]


def create_responses_df(spark, texts):
    return df_from_dicts(
        spark,
        schemas.PLAYER_PAYLOADS,
        [response(i, "1", text=text) for i, text in enumerate(texts)],
    )


def test_is_complete_matches_python_json_parser(spark):
    texts = generate_payloads(1500)
    is_complete = json_cells.is_complete(json_cells.parse_response(F.col("payload")))
    actual = dict(
        create_responses_df(spark, texts).select("payload", is_complete).collect()
    )
    assert actual == {text: bool(try_parse_json(text)) for text in texts}


def test_cells_preserve_type_and_original_text(spark):
    texts = generate_payloads(1500)
    expected = [
        cell for i, text in enumerate(texts) for cell in expected_cells(i, text)
    ]
    assert len(expected) > 2000
    assert listed(explode_response_cells(create_responses_df(spark, texts))) == sorted(
        expected, key=lambda cell: cell[:4]
    )


def test_validation_classifies_each_error_type(spark):
    expected = {
        "<html>": "not_json",
        payload(1)[:-1]: "not_json",
        payload(1) + "x": "not_json",
        "null": "no_row",
        '{"resultSets":[{"headers":[],"rowSet":[]}]}': "no_row",
        '{"resultSets":[{"headers":[],"rowSet":[[]]}]}': "missing_field",
        payload(1).replace("SCHOOL", "School"): "missing_field",
        payload(1, JERSEY=True): "bad_value",
        payload(1, SCHOOL=["x" * 99]): "bad_value",
        payload(1, TO_YEAR=2022.0): "bad_value",
        payload(1, FROM_YEAR="12345"): "bad_value",
        payload(1, SCHOOL="é" * 65): "too_long",
        payload(
            1,
            BIRTHDATE="😀" * 128,
            SCHOOL=None,
            FROM_YEAR=0.0,
            TO_YEAR=False,
            UNUSED=[True],
        ): "usable",
    }
    assert (
        dict(
            validate_responses(create_responses_df(spark, expected))
            .select("payload", "verdict")
            .collect()
        )
        == expected
    )


def test_players_use_latest_usable_response_per_known_id(spark):
    later = NOON + timedelta(days=1)
    responses = [
        response(1, "1", JERSEY="0", LAST_NAME="O'Hara"),
        response(2, "2", JERSEY=0, FROM_YEAR=2022),
        response(3, "3", later, JERSEY="new", TO_YEAR=2023),
        response(4, "3", JERSEY="old"),
        response(5, "3", later, text="<html>"),
        response(6, "4", JERSEY="first"),
        response(7, "4", JERSEY=7.5, TO_YEAR=None),
        response(8, "5", PERSON_ID=50),
        response(9, "unlisted"),
    ]
    ids_df = df_from_dicts(
        spark,
        schemas.PLAYER_IDS,
        [{"player_id": player_id} for player_id in [*"112345", None]],
    )
    records_df = player_records(
        validate_responses(df_from_dicts(spark, schemas.PLAYER_PAYLOADS, responses)),
        ids_df,
        2022,
    )
    assert listed(
        get_latest_players(records_df).select(
            "player_id", "last_name", "jersey", "experience", "status"
        )
    ) == [
        ("1", "O Hara", "0", "7", "active"),
        ("2", "x", "None", "None", "active"),
        ("3", "x", "new", "8", "retired"),
        ("4", "x", "7.5", "None", "retired"),
        ("50", "x", "x", "7", "active"),
    ]
