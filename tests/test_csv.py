"""Tests for CSV file and line parsing. Test data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import csv
import random

import pytest

from courtledger import schemas
from courtledger.plans.league import League
from courtledger.plans.scorer_files import filter_corrupt_lines, validate_lines
from courtledger.plans.staging import validate_and_stage
from courtledger.session import session_settings
from courtledger.sources.csv_files import scan_csv, scan_key_list
from tests.feeds import df_from_dicts, listed

CSV_TABLE = schemas.Table("layout", schemas.text("id a b", width=8))
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "6000"}


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_fields_round_trip_across_splits_regardless_of_header(spark, tmp_path, ending):
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\r\n", "\r", "\\", " ", "\t", "#", "'", "é😀", "x"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3000)
    ]
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([["b", "TO", "id"], *records])
    expected = [(*(field or None for field in record), None) for record in records]
    with session_settings(spark, SMALL_SPLITS_CONF):
        scanned_df = scan_csv(spark, str(tmp_path), CSV_TABLE)
    assert len(scanned_df.inputFiles()) > 5
    assert (
        list(
            map(
                tuple,
                scanned_df.orderBy("line_no")
                .select(*CSV_TABLE.columns, "record_fault")
                .collect(),
            )
        )
        == expected
    )


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    lines = [
        "h,h,h",
        '1,"cut off',
        "2,a,b",
        '3,"x,y",b',
        '4,"cut off',
        "5,a,b",
        '6,"',
        '7,"two',
        'lines",b',
    ]
    lines += ['8,"a"b,c', '9,"', '",b', '10,"', '",b', '11,a,"at the end']
    (tmp_path / "file.csv").write_text("\n".join(lines))
    rows = (
        validate_and_stage(scan_csv(spark, str(tmp_path), CSV_TABLE), CSV_TABLE)
        .orderBy("line_no")
        .collect()
    )
    assert [row.id for row in rows if row.reason != "bad_quotes"] == [
        "2",
        "3",
        "5",
        "7",
        "9",
        "10",
    ]
    malformed = [
        (row.line_no, row.faulty_record) for row in rows if row.reason == "bad_quotes"
    ]
    assert malformed == [
        (2, '1,"cut off'),
        (5, '4,"cut off'),
        (7, '6,"'),
        (10, '8,"a"b,c'),
        (15, '11,a,"at the end'),
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ('PLAYER_ID\n1\n"2\n3', "line 3: bad quotes"),
        ("ID\n1", "no column"),
        ("PLAYER_ID\r1\r2", "carriage returns"),
    ],
)
def test_malformed_key_list_raises_value_error(spark, tmp_path, text, problem):
    (tmp_path / "ids.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match=problem):
        scan_key_list(spark, str(tmp_path), "player_id")


def test_short_records_are_padded_and_oversized_records_are_rejected(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(
        b"h,h,h\r\n1,\"a,b,c\"\r\n2,a,b,\r\n3,O'Hara,\r\n4,it's too long,b\r\n"
    )
    validated_df = validate_and_stage(
        scan_csv(spark, str(tmp_path), CSV_TABLE), CSV_TABLE
    )
    assert listed(validated_df.select("id", "a", "b", "reason")) == [
        ("1", "a,b,c", "None", None),
        ("2", "a", "b", "too_many_fields"),
        ("3", "O Hara", "None", None),
        ("4", "it's too long", "b", "too_long"),
    ]


def test_scan_key_list_selects_column_by_header_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "ids.csv").write_text(
        'NAME,PLAYER_ID\n"Doe, Jo",7\nDoe,7\nNobody,\nBlank,""\n'
    )
    assert listed(scan_key_list(spark, str(tmp_path), "player_id")) == [
        (None,),
        ("",),
        ("7",),
        ("7",),
    ]


def test_team_deduplication_keeps_first_record_across_splits(spark, tmp_path):
    lines = [f"00,{i % 500},,,A'{i},{i},,,,,,,," for i in range(5000)]
    (tmp_path / "teams.csv").write_text("\n".join(["header", *lines]))
    with session_settings(spark, SMALL_SPLITS_CONF):
        teams = League.from_files(spark, str(tmp_path)).teams.collect()
    assert len(teams) == 500
    assert all(
        team.nickname == team.team_id and team.abbreviation == f"A'{team.team_id[0]}"
        for team in teams
    )
    assert all(team.arena_capacity is None and team.city == "" for team in teams)


def test_scorer_line_parsing_matches_strict_csv_reader(spark):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(['"', '"', ",", ",", "x", " ", "\\", "'"], k=rng.randint(1, 8))
        )
        for _ in range(3000)
    ]

    def build_expected_row(text: str) -> tuple:
        try:
            fields = next(csv.reader([text], strict=True))
        except csv.Error:
            return "bad_quotes", *[None] * 29
        return (
            "loaded",
            *(field.replace("'", " ") or "None" for field in fields),
            *["None"] * (29 - len(fields)),
        )

    lines = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=2)
    ]
    validated_rows = listed(
        validate_lines(df_from_dicts(spark, schemas.SCORER_LINES, lines))
    )
    assert [row[3:] for row in validated_rows] == [
        build_expected_row(text) for text in texts
    ]


def test_corrupt_scorer_lines_preserve_line_number_and_text(spark):
    texts = [
        '"a header may be anything',
        None,
        "",
        "," * 28,
        "," * 29,
        "," * 9 + "123456789",
        '"' + 'x""' * 20_000,
    ]
    lines = [
        {"file_id": 4, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]
    assert listed(
        filter_corrupt_lines(
            validate_lines(df_from_dicts(spark, schemas.SCORER_LINES, lines))
        )
    ) == [
        (4, 5, texts[4], "too_many_fields"),
        (4, 6, texts[5], "too_long"),
        (4, 7, texts[6], "bad_quotes"),
    ]
