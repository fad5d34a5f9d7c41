"""End-to-end tests for the batch jobs: output, idempotency and state after a failure."""

from __future__ import annotations

import csv
import json
import os
import re
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

import courtledger
from courtledger import schemas
from courtledger.operators.checks import ConstraintError
from courtledger.plans.defaults import KNOWN_BAD_VERSIONS, PHASES
from courtledger.plans.feeds import FILE_NAMES
from courtledger.plans.gate import strict_refresh
from courtledger.plans.league import League
from courtledger.plans.resume import RefreshAttempt, retired_folders
from tests.feeds import LANDED_FEEDS, header, line, listed, write_landing_area
from tests.golden import SEASON_COLUMNS, SEASON_ROWS, build_golden_feeds

PUBLISHED_TABLE_NAMES = sorted(table.name for table in schemas.PUBLISHED_TABLES)


def build_golden_league(spark, folder, **extra_rows) -> League:
    feeds = {
        name: rows + extra_rows.get(name, [])
        for name, rows in build_golden_feeds().items()
    }
    return League.landed(spark, write_landing_area(folder, **feeds))


def collect_season_rows(database) -> list[tuple]:
    return listed(
        database.scan_table(schemas.SEASON_STATS.name).select(*SEASON_COLUMNS)
    )


def write_golden_files(folder) -> str:
    feeds = build_golden_feeds()
    responses = (
        json.dumps(row, default=datetime.isoformat)
        for row in feeds.pop("player_payloads")
    )
    (folder / FILE_NAMES["player_payloads"]).write_text("\n".join(responses))
    for table in LANDED_FEEDS:
        if table.name in feeds:
            columns = table.without("line_no", "landed_at").columns
            with open(folder / FILE_NAMES[table.name], "w", newline="") as file:
                csv.writer(file).writerows(
                    [
                        map(str.upper, columns),
                        *(map(row.get, columns) for row in feeds[table.name]),
                    ]
                )
    return str(folder)


def test_computes_season_averages_from_source_files(spark, tmp_path):
    assert (
        listed(
            League.from_files(spark, write_golden_files(tmp_path)).season_stats.select(
                *SEASON_COLUMNS
            )
        )
        == SEASON_ROWS
    )


def test_strict_refresh_publishes_only_when_all_checks_pass(spark, database, tmp_path):
    report = strict_refresh(
        build_golden_league(spark, tmp_path / "sound"), database
    ).collect()
    assert len(report) == 9 and {(row.violations, row.published) for row in report} == {
        (0, True)
    }
    assert collect_season_rows(database) == SEASON_ROWS

    invalid_league = build_golden_league(
        spark,
        tmp_path / "flawed",
        games=[header("in two phases", "2021-03-08")],
        game_details=[
            line("unknown", "10", "1"),
            line("103", "20", "2", mins="123456789"),
            line("104", "20", "2"),
        ],
    )
    strict_refresh(invalid_league, database)
    failed_checks_df = database.quarantine.scan_table("check_report").filter(
        "violations > 0"
    )
    assert listed(failed_checks_df) == [
        ("box_game", 1, False),
        ("box_width", 1, False),
        ("game_key", 1, False),
    ]
    assert collect_season_rows(database) == SEASON_ROWS


def test_resumed_refresh_reuses_only_tables_with_unchanged_inputs(
    spark, database, tmp_path
):
    interrupted_attempt = RefreshAttempt(
        build_golden_league(
            spark, tmp_path / "first", games=[header("101", pts_home="1")]
        ),
        database,
    )
    for table in schemas.PUBLISHED_TABLES[:5]:
        interrupted_attempt.finish(table)
    interrupted_attempt.build.write(schemas.SEASON_STATS)
    assert database.table_names() == []
    assert any(
        "player_team_season_stats" in folder for folder in retired_folders(database)
    )

    report = RefreshAttempt(
        build_golden_league(spark, tmp_path / "second"), database
    ).run()
    assert listed(report) == [
        ("game_basics", 6, 2),
        ("player_basics", 3, 1),
        ("player_game_stats", 9, 2),
        ("player_team_season_stats", 6, 2),
        ("seasons", 8, 1),
        ("teams", 2, 1),
    ]
    assert (
        collect_season_rows(database) == SEASON_ROWS
        and database.retired_folders() == []
    )


def test_falls_back_to_default_calendar_and_correction_rules(spark, tmp_path):
    league = League.landed(spark, str(tmp_path))
    assert [tuple(map(str, row)) for row in league.calendar.collect()] == list(PHASES)
    assert listed(league.corrections) == sorted(KNOWN_BAD_VERSIONS)
    with pytest.raises(FileNotFoundError):
        League.landed(spark, str(tmp_path / "mistyped")).raw(schemas.SEASONS)
