"""Incrementally updated tables must match a full rebuild from all batches."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from courtledger import schemas
from courtledger.incremental.upserts import (
    apply_corrections,
    get_latest_box_scores_table,
    get_latest_games_table,
    upsert_batch,
)
from tests.feeds import NOON, df_from_dicts, header, line, listed, rule

LATER = NOON + timedelta(days=400)


def collect_changed_rows(changes_df) -> list[tuple]:
    return listed(
        changes_df.filter("change_type != 'same'").select(
            "player_id", "season", "change_type"
        )
    )


def test_upsert_keeps_latest_game_header_regardless_of_batch_order(spark, tmp_path):
    batches = [
        [
            header("1", pts_home="9"),
            header(None),
            header("2", landed_at=LATER, game_status_text="x" * 65),
        ],
        [
            header("1", pts_home="1", landed_at=LATER),
            header("2", pts_home="5", pts_away="1"),
        ],
        [header("2", pts_home="4", pts_away="9")],
    ]
    for scenario, order in {
        "forwards": [0, 1, 2],
        "backwards-with-a-replay": [2, 1, 0, 2],
    }.items():
        table = get_latest_games_table(spark, str(tmp_path / scenario))
        for batch_index in order:
            upsert_batch(
                table, df_from_dicts(spark, schemas.LANDED_GAMES, batches[batch_index])
            )
        actual = listed(table.read().select("game_id", "pts_home", "pts_away"))
        assert actual == [
            ("1", "1", "90.0"),
            ("2", "5", "1"),
            ("None", "100.0", "90.0"),
        ]


def test_corrections_delete_box_scores_and_replay_does_not_restore_older_versions(
    spark, tmp_path
):
    lines = [
        line("1", "10", "a", fga="7.0"),
        line("1", "10", "a", fga="8.0", landed_at=LATER),
    ]
    lines += [
        line("1", "10", "b", mins=""),
        line("1", "10", "c", fga="8.0"),
        line("1", "10", None),
    ]
    rules = [
        rule("a", "1", "FGA", "8.0"),
        rule("b", "1", "mins", None),
        rule("c", "1", "fga", "8"),
        rule(None, "1", "fga", "0.0"),
    ]
    table = get_latest_box_scores_table(spark, str(tmp_path))
    batch_df = df_from_dicts(spark, schemas.LANDED_BOX_SCORES, lines)
    upsert_batch(table, batch_df)
    apply_corrections(table, df_from_dicts(spark, schemas.CORRECTIONS, rules))
    upsert_batch(table, batch_df)
    assert listed(table.read().select("player_id")) == [("None",), ("c",)]
