"""Upserts into a keyed table shuffle only keys with multiple versions."""

from __future__ import annotations

from courtledger import schemas
from courtledger.incremental.upserts import get_latest_box_scores_table, upsert_batch
from tests.feeds import df_from_dicts, line
from tests.traffic import (
    BOX_SCORE_COLUMNS_PATTERN,
    SHUFFLE_ROW_LIMIT,
    UNIQUE_LINE_COUNT,
    build_unique_lines,
    watched,
)


def test_new_keys_are_upserted_and_read_without_shuffle(spark, tmp_path):
    table = get_latest_box_scores_table(spark, str(tmp_path))
    with watched(spark) as shuffles:
        for lines in (
            build_unique_lines()[:100],
            [*build_unique_lines()[100:], line("1000", "10", "1", pts="2.0")],
        ):
            upsert_batch(table, df_from_dicts(spark, schemas.LANDED_BOX_SCORES, lines))
        rows = shuffles.run(table.read())
    assert (
        shuffles.rows_with(BOX_SCORE_COLUMNS_PATTERN) < SHUFFLE_ROW_LIMIT
        and len(rows) == UNIQUE_LINE_COUNT
    )
    assert [(row.game_id, row.player_id) for row in rows if row.pts == "2.0"] == [
        ("1000", "1")
    ]
