"""Deleting a few players' box scores does not shuffle the remaining rows."""

from __future__ import annotations

from courtledger.steps.lines import lines_of_known_players
from tests.feeds import write_landing_area
from tests.traffic import (
    BOX_SCORE_COLUMNS_PATTERN,
    UNIQUE_LINE_COUNT,
    build_mostly_clean_feeds,
    watched,
)


def test_lines_of_known_players_are_not_shuffled(spark, tmp_path):
    landing_dir = write_landing_area(tmp_path, **build_mostly_clean_feeds())
    with watched(spark) as shuffles:
        rows = shuffles.run(lines_of_known_players(spark, landing_dir))
    assert shuffles.rows_with(BOX_SCORE_COLUMNS_PATTERN) == 0
    assert len(rows) > UNIQUE_LINE_COUNT and "9" not in {row.player_id for row in rows}
