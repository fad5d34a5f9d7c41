"""The foreign key check on corrections does not shuffle every box score key."""

from __future__ import annotations

from courtledger.audits.raw_feeds import foreign_key_violations
from tests.feeds import rule, write_landing_area
from tests.traffic import SHUFFLE_ROW_LIMIT, build_unique_lines, watched


def test_only_keys_referenced_by_correction_rules_are_shuffled(spark, tmp_path):
    rules = [rule(player, "1000", "pts", "1.0") for player in ("1", "7", "7", None)]
    landing_dir = write_landing_area(
        tmp_path, game_details=build_unique_lines(), corrections=rules
    )
    with watched(spark) as shuffles:
        violations = shuffles.run(
            foreign_key_violations(spark, landing_dir).filter(
                "check_name = 'correction_box'"
            )
        )
    assert shuffles.rows_with("game_id.*player_id") < SHUFFLE_ROW_LIMIT
    assert [tuple(row) for row in violations] == [("correction_box", "1000", "7", 2)]
