"""Tests that proposed correction rules resolve conflicts and agree with manually written rules."""

from __future__ import annotations

from datetime import timedelta
from courtledger.audits.corrections import propose_corrections
from courtledger.operators.aggregates import duplicate_keys
from courtledger.operators.corrections import apply_corrections
from courtledger.schemas import BOX_SCORE_KEY
from tests.feeds import NOON, header, line, listed, rule, write_landing_area


def test_evidence_is_applied_in_priority_order(spark, tmp_path):
    later = {"landed_at": NOON + timedelta(hours=1)}
    free_throw = {"ftm": "1.0", "fta": "1.0", "ft_pct": "1.0", "pts": "1.0"}
    versions_by_player = {
        "a": (
            line("1", "10", "a", reb="5.0"),
            line("1", "99", "a", reb="5.0", **later),
        ),
        "b": (line("1", "10", "b"), line("1", "10", "b", dreb="2.0", **later)),
        "c": (
            line("1", "20", "c", **free_throw),
            line("1", "20", "c", mins=None, **later),
        ),
        "d": (line("1", "10", "d", **later), line("1", "10", "d", blk="1.0")),
        "resolved": (
            line("1", "10", "resolved"),
            line("1", "10", "resolved", blk="1.0"),
        ),
        "alike": (
            line("1", "10", "alike", mins=None),
            line("1", "10", "alike", mins=None, pts="7.0"),
        ),
    }
    landing_dir = write_landing_area(
        tmp_path,
        games=[header("1", pts_away="1")],
        game_details=[
            version for versions in versions_by_player.values() for version in versions
        ],
        corrections=[rule("resolved", "1", "blk", "1.0")],
    )
    assert listed(propose_corrections(spark, landing_dir)) == [
        ("a", "1", "TEAM_ID", "99", "10", "plays_in_game"),
        ("b", "1", "DREB", "2.0", "0.0", "adds_up"),
        ("c", "1", "FGA", None, "0.0", "fits_final_score"),
        ("d", "1", "BLK", "1.0", "0.0", "landed_later"),
    ]
