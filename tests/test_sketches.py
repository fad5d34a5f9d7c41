"""Tests that compare sketch-based estimates with exact counts."""

from __future__ import annotations

from datetime import timedelta

import numpy as np

from courtledger import schemas
from courtledger.audits import sketches
from tests.feeds import NOON, df_from_dicts, line, listed


def test_distinct_counts_are_within_five_percent(spark, sample_folder, sample_sql):
    exact_counts = sample_sql.query(
        """SELECT team_id, date_trunc('month', landed_at)::DATE AS month_start, count(*) AS box_rows,
                  count(DISTINCT player_id) AS players, count(DISTINCT game_id) AS games
           FROM game_details WHERE game_id <> '' AND team_id <> '' AND player_id <> ''
           GROUP BY GROUPING SETS (team_id, month_start, ())"""
    ).to_pylist()
    estimates = {
        (row.team_id, row.month_start): row
        for row in sketches.approx_distinct_players(spark, sample_folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        row = estimates[expected["team_id"], expected["month_start"]]
        assert row.grain == (
            "team" if row.team_id else "month" if row.month_start else "all"
        )
        assert row.box_rows == expected["box_rows"]
        assert all(
            abs(row[name] - expected[name]) <= max(2, 0.05 * expected[name])
            for name in ("players", "games")
        )


def test_sketches_merge_across_batches_without_double_counting(spark, database):
    batches = [line("1", "10", "a"), line("1", "10", "")], [
        line("2", "10", "a", landed_at=NOON + timedelta(40))
    ]
    for batch in batches:
        sketches_df = sketches.build_id_sketches(
            df_from_dicts(spark, schemas.LANDED_BOX_SCORES, batch)
        )
        stored_df = database.append_table(sketches_df, sketches.ID_SKETCHES)
    estimates_df = sketches.estimate_distinct_ids(stored_df).select(
        "grain", "box_rows", "players", "games"
    )
    assert listed(estimates_df) == [
        ("all", 2, 1, 2),
        ("month", 1, 1, 1),
        ("month", 1, 1, 1),
        ("team", 2, 1, 2),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_count = 200_000
    box_scores_df = spark.range(row_count, numPartitions=5).selectExpr(
        "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'too light' ELSE string(id) END AS game_id",
        "CASE WHEN id % 4 = 0 THEN 'touring' END AS team_id",
        "string(NULL) AS player_id",
    )
    actual = listed(sketches.find_heavy_hitters(box_scores_df))
    assert [(column, value, total) for column, value, _, total in actual] == [
        ("game_id", "", row_count),
        ("team_id", "touring", row_count),
    ]
    assert np.allclose(
        [row[2] for row in actual],
        [row_count / 200, row_count / 4],
        rtol=0,
        atol=row_count / 1000,
    )
