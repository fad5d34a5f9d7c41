"""Streaming season averages shuffle only revised box scores."""

from __future__ import annotations

from courtledger import schemas
from courtledger.streaming.averages import SeasonAverages
from tests.feeds import df_from_dicts, line, listed
from tests.traffic import SHUFFLE_ROW_LIMIT, build_unique_lines, watched


def test_unrevised_box_scores_are_aggregated_without_being_shuffled(spark, tmp_path):
    games = [
        {"game_id": game_id, "season": "2020"}
        for game_id in {row["game_id"] for row in build_unique_lines()}
    ]
    job = SeasonAverages(
        spark, str(tmp_path), df_from_dicts(spark, schemas.GAME_BASICS, games)
    )
    second_batch = [
        line("1000", "10", "1", pts="50.0"),
        line("unknown", "10", "1", pts="9.0"),
    ]
    with watched(spark) as shuffles:
        for batch_id, lines in enumerate([build_unique_lines(), second_batch]):
            job.store_batch(
                job.prepare(df_from_dicts(spark, schemas.LANDED_BOX_SCORES, lines)),
                batch_id,
            )
    assert shuffles.rows_with("landed_at") < SHUFFLE_ROW_LIMIT
    averages = listed(job.result().select("player_id", "games", "pts"))
    assert averages == [("1", 100, 0.5), ("2", 100, 0.0), ("3", 100, 0.0)]
