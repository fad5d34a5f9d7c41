"""The feed health monitor shuffles only the games referenced by each micro-batch."""

from __future__ import annotations

from datetime import date

from courtledger import schemas
from courtledger.streaming.monitors import WINDOW_DAYS, FeedHealth
from tests.feeds import df_from_dicts, line, df_from_tuples
from tests.traffic import watched


def test_small_batch_does_not_shuffle_entire_games_table(spark, tmp_path):
    games_df = df_from_tuples(
        spark,
        "game_id string, game_date_est date",
        [(str(n), date(2021, 1, 10)) for n in range(300)],
    )
    job = FeedHealth(spark, str(tmp_path / "store"), games_df)
    lines = [
        line("7", "10", "1"),
        line("7", "10", "2", pts="9" * 9),
        line("unlisted", "10", "1"),
    ]
    with watched(spark) as shuffles:
        job.store_batch(
            job.prepare(df_from_dicts(spark, schemas.LANDED_BOX_SCORES, lines)), 0
        )
    assert shuffles.rows_with("game_date_est") <= 1
    assert [tuple(window_row)[1:] for window_row in job.result().collect()] == [
        (3, 1, 1, 1)
    ] * WINDOW_DAYS
