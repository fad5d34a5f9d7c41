"""Conflict alerts compare only records with duplicate keys."""

from __future__ import annotations

from courtledger import schemas
from courtledger.streaming.monitors import ConflictAlerts
from tests.feeds import NOON, df_from_dicts, line, listed
from tests.traffic import SHUFFLE_ROW_LIMIT, build_unique_lines, watched


def test_digests_of_unique_keys_are_not_shuffled(spark, tmp_path):
    job = ConflictAlerts(spark, str(tmp_path))
    with watched(spark) as shuffles:
        for batch_id, lines in enumerate(
            [build_unique_lines(), [line("1000", "10", "1", pts="2.0")]]
        ):
            job.store_batch(
                job.prepare(df_from_dicts(spark, schemas.LANDED_BOX_SCORES, lines)),
                batch_id,
            )
    assert shuffles.rows_with("digest") < SHUFFLE_ROW_LIMIT
    assert listed(job.result()) == [("1000", "1", 2, NOON, NOON)]
