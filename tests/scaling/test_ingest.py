"""Ingestion compares only potential duplicates when deduplicating."""

from __future__ import annotations

from courtledger import schemas
from courtledger.streaming.ingest import BoxScoreIngest
from tests.feeds import df_from_dicts
from tests.traffic import (
    SHUFFLE_ROW_LIMIT,
    UNIQUE_LINE_COUNT,
    build_unique_lines,
    watched,
)


def test_new_records_are_staged_without_shuffle(spark, tmp_path):
    job = BoxScoreIngest(spark, str(tmp_path))
    with watched(spark) as shuffles:
        for batch_id, lines in enumerate(
            [build_unique_lines(), build_unique_lines()[:2]]
        ):
            job.store_batch(
                job.prepare(df_from_dicts(spark, schemas.LANDED_BOX_SCORES, lines)),
                batch_id,
            )
    assert (
        shuffles.rows_with("line:|digest") < SHUFFLE_ROW_LIMIT
        and job.result().count() == UNIQUE_LINE_COUNT
    )
