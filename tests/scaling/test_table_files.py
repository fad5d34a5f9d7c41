"""Table files store values only for the columns in the table's own schema."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq

from courtledger import schemas
from courtledger.plans.staging import validate_and_stage
from tests.feeds import NOON, df_from_dicts, line, listed


def test_valid_rows_are_compressed_and_have_null_quarantine_columns(spark, database):
    raw_df = df_from_dicts(
        spark,
        schemas.LANDED_BOX_SCORES,
        [line("1", "10", "1"), line("1", "10", "2", pts="9" * 9)],
    )
    valid, rejected = database.write_judged(
        validate_and_stage(raw_df, schemas.BOX_SCORE_FILE), schemas.BOX_SCORE_FILE
    )
    (parquet_file,) = (
        pq.ParquetFile(urlparse(path).path) for path in valid.read(spark).inputFiles()
    )
    assert parquet_file.read(["player_id", "landed_at"]).to_pylist() == [
        {"player_id": "1", "landed_at": None}
    ]
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert listed(rejected.read(spark).select("player_id", "landed_at", "reason")) == [
        ("2", NOON, "too_long")
    ]
