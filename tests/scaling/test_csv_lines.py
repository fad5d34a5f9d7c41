"""The CSV reader compresses its single materialized copy of the input lines."""

from __future__ import annotations

from courtledger.schemas import Table, text
from courtledger.sources.csv_files import scan_csv
from tests.feeds import listed


def test_numbered_lines_are_stored_with_zstd_compression(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("id,points\n1,20\n")
    df = scan_csv(spark, str(tmp_path), Table("scores", text("id points")))
    assert {file.split(".")[-2] for file in df.inputFiles()} == {"zstd"}
    assert listed(df.select("id", "points")) == [("1", "20")]
