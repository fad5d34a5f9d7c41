"""The CSV reader materializes only multiline records. Test data is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest

from courtledger.schemas import Table, text
from courtledger.session import session_settings
from courtledger.sources import workspace
from courtledger.sources.csv_files import scan_csv

NOTES = Table("notes", text("id note"))
EDGE_CASE_LINES = ['a,"three', "plain", 'lines"', 'b,"cut off']


def write_notes(path: Path, lines: list[str]) -> None:
    content = "\n".join(["id,note", *lines]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.mark.parametrize("name", ["notes.csv", "notes.csv.gz"])
def test_scratch_data_is_much_smaller_than_input_file(
    spark, tmp_path, monkeypatch, name
):
    rng = random.Random(3)
    path = tmp_path / name
    scratch_dir = tmp_path / "scratch"
    write_notes(
        path,
        [
            *EDGE_CASE_LINES,
            *(f'{i},"{rng.randbytes(40).hex()}"' for i in range(20_000)),
        ],
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(scratch_dir))
    assert scan_csv(spark, str(path), NOTES).count() == 20_002
    assert (
        0
        < sum(part.stat().st_size for part in scratch_dir.rglob("*.parquet"))
        < path.stat().st_size / 20
    )


@pytest.mark.parametrize("suffix", ["csv", "csv.gz"])
def test_line_numbers_are_stable_when_split_config_changes_after_scan(
    spark, tmp_path, suffix
):
    lines = [*(f"{i},x" for i in range(300)), *EDGE_CASE_LINES]
    records = [(i + 2, str(i), "x", None) for i in range(300)]
    records += [
        (302, "a", "three\nplain\nlines", None),
        (305, None, None, "bad_quotes"),
    ]
    for file_index in range(3):
        write_notes(tmp_path / f"{file_index}.{suffix}", lines)
    expected = [
        (305 * file_index + line_no, *rest)
        for file_index in range(3)
        for line_no, *rest in records
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        scanned_df = scan_csv(spark, str(tmp_path), NOTES)
    with session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = (
            scanned_df.select("line_no", *NOTES.columns, "record_fault")
            .orderBy("line_no")
            .collect()
        )
    assert list(map(tuple, actual)) == expected
