from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtledger.llm import key_ranges
from courtledger.llm.key_ranges import MAX_SKEW_FACTOR, sort_key, compute_key_ranges
from courtledger.llm.reports import shard_layout
from courtledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import uses_python_udf, table


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_report_has_size_and_checksum_for_every_document(
    spark, corpus_folder, corpus_texts
):
    report = shard_layout(spark, corpus_folder)
    rows = report.collect()
    data = {doc_id: (text or "").encode() for doc_id, text in corpus_texts.items()}
    assert sorted(row[:4] for row in rows) == [
        (n, len(raw) + 8, zlib.crc32(raw), "bytes") for n, raw in data.items()
    ]
    assert_contiguous_slots(rows)
    assert not uses_python_udf(report)


def test_shards_are_balanced_key_ranges_despite_hot_key(spark):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 7, hash(id)) AS key", "id % 97 AS size"
    )
    rows = sorted(
        assign_shards(df, 7, ["key"]).collect(), key=lambda row: (row.key, row.id)
    )
    end_offsets = list(accumulate(row.size for row in rows))
    midpoints = (end - row.size / 2 for row, end in zip(rows, end_offsets))
    assert [row.shard for row in rows] == [
        min(int(midpoint / end_offsets[-1] * 7), 6) for midpoint in midpoints
    ]
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert_contiguous_slots(rows)
    shard_sizes = sum((Counter({row.shard: row.size}) for row in rows), Counter())
    assert len(shard_sizes) == 7 and all(
        abs(size - end_offsets[-1] / 7) < 97 for size in shard_sizes.values()
    )


def test_splits_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_RANGE", 2)
    ranges = compute_key_ranges(spark.range(50_000), sort_key("id"), F.lit(1), 200)
    assert sum(ranges.rows) == 50_000 and max(ranges.rows) <= MAX_SKEW_FACTOR * 250 + 1


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 10, "a", "b"),
        ("k", None, "a", "b"),
        ("k", -4, "a", "b"),
        ("z", 5, "a", "b"),
        ("z", 5, "a", "b"),
    ]
    sharded_df = assign_shards(
        table(spark, rows, "key string, size long, SHARD string, _row string"),
        2,
        ["key"],
    )
    assert sharded_df.columns == ["key", "size", "shard", "_row", "slot"]
    assignments = sorted(
        (row.shard, row.slot, row.key, row["_row"]) for row in sharded_df.collect()
    )
    assert assignments == [
        (0, 0, None, "b"),
        (1, 0, "k", "b"),
        (1, 1, "k", "b"),
        (1, 2, "z", "b"),
        (1, 3, "z", "b"),
    ]


def test_handles_zero_total_size_and_empty_input(spark):
    df = table(spark, [(1, 0), (2, 0)], "key int, size long")
    assert sorted(row[2:] for row in assign_shards(df, 3, ["key"]).collect()) == [
        (0, 0),
        (0, 1),
    ]
    assert assign_shards(df.limit(0), 3, ["key"]).collect() == []


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).withColumn("size", F.lit(1)), 3, [-F.col("id")]),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out" / "shard=1").glob("*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == list(range(59, 29, -1))
