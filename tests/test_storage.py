"""Tests for catalog tables, keyed tables, exports, JDBC and the shared workspace directory."""

from __future__ import annotations

import gc
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtledger.operators.layout import spread
from courtledger.schemas import Field, Table, text
from courtledger.sources import filesystem
from courtledger.sources.catalog import Database, NotStoredError
from courtledger.sources.commits import (
    BY_GAME,
    AppendTable,
    KeyedTable,
    latest_export_path,
    write_export,
)
from courtledger.sources.csv_files import scan_key_list
from courtledger.sources.workspace import materialize
from tests.feeds import listed, df_from_tuples

SCORES = Table(
    "scores",
    (*text("game side", width=4), Field("points", "int")),
    key=("game", "side"),
)
WRITE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def scores(spark, *rows):
    return df_from_tuples(spark, SCORES.ddl, rows)


def create_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    points = F.when(F.col("id") < 3, 1).otherwise(F.raise_error("stopped on purpose"))
    return spark.range(4, numPartitions=4).select(
        F.lit("1").alias("game"), F.lit("x").alias("side"), points.alias("points")
    )


def test_append_casts_rows_to_table_schema(spark, database):
    for points in ("7", "8"):
        stored_df = database.append_table(
            df_from_tuples(
                spark, "points string, side string, game int", [(points, "a", 1)]
            ),
            SCORES,
        )
    assert listed(stored_df) == [("1", "a", 7), ("1", "a", 8)]


def test_replace_table_is_atomic_and_can_read_from_target(spark, database):
    stored_df = database.replace_table(scores(spark, ("1", "a", 1)), "scores")
    database.replace_table(stored_df.drop("side"), "scores")
    with pytest.raises(WRITE_EXCEPTIONS, match="stopped on purpose"):
        database.replace_table(create_failing_df(spark), "scores")
    assert listed(database.scan_table("scores")) == [("1", 1)]


def test_reset_drops_tables_and_views_and_ignores_missing_ones(spark, database):
    for name in ("first", "second"):
        database.replace_table(spark.range(1), name)
    spark.sql(f"CREATE VIEW {database.name}.third AS SELECT 1 AS one")
    database.reset_tables(["first", "never_there"])
    assert database.table_names() == ["second", "third"]
    database.reset_tables()
    assert database.table_names() == []


def test_replace_and_drop_delete_table_files_but_preserve_external_files(
    spark, tmp_path
):
    external_files = [
        tmp_path / "notes.txt",
        tmp_path / f"scores-{'0' * 32}" / "looks-like-ours.parquet",
    ]
    for file in external_files:
        file.parent.mkdir(exist_ok=True)
        file.write_text("not ours")
    database = Database(spark, "tidy", str(tmp_path))
    for points in (1, 2):
        for target in (database, database.quarantine):
            target.replace_table(
                scores(spark, ("1", "a", points)).coalesce(1), "scores"
            )
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 2
    database.reset_tables()
    filesystem.discard(
        spark, filesystem.qualify_path(spark, str(external_files[1].parent))
    )
    assert not list(tmp_path.rglob("part-*")) and all(
        file.read_text() == "not ours" for file in external_files
    )


def test_folders_from_previous_run_are_retired_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    previous_database = Database(spark, "inherited", str(tmp_path))
    previous_database.replace_table(scores(spark, ("1", "a", 1)), "scores")
    old_folder = previous_database.recorded()["scores"].path
    previous_database.close()
    monkeypatch.setattr(filesystem, "_made_here", set())

    database = Database.open(spark, "inherited", str(tmp_path))
    assert (
        listed(database.scan_table("scores")) == [("1", "a", 1)]
        and database.retired_folders() == []
    )
    database.replace_table(scores(spark, ("1", "a", 2)), "scores")
    assert listed(database.scan_table("scores")) == [("1", "a", 2)]
    assert database.retired_folders() == [old_folder] and filesystem.exists(
        spark, old_folder
    )


def test_error_message_names_missing_database_or_table(spark, database, tmp_path):
    with pytest.raises(NotStoredError, match="no database 'nowhere'"):
        Database.open(spark, "nowhere", str(tmp_path / "nowhere"))
    with pytest.raises(NotStoredError, match="no table 'scores'"):
        database.scan_table("scores")
    assert not list(tmp_path.iterdir())


def test_partition_values_round_trip_and_support_pruning(spark, database):
    table = replace(SCORES, partitioned_by="side")
    partition_values = [None, "", " ", "007", "7", "a/b=%", "none", "é"]
    rows = [("1", value, i) for i, value in enumerate(partition_values)]
    database.replace_table(scores(spark, *rows[:4]), table.name, table.partitioned_by)
    assert listed(database.append_table(scores(spark, *rows[4:]), table)) == rows
    pruned_df = database.scan_partitions(table, ["", "7", "a/b=%"])
    assert listed(pruned_df) == [rows[1], rows[4], rows[5]]
    assert (
        "PartitionFilters: [part#"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )
    assert listed(database.scan_partitions(table, [None])) == rows[:1]


def test_tables_stay_inside_location_with_special_characters(spark, tmp_path):
    location = tmp_path / "the club's 100% data"
    database = Database(spark, "odd_location", str(location))
    database.quarantine.replace_table(scores(spark, ("1", "a", 1)), "scores")
    keyed_table = KeyedTable(spark, database.location, SCORES)
    keyed_table.put(spread(database.quarantine.scan_table("scores")))
    assert listed(keyed_table.read()) == [("1", "a", 1)]
    assert list(tmp_path.iterdir()) == [location]
    with pytest.raises(ValueError, match="pattern"):
        KeyedTable(spark, str(tmp_path / "[1]"), SCORES)


@pytest.mark.parametrize(
    "max_batches", [None, 1], ids=["as batches", "folded into snapshots"]
)
def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, max_batches):
    table = AppendTable(spark, str(tmp_path), SCORES, max_batches)
    assert listed(table.read()) == []
    with pytest.raises(WRITE_EXCEPTIONS, match="stopped on purpose"):
        table.append(create_failing_df(spark), 0)
    for batch_id in (0, 1, 1, 2):
        table.append(scores(spark, ("1", "a", batch_id)), batch_id)
    assert listed(table.read()) == [("1", "a", 0), ("1", "a", 1), ("1", "a", 2)]
    assert listed(table.batch(1)) == [("1", "a", 1)]


@pytest.mark.parametrize(
    "max_changes", [20, 1], ids=["as changes", "folded into snapshots"]
)
def test_keyed_table_applies_put_replace_merge_and_delete(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), SCORES, max_changes)
    table.put(scores(spark, ("1", "a", 1), ("1", "b", 1), ("2", None, 5)))
    initial_df = table.read()
    table.replace(
        scores(spark, ("1", None, None)).select("game"), scores(spark, ("1", "b", 2))
    )
    assert listed(table.read()) == [("1", "b", 2), ("2", None, 5)]

    batch_df = scores(
        spark, ("1", "b", 3), ("1", "b", 4), ("2", None, 4), ("3", "c", 1)
    )
    table.merge(batch_df, ["points"])
    assert listed(table.read()) == [("1", "b", 4), ("2", None, 5), ("3", "c", 1)]

    table.delete(table.lookup(scores(spark, ("3", "c", None)).select("game", "side")))
    table.merge(batch_df, ["points"])
    with pytest.raises(WRITE_EXCEPTIONS, match="stopped on purpose"):
        table.put(create_failing_df(spark))
    assert listed(table.read()) == [("1", "b", 4), ("2", None, 5)]
    assert initial_df.count() == 3


def test_merge_reads_and_compacts_only_affected_partition(spark, tmp_path):
    schema = Table(
        "points", (Field("game_id"), Field("points", "int")), key=("game_id",)
    )
    table = KeyedTable(
        spark, str(tmp_path), schema, max_changes=1, partitioning=BY_GAME
    )
    table.overwrite(
        df_from_tuples(
            spark,
            schema.ddl,
            [(f"{prefix}000{game}", 0) for prefix in "123" for game in "12"],
        )
    )
    initial_files = set(table.read().inputFiles())
    updates_df = df_from_tuples(spark, schema.ddl, [("20001", 5)])
    (affected_file,) = table.lookup(updates_df.select("game_id")).inputFiles()

    table.merge(updates_df, ["points"])
    table.vacuum()
    assert len(initial_files) == 3 and set(
        table.read().inputFiles()
    ) & initial_files == initial_files - {affected_file}
    assert [commit.kind for commit in table.log.commits()] == ["snapshot", "fold"]
    assert [points for _, points in listed(table.read())] == [0, 0, 5, 0, 0, 0]


def test_export_replaces_previous_export_atomically(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        latest_export_path(spark, str(tmp_path))
    for points in (1, 2):
        write_export(scores(spark, ("1", "a", points)), str(tmp_path), "json")
    with pytest.raises(WRITE_EXCEPTIONS, match="stopped on purpose"):
        write_export(create_failing_df(spark), str(tmp_path), "json")
    assert listed(
        spark.read.json(latest_export_path(spark, str(tmp_path)), SCORES.ddl)
    ) == [("1", "a", 2)]
    assert listed(spark.read.json(str(tmp_path)).select("points")) == [(2,)]


def test_scratch_table_is_deleted_only_when_unreferenced(spark):
    derived_df = materialize(spark.range(5)).filter("id > 2").select(-F.col("id"))
    unreferenced_file = materialize(spark.range(5)).inputFiles()[0]
    for _ in range(10):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        materialize(spark.range(1))
        if not filesystem.exists(spark, unreferenced_file):
            break
    assert not filesystem.exists(spark, unreferenced_file) and listed(derived_df) == [
        (-4,),
        (-3,),
    ]
