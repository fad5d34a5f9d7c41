"""Mutable tables stored as a log of numbered, immutable Parquet directories.

A commit becomes visible only after Spark writes its ``_SUCCESS`` marker. A job that fails midway therefore
leaves the table unchanged, and its retry writes a new directory. Each table supports one writer at a time.

Tables can be partitioned. Lookups then prune partitions by key, and each partition is compacted independently.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import anti_join, keep_keys
from courtledger.operators.sieves import KeyPrefilter, prefiltered_semi_join
from courtledger.operators.versions import latest_per_key
from courtledger.schemas import PHASE, Field, Table
from courtledger.session import limit_codegen_method_size, unsorted_writes
from courtledger.sources.filesystem import discard, matching_paths, new_path
from courtledger.sources.landed import inline_table

MAX_CHANGES = 20
PARTITIONS = 256

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_COMMIT = "_commit"
_LIVE = "_live"
_STORED = "_stored"
_PART = "part"


class Partitioning(NamedTuple):
    """Hash partitioning on ``columns``, excluding the last ``ignored_characters`` of each value.

    There are at most ``PARTITIONS`` partitions, regardless of cardinality. A table's partitioning must never change.
    """

    columns: tuple[str, ...] = ()
    ignored_characters: int = 0

    def of_row(self) -> Column:
        prefixes = (
            F.left(name, F.length(name) - self.ignored_characters)
            for name in self.columns
        )
        return F.pmod(F.xxhash64(F.lit(0), *prefixes), F.lit(PARTITIONS))


# Game ids are assigned chronologically, so a delivery touches only a few 10,000-id ranges and a few phases.
BY_GAME = Partitioning(("game_id",), ignored_characters=4)
BY_PLAYER = Partitioning(("player_id",), ignored_characters=5)
BY_PHASE = Partitioning(PHASE)


class Commit(NamedTuple):
    """A completed commit directory, or one of its partition subdirectories."""

    number: int
    kind: str
    path: str


class CommitLog:
    """The completed commit directories under one root, named ``edition=<number>-<kind>-<attempt>``."""

    def __init__(self, spark: SparkSession, folder: str):
        if set(folder) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read this folder's name as a pattern: {folder}"
            )
        self.spark = spark
        self.folder = folder

    def commits(self, commit_number: int | None = None) -> list[Commit]:
        """List completed commits in order, optionally filtered by ``commit_number``."""
        prefix = "[0-9]*" if commit_number is None else f"{commit_number:010d}"
        completed = []
        for marker in matching_paths(
            self.spark, f"{self.folder}/edition={prefix}-*-*/_SUCCESS"
        ):
            path = marker.rpartition("/")[0]
            number, kind, _ = path.rpartition("=")[2].split("-", 2)
            completed.append(Commit(int(number), kind, path))
        return sorted(completed)

    def partitions(self) -> dict[int, list[Commit]]:
        """Return each partition's subdirectories, from its latest snapshot or compaction (``fold``) onward."""
        partition_paths = defaultdict(list)
        for path in matching_paths(self.spark, f"{self.folder}/edition=*/{_PART}=*"):
            partition_paths[path.rpartition("/")[0]].append(path)
        current: dict[int, list[Commit]] = {}
        for commit in self.commits():
            if commit.kind == "snapshot":
                current.clear()
            for path in partition_paths[commit.path]:
                partition_id = int(path.rpartition("=")[2])
                prior_commits = (
                    [] if commit.kind == "fold" else current.get(partition_id, [])
                )
                current[partition_id] = [*prior_commits, commit._replace(path=path)]
        return current

    def next_number(self) -> int:
        return max((commit.number for commit in self.commits()), default=-1) + 1

    def write(
        self,
        rows: DataFrame,
        number: int,
        kind: str,
        file_format: str = "parquet",
        **options: str,
    ) -> str:
        path = new_path(self.spark, f"{self.folder}/edition={number:010d}-{kind}")
        try:
            rows.write.save(path, file_format, **_SUCCESS_MARKER_OPTIONS, **options)
        except BaseException:
            discard(self.spark, path)
            raise
        return path


def write_export(rows: DataFrame, folder: str, file_format: str, **options: str) -> str:
    """Write a new export version, delete earlier versions created by this process, and return the new path."""
    log = CommitLog(rows.sparkSession, folder)
    path = log.write(rows, log.next_number(), "export", file_format, **options)
    for commit in log.commits()[:-1]:
        discard(rows.sparkSession, commit.path)
    return path


def latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed export."""
    commits = CommitLog(spark, folder).commits()
    if not commits:
        raise FileNotFoundError(f"No finished export in {folder}")
    return commits[-1].path


class _CommittedTable:
    def __init__(
        self, spark: SparkSession, folder: str, table: Table, partitioning: Partitioning
    ):
        self.spark = spark
        self.table = self._layout = table
        self.partitioning = partitioning
        self.log = CommitLog(spark, f"{folder}/{table.name}")

    def vacuum(self) -> None:
        """Delete unreferenced commits created by this process. DataFrames read earlier may still depend on them."""
        active_paths = {
            entry.path.rpartition("/")[0]
            for entries in self._partitions()
            for entry in entries
        }
        commits = self.log.commits()
        for commit in commits:
            if commit.path not in active_paths and commit.number < commits[-1].number:
                discard(self.spark, commit.path)

    def _partitions(self, lookup_keys: DataFrame | None = None) -> list[list[Commit]]:
        """Return the partitions that ``lookup_keys`` maps to, or all partitions if pruning is not possible."""
        current = self.log.partitions()
        columns = self.partitioning.columns
        if (
            lookup_keys is None
            or not (current and columns)
            or not set(columns) <= set(lookup_keys.columns)
        ):
            return list(current.values())
        partition_ids = (
            lookup_keys.select(self.partitioning.of_row()).distinct().collect()
        )
        return [
            current[partition_id]
            for (partition_id,) in partition_ids
            if partition_id in current
        ]

    def _scan(self, partitions: Iterable[Sequence[Commit]]) -> DataFrame:
        if paths := [entry.path for entries in partitions for entry in entries]:
            return self.spark.read.schema(self._layout.ddl).parquet(
                *paths, recursiveFileLookup=True
            )
        return inline_table(self.spark, [], self._layout).limit(0)

    def _placed(self, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """Add the partition column.

        Use ``in_place`` to skip the shuffle when each task holds few partitions, as with a single delivery.
        """
        partitioned = rows.withColumn(_PART, self.partitioning.of_row())
        # Rebalancing keeps the file count per partition low while still splitting large partitions.
        return (
            partitioned.hint("rebalance", _PART)
            if self.partitioning.columns and not in_place
            else partitioned
        )

    def _commit(self, partitioned: DataFrame, number: int, kind: str) -> None:
        with unsorted_writes(partitioned.sparkSession), limit_codegen_method_size(
            partitioned.sparkSession
        ):
            self.log.write(
                partitioned, number, kind, partitionBy=_PART, compression="zstd"
            )

    def _longer_than(self, max_commits: int) -> list[list[Commit]]:
        return [entries for entries in self._partitions() if len(entries) > max_commits]


class AppendTable(_CommittedTable):
    """An append-only table of numbered batches. Appends are idempotent per batch number.

    If ``max_batches`` is set, partitions that exceed it are compacted into one directory, so frequently read tables
    do not accumulate small files. Batches must then arrive in batch-number order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        max_batches: int | None = None,
        partitioning: Partitioning = Partitioning(),
    ):
        super().__init__(spark, folder, table, partitioning)
        self.max_batches = max_batches

    def has(self, number: int) -> bool:
        return (
            number < self.log.next_number()
            if self.max_batches
            else bool(self.log.commits(number))
        )

    def append(self, rows: DataFrame, number: int, in_place: bool = False) -> None:
        """Append a batch. ``in_place`` skips the shuffle, so each task writes a file to every partition it holds."""
        if not self.has(number):
            self._commit(
                self._placed(rows.select(*self.table.columns), in_place),
                number,
                "batch",
            )
            if self.max_batches and (fragmented := self._longer_than(self.max_batches)):
                self._commit(self._placed(self._scan(fragmented)), number, "fold")

    def read(self) -> DataFrame:
        return self._scan(self._partitions())

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on all of its columns."""
        return prefiltered_semi_join(
            self.around(lookup_keys), lookup_keys, lookup_keys.columns
        )

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all rows in the partitions that ``lookup_keys`` maps to."""
        return self._scan(self._partitions(lookup_keys))

    def batch(self, number: int) -> DataFrame:
        return self._scan(
            [[commit for commit in self.log.commits(number) if commit.kind == "batch"]]
        )

    def vacuum(self) -> None:
        # Without compaction no commit is superseded, and even an empty batch records that its number was used.
        if self.max_batches:
            super().vacuum()


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    Each change writes only the affected rows. Partitions with more than ``max_changes`` directories are compacted
    into one to keep reads cheap. Partition columns must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        max_changes: int = MAX_CHANGES,
        partitioning: Partitioning = Partitioning(),
    ):
        if not set(partitioning.columns) <= set(table.key):
            raise ValueError(
                f"{table.name} can only be partitioned by its key, {table.key}"
            )
        super().__init__(spark, folder, table, partitioning)
        self._layout = table.plus(Field(_LIVE, "boolean"), Field(_COMMIT, "int"))
        self.key = list(table.key)
        self.max_changes = max_changes

    def exists(self) -> bool:
        return bool(self.log.commits())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later commits are not visible in the result."""
        return self._live(self._resolved(self._partitions()))

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on all of its columns, which must be part of the table key."""
        partitions = self._partitions(lookup_keys)
        history = prefiltered_semi_join(
            self._scan(partitions), lookup_keys, lookup_keys.columns
        )
        return self._live(
            history if _are_compacted(partitions) else self._newest(history)
        )

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all rows in the partitions that ``lookup_keys`` maps to."""
        return self._live(self._resolved(self._partitions(lookup_keys)))

    def overwrite(self, rows: DataFrame, in_place: bool = False) -> None:
        """Replace all rows. See :meth:`AppendTable.append` for ``in_place``."""
        self._write(self._marked(rows, live=True, in_place=in_place), "snapshot")

    def put(self, rows: DataFrame) -> None:
        """Upsert rows by key."""
        self._change(self._marked(rows, live=True))

    def delete(self, rows: DataFrame) -> None:
        """Soft-delete stored rows. Tombstones keep their values, so :meth:`merge` cannot restore older versions."""
        self._change(self._marked(rows, live=False))

    def replace(
        self, lookup_keys: DataFrame, rows: DataFrame, in_place: bool = False
    ) -> None:
        """Atomically delete the rows that :meth:`lookup` returns for ``lookup_keys`` and upsert ``rows``."""
        partitions = self._partitions(lookup_keys)
        existing = prefiltered_semi_join(
            self._scan(partitions), lookup_keys, lookup_keys.columns
        ).select(*self.key)
        keys_to_delete = existing if _are_compacted(partitions) else existing.distinct()
        tombstones = self._placed(
            keys_to_delete.withColumn(_LIVE, F.lit(False)), in_place
        )
        self._change(
            self._marked(rows, live=True, in_place=in_place).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    def merge(self, updates: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert each key's latest version by ``order_by``, unless the stored version is at least as recent.

        Batches can therefore be replayed or arrive out of order. ``updates`` is scanned more than once. A new key
        with a single version needs no deduplication and is written without a shuffle.
        """
        history = self._scan(self._partitions(updates.select(*self.key)))
        existing = history.select(*self.table.columns, F.lit(True).alias(_STORED))
        incoming = updates.select(*self.table.columns, F.lit(False).alias(_STORED))
        duplicate_filter = self._repeated(incoming.unionByName(existing))
        conflicting = duplicate_filter.caught(incoming)
        candidates = conflicting.unionByName(
            keep_keys(duplicate_filter.caught(existing), conflicting, self.key)
        )
        upserts = latest_per_key(candidates, self.key, [*order_by, _STORED]).filter(
            ~F.col(_STORED)
        )
        inserts = self._marked(
            duplicate_filter.passed(incoming), live=True, in_place=True
        )
        self._change(inserts.unionByName(self._marked(upserts, live=True)))

    def _change(self, changes: DataFrame) -> None:
        self._write(changes, "change")
        if fragmented := self._longer_than(self.max_changes):
            self._write(self._placed(self._resolved(fragmented)), "fold")

    def _write(self, entries: DataFrame, kind: str) -> None:
        number = self.log.next_number()
        self._commit(entries.withColumn(_COMMIT, F.lit(number)), number, kind)

    def _marked(self, rows: DataFrame, live: bool, in_place: bool = False) -> DataFrame:
        return self._placed(
            rows.select(*self.table.columns, F.lit(live).alias(_LIVE)), in_place
        )

    def _live(self, entries: DataFrame) -> DataFrame:
        return entries.filter(_LIVE).select(*self.table.columns)

    def _resolved(self, partitions: Sequence[Sequence[Commit]]) -> DataFrame:
        """Return the latest entry per key, including tombstones. Only keys with multiple entries are shuffled."""
        base = self._scan(entries[:1] for entries in partitions)
        if _are_compacted(partitions):
            return base
        changes = self._scan(entries[1:] for entries in partitions)
        history = base.unionByName(changes)
        duplicate_filter = self._repeated(history)
        base = duplicate_filter.caught(base)
        changes = duplicate_filter.caught(changes)
        deduplicated = anti_join(base, changes, self.key).unionByName(
            self._newest(changes)
        )
        return duplicate_filter.passed(history).unionByName(deduplicated)

    def _repeated(self, entries: DataFrame) -> KeyPrefilter:
        """Build a prefilter for duplicate keys. Unpartitioned tables are too small to justify the extra scan."""
        return (
            KeyPrefilter.of_repeated(entries, self.key)
            if self.partitioning.columns
            else KeyPrefilter(self.key)
        )

    def _newest(self, history: DataFrame) -> DataFrame:
        return latest_per_key(history, self.key, [_COMMIT, _LIVE])


def _are_compacted(partitions: Iterable[Sequence[Commit]]) -> bool:
    """Return whether every partition is a single directory, and therefore has one entry per key."""
    return all(len(entries) == 1 for entries in partitions)
