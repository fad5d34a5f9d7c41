"""A resumable refresh that skips the tables already completed by an interrupted attempt."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.operators.joins import lookup_join
from courtledger.plans.build import Build, Output, built_from
from courtledger.plans.league import League, Source
from courtledger.plans.summaries import describe_tables
from courtledger.schemas import Field, Table
from courtledger.sources.catalog import Database, ParquetDataset
from courtledger.sources.commits import KeyedTable
from courtledger.sources.filesystem import discard, exists
from courtledger.sources.landed import inline_table

PROGRESS = Table(
    "refresh_progress",
    (
        Field("table_name"),
        Field("built_in_attempt", "int"),
        Field("fingerprint"),
        Field("output"),
    ),
    key=("table_name",),
)

# The feeds that each table reads directly.
_FEEDS_BY_TABLE = {
    schemas.SEASONS: [schemas.SEASONS],
    schemas.TEAMS: [schemas.LANDED_TEAMS],
    schemas.PLAYER_BASICS: [schemas.PLAYER_IDS, schemas.PLAYER_PAYLOADS],
    schemas.GAME_BASICS: [schemas.LANDED_GAMES],
    schemas.PLAYER_GAME_STATS: [schemas.LANDED_BOX_SCORES, schemas.CORRECTIONS],
    schemas.SEASON_STATS: [],
}


class RefreshAttempt:
    """A single attempt at a resumable refresh.

    Completed tables are checkpointed in the database directory with a fingerprint of their inputs. Later attempts
    never read or publish output that was written but not checkpointed. That output is deleted along with other
    unreferenced directories, provided this process wrote them.
    """

    def __init__(self, league: League, database: Database):
        self.league = league
        self.database = database
        self.build = Build(league, database)
        self.progress = KeyedTable(database.spark, database.location, PROGRESS)
        self.digests: dict[Table, str] = {}
        self.earlier = {
            checkpoint.table_name: checkpoint
            for checkpoint in self.progress.read().collect()
        }
        self.number = 1 + max(
            (checkpoint.built_in_attempt for checkpoint in self.earlier.values()),
            default=0,
        )

    def run(self) -> DataFrame:
        """Build or reuse, validate and publish all six tables. Return each table's row count and build attempt."""
        for table in schemas.PUBLISHED_TABLES:
            self.finish(table)
        self.build.check_and_publish(schemas.PUBLISHED_TABLES)
        for stale_path in self.database.retired_folders():
            discard(self.database.spark, stale_path)
        row_counts_df = describe_tables(self.database, schemas.PUBLISHED_TABLES).drop(
            "column_count"
        )
        return lookup_join(
            row_counts_df,
            self.progress.read().select("table_name", "built_in_attempt"),
            PROGRESS.key,
        )

    def finish(self, table: Table) -> None:
        """Reuse the checkpointed table if its inputs are unchanged; otherwise write it, then checkpoint it."""
        fingerprint = self._fingerprint(table)
        checkpoint = self.earlier.get(table.name)
        output = (
            _deserialize_output(checkpoint)
            if checkpoint and checkpoint.fingerprint == fingerprint
            else None
        )
        if output and all(
            exists(self.database.spark, dataset.path)
            for dataset in _output_datasets(output)
        ):
            self.build.outputs[table] = output
        else:
            self.build.write(table)
            entry = (
                table.name,
                self.number,
                fingerprint,
                json.dumps(self.build.outputs[table]),
            )
            self.progress.put(inline_table(self.database.spark, [entry], PROGRESS))

    def _fingerprint(self, table: Table) -> str:
        parts = [self._digest(feed) for feed in _FEEDS_BY_TABLE[table]]
        parts += [self._fingerprint(parent) for parent in built_from(table)]
        if table == schemas.PLAYER_BASICS:
            parts.append(str(self.league.as_of_year))
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    def _digest(self, feed: Table) -> str:
        if feed not in self.digests:
            self.digests[feed] = _content_digest(self.league.raw(feed))
        return self.digests[feed]


def resume_refresh(
    spark: SparkSession, source: Source, stop_at: Table = schemas.PLAYER_GAME_STATS
) -> DataFrame:
    """Simulate a failure after ``stop_at`` is written but before it is checkpointed, then resume the refresh."""
    league = League.of(spark, source)
    database = Database.scratch(spark)
    interrupted_attempt = RefreshAttempt(league, database)
    for table in schemas.PUBLISHED_TABLES[: schemas.PUBLISHED_TABLES.index(stop_at)]:
        interrupted_attempt.finish(table)
    interrupted_attempt.build.write(stop_at)
    return RefreshAttempt(league, database).run()


def retired_folders(database: Database) -> list[str]:
    """List the directories not referenced by a current table or an interrupted refresh."""
    checkpoints = (
        KeyedTable(database.spark, database.location, PROGRESS).read().collect()
    )
    return database.retired_folders(
        dataset
        for row in checkpoints
        for dataset in _output_datasets(_deserialize_output(row))
    )


def _deserialize_output(checkpoint: Row) -> Output:
    table_entry, quarantine_entries = json.loads(checkpoint.output)
    return Output(
        ParquetDataset(*table_entry),
        {name: ParquetDataset(*entry) for name, entry in quarantine_entries.items()},
    )


def _output_datasets(output: Output) -> list[ParquetDataset]:
    return [output.rows, *output.set_aside.values()]


def _content_digest(df: DataFrame) -> str:
    """Compute a digest of a feed's contents that is independent of row order and file layout."""
    # xxhash64 skips nulls, so add a separator after each value to distinguish (null, 'a') from ('a', null).
    row_hash = F.expr(f"xxhash64({', '.join(f'{column}, 0' for column in df.columns)})")
    return df.agg(
        F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    ).first()[0]
