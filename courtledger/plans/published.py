"""Read a database's published tables so that reports can run without cleaning the feeds again."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from courtledger import schemas
from courtledger.operators.joins import broadcast_if_small, lookup_join
from courtledger.plans.league import League
from courtledger.schemas import Table
from courtledger.sources.catalog import Database, NotStoredError


class PublishedLeague(League):
    """A league backed by published tables. Reports that also need raw rows read them from ``source_league``."""

    def __init__(self, database: Database, source_league: League | None = None):
        source_league = source_league or League(_raise_missing_feed)
        super().__init__(source_league.raw, source_league.as_of_year)
        self.database = database
        self.calendar = database.scan_table(schemas.SEASONS.name)
        self.teams = database.scan_table(schemas.TEAMS.name)
        self.players = database.scan_table(schemas.PLAYER_BASICS.name)
        self.games = database.scan_table(schemas.GAME_BASICS.name)
        self.box_scores = database.scan_table(schemas.PLAYER_GAME_STATS.name)
        self.season_stats = database.scan_table(schemas.SEASON_STATS.name)

    @cached_property
    def game_log(self) -> DataFrame:
        return lookup_join(self.box_scores, broadcast_if_small(self.games), ["game_id"])

    def games_of(self, seasons: Sequence[str]) -> DataFrame:
        return self.database.scan_partitions(schemas.GAME_BASICS, seasons)

    def season_stats_of(self, seasons: Sequence[str]) -> DataFrame:
        return self.database.scan_partitions(schemas.SEASON_STATS, seasons)


def _raise_missing_feed(table: Table) -> DataFrame:
    raise NotStoredError(
        f"This needs the raw feed {table.name!r}, which a database does not hold"
    )
