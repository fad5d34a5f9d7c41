"""Lazy DataFrames for the raw feeds of one or more leagues and the clean tables derived from them."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.operators.cleaning import rejected
from courtledger.operators.joins import (
    ForeignKeyCheck,
    broadcast_if_small,
    is_small,
    join_known,
)
from courtledger.operators.layout import spread, with_columns_once
from courtledger.operators.sieves import KeyPrefilter
from courtledger.plans import box_scores
from courtledger.plans.feeds import delivered_feed, landed_feed
from courtledger.plans.games import clean_games, label_headers
from courtledger.plans.players import (
    validate_responses,
    get_latest_players,
    player_records,
)
from courtledger.plans.seasons import compute_season_averages
from courtledger.plans.staging import stage, staging_rejection_reason
from courtledger.plans.teams import (
    load_team_lines,
    build_team_dimension,
    find_malformed_team_lines,
)
from courtledger.schemas import Table
from courtledger.session import run_concurrently

# Reference year for a player's active status, pinned to keep reports reproducible.
REPORTING_YEAR = 2022


class League:
    """Composes the cleaning steps. Feeds are opened on demand, and only a few size checks run eagerly.

    ``read_feed`` returns the raw feed for a given table schema. An ``as_of_year`` of None uses the current year.
    """

    def __init__(
        self,
        read_feed: Callable[[Table], DataFrame],
        as_of_year: int | None = REPORTING_YEAR,
    ):
        self.raw = _memoize_feed_reader(read_feed)
        self.as_of_year = as_of_year or date.today().year

    @classmethod
    def landed(
        cls, spark: SparkSession, folder: str, as_of_year: int | None = REPORTING_YEAR
    ) -> League:
        """Create a league from a landing zone. A missing calendar or correction list falls back to the default."""
        return cls(partial(landed_feed, spark, folder), as_of_year)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        landed_folder: str | None = None,
        as_of_year: int | None = None,
    ) -> League:
        """Create a league from source files, falling back to the tables in ``landed_folder`` (default: ``folder``)."""
        return cls(
            partial(delivered_feed, spark, folder, landed_folder or folder), as_of_year
        )

    @staticmethod
    def of(spark: SparkSession, source: Source) -> League:
        """Resolve a report source, either a league or a landing zone path, to a league."""
        return source if isinstance(source, League) else League.landed(spark, source)

    def feed(self, table: Table) -> DataFrame:
        """Return a raw feed with only its declared columns."""
        return self.raw(table).select(*table.columns)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.raw(schemas.SEASONS)

    @cached_property
    def corrections(self) -> DataFrame:
        return self.raw(schemas.CORRECTIONS)

    @cached_property
    def staged_games(self) -> DataFrame:
        return stage(self.raw(schemas.LANDED_GAMES), schemas.GAME_FILE)

    @cached_property
    def staged_box_scores(self) -> DataFrame:
        return stage(self.raw(schemas.LANDED_BOX_SCORES), schemas.BOX_SCORE_FILE)

    @cached_property
    def unstaged_box_scores(self) -> DataFrame | None:
        """The raw rows rejected during staging, with the rejection ``reason``."""
        raw_df = self.raw(schemas.LANDED_BOX_SCORES)
        return rejected(
            with_columns_once(
                raw_df, reason=staging_rejection_reason(raw_df, schemas.BOX_SCORE_FILE)
            )
        )

    @cached_property
    def packed_box_scores(self) -> DataFrame:
        return box_scores.pack_versions(self.raw(schemas.LANDED_BOX_SCORES))

    @cached_property
    def loaded_teams(self) -> DataFrame:
        return load_team_lines(self.raw(schemas.LANDED_TEAMS)).drop("line_no")

    @cached_property
    def unreadable_teams(self) -> DataFrame | None:
        return find_malformed_team_lines(self.raw(schemas.LANDED_TEAMS))

    @cached_property
    def teams(self) -> DataFrame:
        return build_team_dimension(self.loaded_teams)

    @cached_property
    def judged_responses(self) -> DataFrame:
        return validate_responses(spread(self.raw(schemas.PLAYER_PAYLOADS)))

    @cached_property
    def player_records(self) -> DataFrame:
        return player_records(
            self.judged_responses, self.raw(schemas.PLAYER_IDS), self.as_of_year
        )

    @cached_property
    def players(self) -> DataFrame:
        return get_latest_players(self.player_records)

    @cached_property
    def games(self) -> DataFrame:
        return clean_games(self.staged_games, self.calendar, self.teams)

    @cached_property
    def box_score_ids(self) -> DataFrame:
        return box_scores.select_staged_ids(self.raw(schemas.LANDED_BOX_SCORES))

    @cached_property
    def box_score_versions(self) -> DataFrame:
        """Every version of a box score, flagged ``corrected`` if a correction rule deletes it."""
        return self._versions().flagged()

    @cached_property
    def judged_box_scores(self) -> DataFrame:
        """Every version of a box score, with a ``reason`` if validation rejects it."""
        versions, *checks = self._measured(
            self._versions, self._check_players, self._check_games, self._check_teams
        )
        return box_scores.validate_box_scores(versions.flagged(), checks)

    @cached_property
    def game_log(self) -> DataFrame:
        """The clean box scores joined to all columns of their game."""
        versions, games, *checks = self._measured(
            self._versions, self._games, self._check_players, self._check_teams
        )
        valid_df = box_scores.filter_known_ids(
            self._settled_for(versions, games), checks
        )
        return box_scores.unpack_versions(join_known(valid_df, games, "game_id"))

    @cached_property
    def box_scores(self) -> DataFrame:
        versions, *checks = self._measured(
            self._versions, self._check_players, self._check_games, self._check_teams
        )
        return box_scores.unpack_versions(
            box_scores.filter_known_ids(versions.settled(), checks)
        )

    @cached_property
    def season_stats(self) -> DataFrame:
        return self._season_stats(self._versions, self.games)

    def games_of(self, seasons: Sequence[str]) -> DataFrame:
        return self.games.filter(F.col("season").isin(*seasons))

    def season_stats_of(self, seasons: Sequence[str]) -> DataFrame:
        """Return stats for the given seasons. Cleaning rules apply per game, so other games are filtered out first."""

        def build_versions() -> box_scores.Versions:
            phases = self.calendar.filter(F.col("season").isin(*seasons))
            game_ids = (
                label_headers(self.staged_games, phases)
                .dropna(subset="season")
                .select("game_id")
            )
            return self._versions(KeyPrefilter.of(game_ids, ["game_id"]))

        return self._season_stats(build_versions, self.games_of(seasons))

    def _season_stats(
        self, build_versions: Callable[[], box_scores.Versions], games: DataFrame
    ) -> DataFrame:
        versions, phases = self._measured(
            build_versions,
            partial(self._games, games.select("game_id", *schemas.PHASE)),
        )
        labelled_df = join_known(self._settled_for(versions, phases), phases, "game_id")
        averages = compute_season_averages(
            box_scores.unpack_versions(labelled_df), self.teams
        )
        # Player and team are grouping keys, so unknown ids can be filtered from the much smaller aggregate.
        return join_known(averages, self.players.select("player_id"), "player_id")

    def _measured(self, *steps: Callable) -> list:
        """Run the steps concurrently, since each one collects statistics on a feed."""
        return run_concurrently(self.corrections.sparkSession, *steps)

    def _versions(
        self, game_filter: KeyPrefilter = KeyPrefilter(["game_id"])
    ) -> box_scores.Versions:
        lines_df = game_filter.caught(
            box_scores.partially_pack_lines(self.raw(schemas.LANDED_BOX_SCORES))
        )
        return box_scores.Versions(lines_df, self.corrections, self.box_score_ids)

    def _settled_for(
        self, versions: box_scores.Versions, games: DataFrame
    ) -> DataFrame:
        """Resolve versions, prefiltering if the join with ``games`` will shuffle, so most rows shuffle only once."""
        return versions.settled(
            sift=not is_small(games, self.raw(schemas.LANDED_GAMES))
        )

    def _games(self, games: DataFrame | None = None) -> DataFrame:
        return broadcast_if_small(
            self.games if games is None else games, self.raw(schemas.LANDED_GAMES)
        )

    def _check_players(self) -> ForeignKeyCheck:
        return ForeignKeyCheck.of(
            self.box_score_ids,
            self.players,
            "player_id",
            self.raw(schemas.PLAYER_PAYLOADS),
        )

    def _check_games(self) -> ForeignKeyCheck:
        return ForeignKeyCheck.of(
            self.box_score_ids, self.games, "game_id", self.raw(schemas.LANDED_GAMES)
        )

    def _check_teams(self) -> ForeignKeyCheck:
        return ForeignKeyCheck.of(
            self.box_score_ids, self.teams, "team_id", self.raw(schemas.LANDED_TEAMS)
        )


def _memoize_feed_reader(
    read_feed: Callable[[Table], DataFrame],
) -> Callable[[Table], DataFrame]:
    """Memoize a reader with a lock per table. Opening a CSV feed scans it, so concurrent callers share one read."""
    cached_reader, locks = cache(read_feed), {}

    def read_with_lock(table: Table) -> DataFrame:
        with locks.setdefault(table, threading.Lock()):
            return cached_reader(table)

    return read_with_lock


# Input to a report: a landing zone path or a League instance.
Source = str | League
