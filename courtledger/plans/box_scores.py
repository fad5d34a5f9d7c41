"""Build the box-score table: one clean row per player and game. Measures remain strings.

Cleaning rules, in the order they are applied to staged rows:

1. Format percentages to three decimals and deduplicate. Each distinct row is a *version*.
2. Set the measures to null for players who did not play.
3. Delete versions that match a correction rule.
4. Delete versions that reference an unknown player.
5. Reject all versions of a (player, game) key that still has more than one.
6. Reject rows that reference an unknown game or team.

This is by far the largest table, so each version is *packed* into its key and a single string for shuffles
and joins. That takes about half the bytes of 22 short columns and is faster to compare.
Rules 1, 3 and 5 apply per key and share one shuffle, which keys with a single row and no correction can skip.
Rules 4 and 6 need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.numbers import reformat_fixed
from courtledger.functions.text import (
    MISSING,
    SEPARATOR,
    pack,
    scrub_apostrophes,
    unpack,
)
from courtledger.operators.cleaning import REASON, fill_sentinel
from courtledger.operators.corrections import CORRECTED, CorrectionRules
from courtledger.operators.joins import ForeignKeyCheck, flag_key_exists, union_all
from courtledger.operators.layout import build_hot_key_predicate, with_columns_once
from courtledger.operators.sieves import KeyPrefilter
from courtledger.operators.versions import HAS_CONFLICT, deduplicate_and_flag_conflicts
from courtledger.plans.staging import staging_rejection_reason
from courtledger.schemas import (
    BOX_SCORE_FILE,
    BOX_SCORE_KEY,
    MEASURES,
    PLAYER_GAME_STATS,
    SHOTS,
)
from courtledger.session import run_concurrently

COLUMNS = PLAYER_GAME_STATS.columns
VERSION = "version"

# Field order of a packed version. Missing values are packed as empty strings. Unpacking restores them
# to null for _NULLABLE_COLUMNS and to 'None' for all other columns.
_PASSTHROUGH_COLUMNS = (
    "team_id",
    "start_position",
    *(name for name in MEASURES if name not in SHOTS),
)
_PACKED_COLUMNS = (*_PASSTHROUGH_COLUMNS, *SHOTS)
_NULLABLE_COLUMNS = ("start_position", "plus_minus", *SHOTS)


def published_ratio(ratio: Column) -> Column:
    """Format the numeric prefix of a raw or staged percentage to 3 decimals, or return null if it is missing."""
    return F.when(~ratio.isin("", MISSING), reformat_fixed(scrub_apostrophes(ratio), 3))


def partially_pack_lines(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep raw or staged box scores that pass the staging checks and pack all values except the percentages."""
    keyed_df = fill_sentinel(raw_df, BOX_SCORE_KEY)
    valid_df = with_columns_once(
        keyed_df, fits=staging_rejection_reason(raw_df, BOX_SCORE_FILE).isNull()
    ).filter("fits")
    return valid_df.select(
        *BOX_SCORE_KEY,
        _pack_passthrough_values().alias("verbatim"),
        *SHOTS,
        *extra_cols,
    )


def pack_versions(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack raw or staged box scores into the key, ``version`` and ``extra_cols``, keeping duplicates."""
    # Use two projections: a single one generates a method too large for the JVM to compile and runs far slower.
    return _finish_packing(partially_pack_lines(raw_df, *extra_cols))


def select_staged_ids(raw_df: DataFrame) -> DataFrame:
    """Return the staged player, game and team ids of every raw box score, without reading other columns."""
    return fill_sentinel(
        raw_df.select(*BOX_SCORE_KEY, "team_id"), [*BOX_SCORE_KEY, "team_id"]
    )


@cache
def published_form() -> Column:
    """Apply rule 2 to a packed version: truncate it before the measures if the player did not play."""
    version = F.col(VERSION)
    mins_index = _PACKED_COLUMNS.index("mins")
    did_not_play = F.substring_index(version, SEPARATOR, mins_index + 1).endswith(
        SEPARATOR
    )
    return F.when(
        did_not_play, F.substring_index(version, SEPARATOR, mins_index)
    ).otherwise(version)


def with_team_id(packed_df: DataFrame) -> DataFrame:
    """Add ``team_id``, the first packed value, without unpacking the others."""
    return packed_df.withColumn(
        "team_id",
        _restore_missing(F.substring_index(VERSION, SEPARATOR, 1), F.lit(False)),
    )


def unpack_versions(packed_df: DataFrame) -> DataFrame:
    """Unpack versions into the 24 box-score columns, followed by any extra columns."""
    extra_cols = [name for name in packed_df.columns if name not in (*COLUMNS, VERSION)]
    columns = (
        _unpack_column(name) if name in _PACKED_COLUMNS else name for name in COLUMNS
    )
    return with_columns_once(packed_df, cells=unpack(published_form())).select(
        *columns, *extra_cols
    )


def deduplicate_versions(packed_df: DataFrame) -> DataFrame:
    """Return one unpacked row per version, before corrections. Versions equal only after rule 2 stay separate."""
    return unpack_versions(packed_df.distinct())


def flag_corrected_versions(packed_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return distinct packed rows, including extra columns, with ``corrected`` set if a rule deletes them."""
    return _build_correction_rules(corrections).flag(packed_df).distinct()


class Versions:
    """Deduplicates rows, applies corrections and detects conflicts using a single partitioning by key.

    ``lines_df`` is partially or fully packed. ``ids`` contains at least its keys, is cheaper to scan, and is used to
    detect hot keys. These take a separate path that deduplicates before the shuffle and lets skewed joins be split.
    """

    def __init__(
        self, lines_df: DataFrame, corrections: DataFrame, ids: DataFrame | None = None
    ):
        self.keys = (lines_df if ids is None else ids).select(*BOX_SCORE_KEY)
        self.rules, is_hot = run_concurrently(
            lines_df.sparkSession,
            lambda: _build_correction_rules(corrections),
            lambda: build_hot_key_predicate(self.keys, BOX_SCORE_KEY),
        )
        self.hot = (
            None
            if is_hot is None
            else _finish_packing(lines_df.filter(is_hot)).distinct()
        )
        self.ordinary = lines_df if is_hot is None else lines_df.filter(~is_hot)

    @cached_property
    def doubtful(self) -> KeyPrefilter:
        """Prefilter for keys with multiple rows, or a row and a correction rule. Other rows need no resolution."""
        return KeyPrefilter.of_repeated(
            self.keys.union(self.rules.rules.select(*BOX_SCORE_KEY)), BOX_SCORE_KEY
        )

    def flagged(self) -> DataFrame:
        """Return one packed row per version, with correction and conflict flags.

        ``CORRECTED`` is set if a rule deletes the version, and ``HAS_CONFLICT`` if its key still has several.
        """
        version_window = Window.partitionBy(*BOX_SCORE_KEY).orderBy(VERSION)
        key_window = version_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_new = ~F.lag(VERSION).over(version_window).eqNullSafe(F.col(VERSION))
        is_retained = ~F.col(CORRECTED)
        deduped_df = (
            self._gathered(self.doubtful)
            .withColumn("new", is_new)
            .filter("new")
            .drop("new")
        )
        bypassed_df = _finish_packing(self.doubtful.passed(self.ordinary))
        branches = [
            deduped_df.withColumn(
                HAS_CONFLICT, F.count_if(is_retained).over(key_window) > 1
            ),
            bypassed_df.withColumns(
                {CORRECTED: F.lit(False), HAS_CONFLICT: F.lit(False)}
            ),
        ]
        if self.hot is not None:
            hot_df = self.rules.flag(self.hot).distinct()
            counts_df = hot_df.groupBy(*BOX_SCORE_KEY).agg(
                F.count_if(is_retained).alias("standing")
            )
            branches.append(
                flag_key_exists(
                    hot_df,
                    counts_df.filter("standing > 1"),
                    BOX_SCORE_KEY,
                    HAS_CONFLICT,
                )
            )
        return union_all(branches)

    def settled(self, sift: bool = False) -> DataFrame:
        """Return packed rows whose key has exactly one version after corrections. Foreign keys are not checked.

        If ``sift`` is true, shuffle only the keys matched by :attr:`doubtful`, at the cost of scanning the input twice.
        """
        prefilter = self.doubtful if sift else KeyPrefilter(BOX_SCORE_KEY)
        branches = [self._gathered(prefilter)]
        if self.hot is not None:
            branches.append(self.rules.flag(self.hot))
        retained_dfs = (df.filter(~F.col(CORRECTED)).drop(CORRECTED) for df in branches)
        deduped_df = union_all(
            deduplicate_and_flag_conflicts(df, BOX_SCORE_KEY) for df in retained_dfs
        )
        bypassed_df = _finish_packing(prefilter.passed(self.ordinary))
        return (
            deduped_df.filter(~F.col(HAS_CONFLICT))
            .drop(HAS_CONFLICT)
            .unionByName(bypassed_df)
        )

    def _gathered(self, prefilter: KeyPrefilter) -> DataFrame:
        """Repartition the non-hot rows matching ``prefilter`` by key, then pack them and flag corrections."""
        partitioned_df = prefilter.caught(self.ordinary).repartition(*BOX_SCORE_KEY)
        return self.rules.flag(_finish_packing(partitioned_df), partitioned=True)


def filter_known_ids(
    packed_df: DataFrame, checks: Sequence[ForeignKeyCheck]
) -> DataFrame:
    """Return the packed rows that pass every foreign key check, with ``team_id`` added."""
    df = with_team_id(packed_df)
    for check in checks:
        df = check.flag(df)
    # Catalyst would push plain filters below the shuffle, making the scan wait for every parent table.
    flag_cols = [f"{check.column}_known" for check in checks]
    return (
        with_columns_once(df, known=F.expr(" AND ".join(flag_cols)))
        .filter("known")
        .drop("known", *flag_cols)
    )


def validate_box_scores(
    flagged_df: DataFrame, checks: Sequence[ForeignKeyCheck]
) -> DataFrame:
    """Unpack every flagged version and add the ``reason`` of the first rule that rejects it, if any.

    ``checks`` are the foreign key checks for players, games and teams.
    """
    flagged_df = with_team_id(flagged_df)
    for check in checks:
        flagged_df = check.flag(flagged_df)
    reason = (
        F.when(F.col(CORRECTED), "corrected")
        .when(~F.col("player_id_known"), "unknown_player")
        .when(F.col(HAS_CONFLICT), "duplicate_key")
        .when(~F.col("game_id_known"), "unknown_game")
        .when(~F.col("team_id_known"), "unknown_team")
    )
    return unpack_versions(
        flagged_df.select(*BOX_SCORE_KEY, VERSION, reason.alias(REASON))
    )


def build_foreign_key_checks(
    ids: DataFrame, players: DataFrame, games: DataFrame, teams: DataFrame
) -> list[ForeignKeyCheck]:
    """Build foreign key checks for the box-score ``ids`` against the three stored parent tables."""
    parents = {"player_id": players, "game_id": games, "team_id": teams}
    return run_concurrently(
        ids.sparkSession,
        *(
            partial(ForeignKeyCheck.of, ids, parent_df, name)
            for name, parent_df in parents.items()
        ),
    )


def filter_played(box_scores: DataFrame) -> DataFrame:
    """Filter clean box scores to players who played (``mins`` is not null)."""
    return box_scores.filter(F.isnotnull("mins"))


def _finish_packing(lines_df: DataFrame) -> DataFrame:
    if VERSION in lines_df.columns:
        return lines_df
    extra_cols = (
        name
        for name in lines_df.columns
        if name not in (*BOX_SCORE_KEY, "verbatim", *SHOTS)
    )
    return lines_df.select(*BOX_SCORE_KEY, _version().alias(VERSION), *extra_cols)


@cache
def _pack_passthrough_values() -> Column:
    return pack(*(scrub_apostrophes(F.col(name)) for name in _PASSTHROUGH_COLUMNS))


@cache
def _version() -> Column:
    passthrough = F.col("verbatim")
    sentinel_pattern = f"(?<![^{SEPARATOR}]){MISSING}(?![^{SEPARATOR}])"
    values = F.when(
        passthrough.contains(MISSING),
        F.regexp_replace(passthrough, sentinel_pattern, ""),
    ).otherwise(passthrough)
    ratios = F.array_join(F.transform(F.array(*SHOTS), published_ratio), SEPARATOR, "")
    return F.concat_ws(SEPARATOR, values, ratios)


def _restore_missing(value: Column, nullable: Column) -> Column:
    return F.when(value == "", F.when(~nullable, MISSING)).otherwise(value)


@cache
def _unpack_column(name: str) -> Column:
    return _restore_missing(
        F.get("cells", _PACKED_COLUMNS.index(name)), F.lit(name in _NULLABLE_COLUMNS)
    ).alias(name)


def _build_correction_rules(corrections: DataFrame) -> CorrectionRules:
    columns = (*BOX_SCORE_KEY, *_PACKED_COLUMNS)
    packed_value = F.get(
        F.concat(F.array(*BOX_SCORE_KEY), unpack(published_form())), "position"
    )
    column_value = _restore_missing(
        packed_value, F.col("position").isin(*map(columns.index, _NULLABLE_COLUMNS))
    )
    return CorrectionRules(corrections, BOX_SCORE_KEY, columns, column_value)
