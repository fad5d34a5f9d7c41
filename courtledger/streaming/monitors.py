"""Streaming feed monitors: conflicting box scores, game headers without box scores, and weekly health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.functions.text import is_non_empty, staged_column
from courtledger.operators.joins import lookup_join, union_all
from courtledger.operators.sieves import KeyPrefilter, prefiltered_semi_join
from courtledger.plans.box_scores import pack_versions, published_form
from courtledger.plans.staging import is_too_long
from courtledger.schemas import (
    BOX_SCORE_FILE,
    BOX_SCORE_KEY,
    LANDED_AT,
    Field,
    Table,
    text,
    typed_fields,
)
from courtledger.sources.commits import BY_GAME, MAX_CHANGES, AppendTable, KeyedTable
from courtledger.sources.workspace import materialize
from courtledger.streaming.runtime import StreamJob

SEEN_VERSIONS = Table(
    "sightings", (*text("game_id player_id"), Field("digest", "binary"), LANDED_AT)
)
ALERTS = Table(
    "alerts",
    (
        *text("game_id player_id"),
        Field("versions", "bigint"),
        *typed_fields("first_seen_at conflict_at", "timestamp_ntz"),
    ),
    key=BOX_SCORE_KEY,
)
ARRIVALS = Table(
    "arrivals",
    (
        Field("game_id"),
        LANDED_AT,
        Field("has_header", "boolean"),
        Field("box_rows", "bigint"),
    ),
)
GAME_MATCHES = Table(
    "matches",
    (
        Field("game_id"),
        Field("header_at", "timestamp_ntz"),
        Field("box_rows", "bigint"),
        Field("first_box_at", "timestamp_ntz"),
    ),
    key=("game_id", "header_at"),
)
_HEALTH_COUNT_FIELDS = typed_fields(
    "box_rows rejected_rows unmatched_rows late_rows", "bigint"
)
DAILY_HEALTH = Table(
    "days",
    (Field("day", "date"), Field("batch", "bigint"), *_HEALTH_COUNT_FIELDS),
    key=("day", "batch"),
)
WEEKLY_HEALTH = Table(
    "weeks",
    (Field("window_start", "date"), *_HEALTH_COUNT_FIELDS),
    key=("window_start",),
)

MATCH_TOLERANCE_HOURS = 6
WINDOW_DAYS = 7
LATE_AFTER_DAYS = 2


class ConflictAlerts(StreamJob):
    """Raises an alert for each player and game with conflicting versions, however far apart they arrive."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.sightings = AppendTable(spark, store, SEEN_VERSIONS, MAX_CHANGES, BY_GAME)
        self.alerts = KeyedTable(spark, store, ALERTS, partitioning=BY_GAME)

    def prepare(self, box_scores: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(published_form(), 256))
        return pack_versions(box_scores, "landed_at").select(
            *BOX_SCORE_KEY, digest.alias("digest"), "landed_at"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.append(batch_df, batch_id, in_place=True)
        affected_games = self.sightings.batch(batch_id).select("game_id")
        seen_versions = self.sightings.around(affected_games)
        # Keys seen only once cannot conflict, so prefilter them to avoid shuffling their digests.
        conflict_candidates = KeyPrefilter.of_repeated(
            seen_versions, BOX_SCORE_KEY
        ).caught(seen_versions)
        self.alerts.put(
            find_conflicts(
                prefiltered_semi_join(conflict_candidates, affected_games, ["game_id"])
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def find_conflicts(seen_versions: DataFrame) -> DataFrame:
    """Return the keys with multiple versions, with the earliest arrival times of the first and second version."""
    versions = seen_versions.groupBy(*BOX_SCORE_KEY, "digest").agg(
        F.min("landed_at").alias("landed_at")
    )
    conflicting_keys = (
        versions.groupBy(*BOX_SCORE_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min(F.struct("landed_at", "digest")).alias("first"),
        )
        .filter(F.col("versions") > 1)
    )
    later_versions = lookup_join(versions, conflicting_keys, BOX_SCORE_KEY).filter(
        F.col("digest") != F.col("first.digest")
    )
    return later_versions.groupBy(
        *BOX_SCORE_KEY, "versions", F.col("first.landed_at").alias("first_seen_at")
    ).agg(F.min("landed_at").alias("conflict_at"))


class GameMatching(StreamJob):
    """Counts, for each game header, the box scores of that game that arrived within six hours of it.

    A stream-stream outer join would need a watermark, which drops late rows and delays the newest
    headers. Instead, arrivals are counted per game and timestamp, and matches are recomputed for affected games.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.arrivals = AppendTable(spark, store, ARRIVALS, MAX_CHANGES, BY_GAME)
        self.matches = KeyedTable(spark, store, GAME_MATCHES, partitioning=BY_GAME)

    def prepare(self, headers: DataFrame, box_scores: DataFrame) -> DataFrame:
        arrivals = union_all(
            stream.select(
                "game_id", "landed_at", F.lit(is_header), F.lit(int(not is_header))
            ).toDF(*ARRIVALS.columns)
            for stream, is_header in ((headers, True), (box_scores, False))
        )
        return arrivals.filter(is_non_empty(F.col("game_id")))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.append(_aggregate_by_game_and_timestamp(batch_df), batch_id)
        self.matches.put(
            match_headers(
                self.arrivals.lookup(self.arrivals.batch(batch_id).select("game_id"))
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def match_headers(arrivals: DataFrame) -> DataFrame:
    """Count the box score rows within ``MATCH_TOLERANCE_HOURS`` of each header, without a range join.

    Time is split into buckets as wide as a header's match window, so each window spans the end of one bucket and
    the start of the next. Each header emits a probe row at both bounds, which reads the running totals within its
    bucket. Bucketing also reduces skew when a placeholder id accounts for much of the feed.
    """
    tolerance_micros = MATCH_TOLERANCE_HOURS * 3_600_000_000
    # Compute epoch microseconds by subtraction, since conversions would depend on the session time zone.
    epoch_seconds = F.expr(
        "CAST(landed_at - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6))"
    )
    epoch_micros = (epoch_seconds * 1_000_000).cast("bigint")
    events = (
        _aggregate_by_game_and_timestamp(arrivals)
        .withColumn("instant", epoch_micros)
        .selectExpr(
            "game_id",
            f"""stack(3,
            has_header, instant - {tolerance_micros}, 'opens', landed_at, 0L, NULL,
            has_header, instant + {tolerance_micros}, 'closes', landed_at, 0L, NULL,
            box_rows > 0, instant, NULL, NULL, box_rows, landed_at
        ) AS (present, instant, probe, header_at, box_rows, box_at)""",
        )
    )
    bucket_window = Window.partitionBy(
        "game_id", F.col("instant") - F.pmod("instant", F.lit(2 * tolerance_micros))
    )
    asc_window = bucket_window.orderBy("instant")
    desc_window = bucket_window.orderBy(F.desc("instant"))
    agg_exprs = {"box_rows": F.sum("box_rows"), "first_box_at": F.min("box_at")}
    partial_aggregates = events.filter("present").select(
        "game_id",
        "header_at",
        *(
            F.when(F.col("probe") == "opens", agg_expr.over(desc_window))
            .otherwise(agg_expr.over(asc_window))
            .alias(name)
            for name, agg_expr in agg_exprs.items()
        ),
    )
    return (
        partial_aggregates.dropna(subset="header_at")
        .groupBy(*GAME_MATCHES.key)
        .agg(
            F.sum("box_rows").alias("box_rows"),
            F.min("first_box_at").alias("first_box_at"),
        )
    )


class FeedHealth(StreamJob):
    """Counts total, rejected, unmatched and late box scores over a sliding seven-day window of arrival dates.

    Each batch is pre-aggregated by day, then rolled up into weeks. A sliding window over the raw rows
    would process each row seven times. ``games`` is the static game table.
    """

    def __init__(self, spark: SparkSession, store: str, games: DataFrame):
        super().__init__(spark, store)
        self.game_dates = games.select("game_id", "game_date_est")
        self.days = KeyedTable(spark, store, DAILY_HEALTH)
        self.health = KeyedTable(spark, store, WEEKLY_HEALTH)

    def prepare(self, box_scores: DataFrame) -> DataFrame:
        return box_scores.select(
            staged_column("game_id").alias("game_id"),
            F.to_date("landed_at").alias("day"),
            (~is_too_long(BOX_SCORE_FILE)).alias("fits"),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        game_counts = batch_df.groupBy("game_id", "day").agg(
            F.count("*").alias("lines"), F.count_if("fits").alias("staged")
        )
        staged_count = F.col("staged")
        is_late = F.datediff("day", "game_date_est") > LATE_AFTER_DAYS
        materialized_counts = materialize(game_counts, "zstd")
        # Without the prefilter, every batch would shuffle and sort the whole game table once it is too large to broadcast.
        counts_with_dates = lookup_join(
            materialized_counts,
            prefiltered_semi_join(self.game_dates, materialized_counts, ["game_id"]),
            ["game_id"],
        )
        self.days.put(
            counts_with_dates.groupBy("day").agg(
                F.lit(batch_id).cast("bigint").alias("batch"),
                F.sum("lines").alias("box_rows"),
                F.sum(F.col("lines") - staged_count).alias("rejected_rows"),
                F.sum(
                    F.when(F.isnull("game_date_est"), staged_count).otherwise(0)
                ).alias("unmatched_rows"),
                F.sum(F.when(is_late, staged_count).otherwise(0)).alias("late_rows"),
            )
        )
        window_start = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
        by_week = (
            self.days.read()
            .withColumn("window_start", window_start)
            .groupBy("window_start")
        )
        self.health.overwrite(
            by_week.agg(
                *(F.sum(field.name).alias(field.name) for field in _HEALTH_COUNT_FIELDS)
            )
        )

    def result(self) -> DataFrame:
        return self.health.read()


def _aggregate_by_game_and_timestamp(arrivals: DataFrame) -> DataFrame:
    agg_exprs = F.bool_or("has_header").alias("has_header"), F.sum("box_rows").alias(
        "box_rows"
    )
    return arrivals.groupBy("game_id", "landed_at").agg(*agg_exprs)
