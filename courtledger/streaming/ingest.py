"""Streaming ingestion of box scores, scorer CSV files and player responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.functions.text import pack, staged_column, unpack
from courtledger.operators.aggregates import count_by_key
from courtledger.operators.cleaning import REASON, filter_valid, rejected
from courtledger.operators.joins import equi_join
from courtledger.operators.layout import with_columns_once
from courtledger.operators.sieves import KeyPrefilter
from courtledger.plans.players import (
    RESPONSE_ORDER,
    validate_responses,
    player_records,
    filter_invalid_responses,
)
from courtledger.plans.scorer_files import (
    LOADED,
    SKIPPED,
    filter_corrupt_lines,
    validate_lines,
)
from courtledger.plans.staging import staging_rejection_reason
from courtledger.schemas import BOX_SCORE_FILE, CURRENT_PLAYERS, Field, Table
from courtledger.sources.commits import (
    BY_GAME,
    BY_PLAYER,
    MAX_CHANGES,
    AppendTable,
    KeyedTable,
)
from courtledger.sources.csv_files import number_lines, text_lines
from courtledger.sources.workspace import materialize
from courtledger.streaming.runtime import (
    DEFAULT_BATCH_BYTES,
    StreamJob,
    cached,
    create_file_stream_reader,
)

SEEN_LINES = Table("seen_lines", (Field("game_id"), Field("digest", "binary")))
REJECTED_BOX_SCORES = replace(
    schemas.LANDED_BOX_SCORES.plus(Field(REASON)), name="quarantine"
)
CORRUPT_LINES = Table(
    "quarantine",
    (
        Field("file_path"),
        Field("line_no", "bigint"),
        Field("line_text"),
        Field("verdict"),
    ),
)
LINE_COUNTS = Table(
    "ledger",
    (Field("file_path"), Field("verdict"), Field("game_id"), Field("lines", "bigint")),
)
INVALID_RESPONSES = replace(
    schemas.PLAYER_PAYLOADS.plus(Field("verdict")), name="quarantine"
)


class BoxScoreIngest(StreamJob):
    """Stages a stream of box scores, deduplicating against all previously seen rows with no time limit.

    The job stores each row's SHA-256 digest, partitioned by game, so deduplication reads only the digest partitions
    for the batch's games and never the staged table. Oversized rows are quarantined unchanged, without deduplication.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.staged = AppendTable(spark, store, BOX_SCORE_FILE)
        self.seen = AppendTable(spark, store, SEEN_LINES, MAX_CHANGES, BY_GAME)
        self.quarantine = AppendTable(spark, store, REJECTED_BOX_SCORES)

    def prepare(self, box_scores: DataFrame) -> DataFrame:
        return box_scores.withColumn(
            REASON, staging_rejection_reason(box_scores, BOX_SCORE_FILE)
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(rejected(batch_df), batch_id)
        packed_row = pack(*BOX_SCORE_FILE.columns)
        digest = F.unhex(F.sha2(packed_row, 256))
        staged_df = filter_valid(batch_df).select(
            *(staged_column(name).alias(name) for name in BOX_SCORE_FILE.columns)
        )
        hashed_df = with_columns_once(materialize(staged_df, "zstd"), digest=digest)
        seen_digests = self.seen.around(
            batch_df.select(staged_column("game_id").alias("game_id"))
        ).select("digest")
        # Rows with a unique digest are new and can be appended without a shuffle.
        duplicate_filter = KeyPrefilter.of_repeated(
            hashed_df.select("digest").union(seen_digests), ["digest"]
        )
        duplicate_candidates = (
            duplicate_filter.caught(hashed_df)
            .select(packed_row.alias("line"), "digest")
            .distinct()
        )
        new_df = equi_join(
            duplicate_candidates,
            duplicate_filter.caught(seen_digests),
            ["digest"],
            "left_anti",
        )
        field_exprs = (
            f"fields[{i}] AS {name}" for i, name in enumerate(BOX_SCORE_FILE.columns)
        )
        unpacked_df = new_df.select(unpack(F.col("line")).alias("fields")).selectExpr(
            *field_exprs
        )
        self.staged.append(
            duplicate_filter.passed(hashed_df).drop("digest").unionByName(unpacked_df),
            batch_id,
        )
        # Write digests last, from the stored rows, so a retry never treats its own rows as duplicates.
        self.seen.append(
            self.staged.batch(batch_id).select("game_id", digest.alias("digest")),
            batch_id,
            in_place=True,
        )

    def result(self) -> DataFrame:
        return self.staged.read()


def scorer_file_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the lines of the text files under ``input_dir``, with their source file and input split."""
    return text_lines(
        create_file_stream_reader(spark, batch_bytes).text(input_dir, lineSep="\n")
    )


class ScorerFileIngest(StreamJob):
    """Loads each box score CSV file exactly once, quarantines corrupt lines and records line counts per file.

    The input is either a :func:`scorer_file_stream`, whose lines are numbered here, or a stream that already has
    ``file_path`` and ``line_no``. Pre-numbered lines are validated as is, regardless of their content or batch.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.staged = AppendTable(spark, store, BOX_SCORE_FILE)
        self.quarantine = AppendTable(spark, store, CORRUPT_LINES)
        self.ledger = AppendTable(spark, store, LINE_COUNTS)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_lines(
                batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
            )
        ) as validated_df:
            self.staged.append(
                validated_df.filter(F.col("verdict") == LOADED), batch_id
            )
            self.quarantine.append(filter_corrupt_lines(validated_df), batch_id)
            self.ledger.append(
                count_by_key(
                    validated_df, ["file_path", "verdict", "game_id"], "lines"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        verdict = F.col("verdict")
        conditions = {
            "skipped": verdict == SKIPPED,
            "loaded": verdict == LOADED,
            "rejected": ~verdict.isin(SKIPPED, LOADED),
        }
        return (
            self.ledger.read()
            .groupBy("file_path")
            .agg(
                F.sum("lines").alias("total_lines"),
                *(
                    F.sum(F.when(condition, F.col("lines")).otherwise(0)).alias(
                        f"{status}_lines"
                    )
                    for status, condition in conditions.items()
                ),
                F.count_distinct("game_id").alias("games"),
            )
        )


class PlayerUpsert(StreamJob):
    """Upserts responses into the player table. A response replaces a row only if it is valid and newer."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        player_ids: DataFrame,
        as_of_year: int | None = None,
    ):
        super().__init__(spark, store)
        self.player_ids = player_ids
        self.as_of_year = as_of_year
        self.players = KeyedTable(spark, store, CURRENT_PLAYERS, partitioning=BY_PLAYER)
        self.quarantine = AppendTable(spark, store, INVALID_RESPONSES)

    def prepare(self, responses: DataFrame) -> DataFrame:
        return validate_responses(responses)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            self.quarantine.append(filter_invalid_responses(validated_df), batch_id)
            self.players.merge(
                player_records(validated_df, self.player_ids, self.as_of_year),
                RESPONSE_ORDER,
            )

    def result(self) -> DataFrame:
        return self.players.read()
