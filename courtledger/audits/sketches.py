"""Approximate statistics for the box-score feed, computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.functions.text import is_non_empty
from courtledger.plans.box_scores import filter_played
from courtledger.plans.league import League, Source
from courtledger.schemas import LANDED_BOX_SCORES, PHASE, Field, Table, typed_fields
from courtledger.sources.catalog import Database

IDS = ("game_id", "team_id", "player_id")
ID_SKETCHES = Table(
    "id_sketches",
    (
        Field("team_id"),
        Field("month_start", "date"),
        Field("box_rows", "bigint"),
        *typed_fields("players games", "binary"),
    ),
)
QUANTILE_MEASURES = ("mins", "pts", "reb", "ast")
PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^13 HyperLogLog registers give a standard error of 1.2% in at most 4 kB.
_REGISTER_BITS = 13
# Limits the relative rank error to 1 / 2000.
_QUANTILE_ACCURACY = 2000
# Keeps the count error below 0.05% of the total row count.
_MAX_TRACKED_IDS = 6000


def build_id_sketches(box_scores_df: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of players and games, per team and ingestion month.

    Sketches from later batches can be appended; :func:`estimate_distinct_ids` merges them.
    """
    valid_df = box_scores_df.filter(
        F.least(*(is_non_empty(F.col(name)).eqNullSafe(True) for name in IDS))
    )
    return valid_df.groupBy(
        "team_id", F.trunc(F.to_date("landed_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("box_rows"),
        F.hll_sketch_agg("player_id", _REGISTER_BITS).alias("players"),
        F.hll_sketch_agg("game_id", _REGISTER_BITS).alias("games"),
    )


def estimate_distinct_ids(sketches_df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct player and game counts per team, per month and overall."""
    agg_exprs = [
        F.zeroifnull(F.sum("box_rows")).alias("box_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("players", "games")
        ),
    ]
    grain = F.when(F.grouping("team_id") == 0, "team").otherwise("month").alias("grain")
    subtotals_df = sketches_df.groupingSets(
        [["team_id"], ["month_start"]], "team_id", "month_start"
    ).agg(grain, *agg_exprs)
    total_df = sketches_df.agg(F.lit("all").alias("grain"), *agg_exprs)
    return subtotals_df.unionByName(total_df, allowMissingColumns=True).select(
        "grain", *ID_SKETCHES.columns
    )


def approx_distinct_players(spark: SparkSession, source: Source) -> DataFrame:
    """Store sketches of the landed box scores, and estimate distinct players and games from them."""
    sketches_df = build_id_sketches(League.of(spark, source).feed(LANDED_BOX_SCORES))
    return estimate_distinct_ids(
        Database.scratch(spark).append_table(sketches_df, ID_SKETCHES)
    )


def estimate_quantiles(game_log_df: DataFrame) -> DataFrame:
    """Estimate percentiles of single-game measures per phase, using only games that were played."""
    fractions = [level / 100 for level in PERCENTILES]
    per_phase_df = (
        filter_played(game_log_df)
        .groupBy(*PHASE)
        .agg(
            F.count("*").alias("observations"),
            *(
                F.percentile_approx(measure(name), fractions, _QUANTILE_ACCURACY).alias(
                    name
                )
                for name in QUANTILE_MEASURES
            ),
        )
    )
    per_measure_df = per_phase_df.unpivot(
        [*PHASE, "observations"], list(QUANTILE_MEASURES), "measure_name", "estimates"
    )
    levels = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")).alias(
        "pct_level", "estimate"
    )
    return per_measure_df.select("*", levels).select(
        *PHASE, "measure_name", "pct_level", "observations", "estimate"
    )


def approx_measure_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of single-game minutes, points, rebounds and assists for each season phase."""
    return estimate_quantiles(League.of(spark, source).game_log)


def find_heavy_hitters(box_scores_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find ids that account for at least ``min_share`` of the rows, in one pass with frequent-items sketches.

    To allow for sketch error, ids down to 90% of ``min_share`` may also be returned.
    """
    threshold = 0.9 * min_share
    max_items = int(1 / threshold) + 1
    top_k_exprs = (
        F.expr(f"approx_top_k({name}, {max_items}, {_MAX_TRACKED_IDS})").alias(name)
        for name in IDS
    )
    return (
        box_scores_df.agg(F.count("*").alias("total_rows"), *top_k_exprs)
        .unpivot("total_rows", list(IDS), "column_name", "leaders")
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= threshold * F.col("total_rows"))
        )
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find skewed game, team and player ids in the box scores, such as placeholder ids."""
    return find_heavy_hitters(League.of(spark, source).feed(LANDED_BOX_SCORES))
