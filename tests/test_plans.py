"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.operators import joins
from courtledger.operators.joins import join_known, keep_keys
from courtledger.plans.league import League
from courtledger.session import session_settings
from courtledger.sources.workspace import materialize_by
from tests.feeds import rule

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the final physical plan if the query has run, otherwise the initial plan."""
    capsys.readouterr()
    with session_settings(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "100"}
    ):
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def count_fact_shuffles(df: DataFrame, capsys) -> int:
    """Count the shuffle exchanges whose input includes box score values."""
    capsys.readouterr()
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return sum(
        bool(re.search(r"\b(verbatim|version|cells)#", columns))
        for columns in exchange_inputs
    )


def test_corrections_deduplication_and_conflicts_share_one_shuffle_and_id_checks_add_none(
    spark, rough_folder, capsys
):
    with session_settings(spark, NO_BROADCAST_CONF):
        league = League.landed(spark, rough_folder)
        assert [
            count_fact_shuffles(df, capsys)
            for df in (league.judged_box_scores, league.box_scores)
        ] == [1, 1]
        # These two need game-level columns, so the join with the games table adds one shuffle.
        assert [
            count_fact_shuffles(df, capsys)
            for df in (league.game_log, league.season_stats)
        ] == [2, 2]


def test_join_does_not_shuffle_bucketed_table(spark, capsys):
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = materialize_by(spark.range(1000), ["id"]).join(
            spark.range(10), "id", "left_semi"
        )
        assert (
            get_physical_plan(joined_df, capsys).count("Exchange") == 1
            and joined_df.count() == 10
        )


@pytest.mark.parametrize(
    "join",
    [join_known, lambda df, keys_df, key: keep_keys(df, keys_df, [key])],
    ids=["join_known", "keep_keys"],
)
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, capsys, join
):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS game_id", "xxhash64(id) AS value"
    )
    with session_settings(spark, {**NO_BROADCAST_CONF, **LOW_SKEW_THRESHOLD_CONF}):
        games_df = skewed_df.select("game_id").distinct()
        per_game_df = (
            join(skewed_df, games_df, "game_id")
            .groupBy(*schemas.GAME_BASICS.key)
            .agg(F.max("value"))
        )
        assert per_game_df.toArrow().num_rows == 60_001
    assert "skew=true" in get_physical_plan(per_game_df, capsys)


def test_parent_tables_get_broadcast_hints_only_within_size_limit(
    spark, rough_folder, capsys, monkeypatch
):
    def count_broadcast_hints() -> int:
        League.landed(spark, rough_folder).game_log.explain(extended=True)
        return capsys.readouterr().out.count("rightHint=(strategy=broadcast)")

    assert count_broadcast_hints() == 3
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert count_broadcast_hints() == 0
