"""Foreign key checks shuffle only the child table's distinct keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtledger.operators.checks import dangling_keys
from courtledger.sources.workspace import materialize
from tests.feeds import df_from_tuples
from tests.traffic import SHUFFLE_ROW_LIMIT, watched


def test_child_is_aggregated_by_key_before_joining_large_parent(spark):
    child_df = materialize(
        spark.range(3000, numPartitions=2).select(
            (F.col("id") % 3).cast("string").alias("game_id")
        )
    )
    parent_df = materialize(
        df_from_tuples(spark, "id string", [("0",), ("1",), ("1",), (None,)])
    )
    with watched(spark) as shuffles:
        orphans_df = dangling_keys(child_df, parent_df, {"game_id": "id"})
        assert shuffles.run(orphans_df) == [("2", 1000)]
        assert shuffles.run(orphans_df.select(F.lit("broken"))) == [("broken",)]
    assert shuffles.rows_with("game_id") < SHUFFLE_ROW_LIMIT


def test_join_is_not_pushed_below_aggregation_when_parent_size_estimate_is_small(spark):
    child_df = materialize(
        df_from_tuples(spark, "game_id string", [("1",), ("2",), ("2",)])
    )
    orphans_df = dangling_keys(
        child_df,
        materialize(df_from_tuples(spark, "id string", [("1",)])),
        {"game_id": "id"},
    )
    plan = orphans_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")
    assert orphans_df.collect() == [("2", 2)]
