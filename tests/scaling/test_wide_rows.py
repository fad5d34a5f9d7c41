"""Wide rows are validated once and written by generated methods small enough to JIT-compile."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from courtledger.plans.league import League
from courtledger.session import session_settings
from tests.feeds import line, listed, df_from_tuples, write_landing_area

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_write_temporarily_lowers_codegen_huge_method_limit(
    spark, database, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    limits = []

    def parquet_spy(*args):
        limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        original_parquet(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with session_settings(spark, {HUGE_METHOD_LIMIT_KEY: "65535"}):
        database.write(df_from_tuples(spark, "side string", [("a",)]), "sides")
        assert limits == ["8000"] and spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "65535"


def test_length_check_appears_once_in_rejected_rows_plan(spark, tmp_path):
    landing_dir = write_landing_area(
        tmp_path, game_details=[line("1", "10", "1"), line("1", "10", "2", pts="9" * 9)]
    )
    rejected_df = League.landed(spark, landing_dir).unstaged_box_scores
    assert (
        rejected_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("length(comment_text")
        == 1
    )
    assert listed(rejected_df.select("player_id", "reason")) == [("2", "too_long")]
