"""A refresh neither shuffles nor sorts the clean box scores."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from courtledger.session import OPEN_FILES, OPEN_FILES_SETTING, session_settings
from tests.feeds import df_from_tuples
from tests.traffic import watched


def test_partitioned_write_temporarily_enables_concurrent_writers(
    spark, database, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    open_file_limits = []

    def parquet_spy(*args):
        open_file_limits.append(int(spark.conf.get(OPEN_FILES_SETTING)))
        original_parquet(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with session_settings(spark, {OPEN_FILES_SETTING: "0"}):
        database.write(
            df_from_tuples(spark, "side string", [("a",), ("b",)]), "sides", "side"
        )
        assert (
            open_file_limits == [OPEN_FILES]
            and spark.conf.get(OPEN_FILES_SETTING) == "0"
        )
