"""String-typed measures are written and parsed with low per-value overhead."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtledger.functions.numbers import integer_prefix
from tests.feeds import listed, df_from_tuples


def test_parquet_statistics_are_skipped_for_string_measures(spark, database):
    rows = [("1", "7.0", 1.5), ("2", None, 2.5), ("3", "10.0", None)]
    table = database.write(
        df_from_tuples(spark, "game_id string, pts string, mins double", rows).coalesce(
            1
        ),
        "lines",
    )
    stored_df = table.read(spark)
    row_group = pq.read_metadata(urlparse(stored_df.inputFiles()[0]).path).row_group(0)
    assert [row_group.column(i).is_stats_set for i in range(3)] == [True, False, True]
    assert listed(stored_df.filter("pts = '7.0' OR pts IS NULL")) == rows[:2]
    assert listed(stored_df.filter("pts IS NOT NULL")) == rows[::2]


def test_integer_prefix_parses_single_digits_like_other_integers(spark):
    # The malformed values are synthetic.
    expected = {
        "0.0": 0,
        "7.0": 7,
        "9.0": 9,
        "17.0": 17,
        "-7.0": -7,
        "/.0": 0,
        ":.0": 0,
        "é.0": 0,
        "": 0,
        None: None,
    }
    df = df_from_tuples(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", integer_prefix(F.col("text"))).collect()) == expected
