"""Tests that key hashing avoids shuffles and stays correct when hashes collide or exceed the broadcast limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtledger.operators import joins, sieves
from courtledger.operators.sieves import (
    KeyPrefilter,
    lookup_labels,
    prefiltered_semi_join,
)
from tests.feeds import listed, df_from_tuples
from tests.traffic import watched

GAME_SEASON_ROWS = [
    (str(number), [None, "", "2020"][number % 3], [None, "regular"][number % 2])
    for number in range(100, 200)
]


@pytest.fixture(params=[False, True], ids=["distinct", "colliding"])
def colliding(request, monkeypatch) -> bool:
    """Lower the broadcast limit so that 100 keys fit only as hashes, and optionally force hash collisions."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    if request.param:
        monkeypatch.setattr(sieves, "key_hash", lambda key: F.xxhash64(*key) % 7)
    return request.param


def test_prefilter_matches_duplicate_keys_or_all_rows_above_broadcast_limit(
    spark, monkeypatch
):
    df = df_from_tuples(spark, "id string", [(None,), (None,), ("a",), ("b",), ("b",)])
    prefilter = KeyPrefilter.of_repeated(df, ["id"])
    assert listed(prefilter.caught(df)) == [
        (None,),
        (None,),
        ("b",),
        ("b",),
    ] and listed(prefilter.passed(df)) == [("a",)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    prefilter = KeyPrefilter.of_repeated(df, ["id"])
    assert listed(prefilter.caught(df)) == listed(df) and prefilter.passed(df).isEmpty()


def test_prefiltered_semi_join_returns_exact_matches(spark, colliding):
    ids = [(None,), *((row[0],) for row in GAME_SEASON_ROWS)]
    df = df_from_tuples(spark, "id string", ids)
    keys_df = df_from_tuples(spark, "id string", ids[:50] * 2)
    assert listed(prefiltered_semi_join(df, keys_df, ["id"])) == ids[:50]


def test_label_lookup_avoids_shuffle_unless_hashes_collide(spark, colliding):
    labels_df = df_from_tuples(
        spark, "id string, season string, kind string", GAME_SEASON_ROWS
    )
    df = df_from_tuples(
        spark, "id string, points int", [(row[0], 1) for row in GAME_SEASON_ROWS]
    )
    with watched(spark) as metrics:
        actual = metrics.run(lookup_labels(df, labels_df, ["id"]))
    assert sorted((row.id, row.season, row.kind) for row in actual) == GAME_SEASON_ROWS
    assert metrics.rows_with("points") == (len(GAME_SEASON_ROWS) if colliding else 0)
